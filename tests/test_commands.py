"""End-to-end tests of the file-based jobs, run through the CLI. All traces are synthetic."""

import gzip
import json
import os
from pathlib import Path

import pytest

from tests.builders import person_tag, vehicle_tag, write_lines, read_output_lines
from tests.compare import collect_rows
from wheeltrack import read_report
from wheeltrack.cli import main
from wheeltrack.plans import audit
from wheeltrack.queries import catalog
from wheeltrack.sources.reports import write_report

pytestmark = pytest.mark.usefixtures("spark")

CSV_LINES = [
    f"{vehicle},6.1,49.6,0,0,5,e1_0,{t}" for vehicle in range(12) for t in (0, 1, 4)
]
GAP_LINES = [f"id: {vehicle} 1-4" for vehicle in range(12)]


def run(*arguments):
    return main([str(argument) for argument in arguments])


def make_trace_lines(times, *tags):
    return [
        line
        for t in times
        for line in (f'<timestep time="{t}.00">', *tags, "</timestep>")
    ]


def test_convert_partitions_output_by_kind(tmp_path):
    lines = [
        vehicle_tag("0"),
        *make_trace_lines([7], vehicle_tag("1"), person_tag("p"), vehicle_tag("a,b")),
    ]
    source = write_lines(tmp_path / "day.xml", lines)
    records_dir = tmp_path / "out/records"
    for _ in range(2):
        assert run("convert", source, tmp_path / "out") == 0
        assert read_output_lines(records_dir / "kind=vehicle/trace=day.xml") == [
            "0,6.100000,49.600000,0.00,0.00,5.10,e1_0,empty",
            "1,6.100000,49.600000,0.00,0.00,5.10,e1_0,7.00",
        ]
    persons = read_output_lines(records_dir / "kind=person")
    assert persons == ["p,6.200000,49.700000,90.00,1.20,0.00,e9,7.00"]
    assert read_output_lines(records_dir / "kind=timestep") == ["7.00"]
    assert read_output_lines(records_dir / "kind=quarantine")[0].startswith(
        "vehicle\ta,b,6.1"
    )


def test_convert_forward_fills_time_across_splits_and_segments(tmp_path, configure):
    lines = [
        line
        for t in range(6)
        for line in make_trace_lines([t], *[vehicle_tag(str(t))] * 50)
    ]
    for segment_no, start in enumerate(range(0, len(lines), 26)):
        write_lines(
            tmp_path / f"in/trace=007/{segment_no}.xml", lines[start : start + 26]
        )
    write_lines(tmp_path / "in/trace=7/0.xml", [vehicle_tag("empty")])
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert run("convert", tmp_path / "in", tmp_path / "out") == 0
    vehicles_dir = tmp_path / "out/records/kind=vehicle"
    records = [
        line.split(",") for line in read_output_lines(vehicles_dir / "trace=007")
    ]
    assert len(records) == 300
    assert all(fields[7] == f"{fields[0]}.00" for fields in records)
    assert read_output_lines(vehicles_dir / "trace=7")[0].endswith(",empty")


def test_convert_reads_gzip_files_with_crlf_line_endings(tmp_path):
    source = tmp_path / "day 1.xml.gz"
    source.write_bytes(
        gzip.compress("\r\n".join(make_trace_lines([1, 2], vehicle_tag("1"))).encode())
    )
    assert run("convert", source, tmp_path / "out") == 0
    timesteps_dir = tmp_path / "out/records/kind=timestep/trace=day 1.xml.gz"
    assert read_output_lines(timesteps_dir) == ["1.00", "2.00"]


@pytest.mark.parametrize("pattern", ["", "*/fcd.xml"])
def test_files_with_same_name_are_separate_traces(spark, tmp_path, pattern):
    source = tmp_path / "straße 5%"
    for folder, times in (("run+1", [0, 2]), ("run=2%41", [1, 4])):
        write_lines(
            source / folder / "fcd.xml", make_trace_lines(times, vehicle_tag("1"))
        )
    assert run("audit", source / pattern, tmp_path / "out") == 0
    assert sorted(
        collect_rows(read_report(spark, str(tmp_path / "out/gaps/report"), True))
    ) == [
        ("run+1/fcd.xml", 1, "id: 1 0-2"),
        ("run=2%41/fcd.xml", 1, "id: 1 1-4"),
    ]


def test_report_is_sorted_across_part_files(spark, tmp_path, configure):
    write_lines(tmp_path / "in/a.csv", [*CSV_LINES[::2], "bus,6.1,49.6,0,0,5,e1_0,1"])
    write_lines(tmp_path / "in/b.csv", CSV_LINES[1::2])
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert run("gaps", tmp_path / "in", tmp_path / "out") == 0
    report_dir = tmp_path / "out/report"
    assert len(list(report_dir.glob("part-*"))) > 1
    assert (
        read_output_lines(report_dir)
        == (report_dir / "_report.txt").read_text().splitlines()
        == GAP_LINES
    )
    assert sorted(collect_rows(read_report(spark, str(report_dir)))) == list(
        enumerate(GAP_LINES, 1)
    )
    [rejected] = map(json.loads, read_output_lines(tmp_path / "out/quarantine"))
    assert rejected["problem"] == "missing or bad id" and rejected["path"].endswith(
        "a.csv"
    )


def test_single_file_report_equals_concatenated_part_files(tmp_path, configure):
    lanes = [f"lane {n:05}" for n in range(3000)]
    source = write_lines(
        tmp_path / "v.csv", [f"1,6.1,49.6,0,0,5,{lane},0" for lane in lanes[::-1]]
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    assert run("lanes", source, tmp_path / "out") == 0
    report_dir = tmp_path / "out/report"
    part_files = sorted(report_dir.glob("part-*"))
    assert len(part_files) == 12 and not any(
        path.is_dir() for path in report_dir.iterdir()
    )
    assert (report_dir / "_report.txt").read_bytes() == b"".join(
        map(Path.read_bytes, part_files)
    )
    assert read_output_lines(report_dir) == [f"{lane}\t1" for lane in lanes]


@pytest.mark.parametrize("n_lanes", [0, 500])
def test_single_file_report_adds_one_task_and_no_shuffle(
    spark, tmp_path, configure, n_lanes
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    counts_df = spark.range(n_lanes).selectExpr(
        "format_string('%03d', id) AS lane", "1 AS n_samples"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_tasks_per_stage(name, single_file):
        output_dir = str(tmp_path / name)
        sc.setLocalProperty("spark.jobGroup.id", output_dir)
        write_report(counts_df, "lanes", output_dir, single_file)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(output_dir))
        stage_ids = sorted(stage_id for job in jobs for stage_id in job.stageIds)
        return [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids]

    assert count_tasks_per_stage("whole", True) == [
        *count_tasks_per_stage("parts", False),
        1,
    ]
    expected = "".join(f"{n:03}\t1\n" for n in range(n_lanes))
    assert (tmp_path / "whole/_report.txt").read_text() == expected


def test_parts_only_flag_skips_single_file_report(tmp_path):
    source = write_lines(tmp_path / "v.csv", CSV_LINES)
    assert run("gaps", source, tmp_path / "out", "--parts-only") == 0
    assert read_output_lines(tmp_path / "out/report") == GAP_LINES
    assert not (tmp_path / "out/report/_report.txt").exists()


def test_overwrite_requires_replace_flag_and_preserves_unrelated_files(
    tmp_path, capsys
):
    source = write_lines(tmp_path / "v.csv", CSV_LINES)
    output = tmp_path / "out"
    notes_file = Path(write_lines(output / "notes.txt", ["keep me"]))
    assert run("gaps", source, output) == 1
    assert "already exists" in capsys.readouterr().err
    assert run("gaps", source, output, "--replace") == 0
    assert run("lanes", source, output, "--replace") == 0
    assert (output / "report/_report.txt").read_text() == "e1_0\t36\n"
    assert notes_file.exists()
    assert run("lanes", source, tmp_path, "--replace") == 1
    assert "lies inside the output" in capsys.readouterr().err


def test_directory_with_unrelated_files_is_not_overwritten(tmp_path, capsys):
    source = write_lines(
        tmp_path / "in/day.xml", make_trace_lines([0], vehicle_tag("1"))
    )
    notes_file = Path(write_lines(tmp_path / "out/records/notes.txt", ["keep me"]))
    assert run("convert", source, tmp_path / "out") == 1
    assert (
        notes_file.exists()
        and "not output of an earlier run" in capsys.readouterr().err
    )
    assert run("convert", tmp_path / "in", tmp_path / "in/out") == 1
    assert "lies inside the input" in capsys.readouterr().err


def test_rerun_leaves_no_stale_partitions(tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for name in ("a.xml", "b.xml"):
        source = write_lines(tmp_path / name, make_trace_lines([0], vehicle_tag("1")))
        assert run("convert", source, tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out/records/kind=timestep") == ["0.00"]


def test_audit_without_findings_writes_empty_report(tmp_path):
    assert (
        run("stuck", write_lines(tmp_path / "v.csv", CSV_LINES), tmp_path / "out") == 0
    )
    assert (tmp_path / "out/report/_report.txt").read_text() == ""


def test_full_audit_resumes_after_failure(tmp_path, monkeypatch, capsys):
    source, output = tmp_path / "in", tmp_path / "out"
    write_lines(
        source / "a.xml", make_trace_lines([*range(299), 400], vehicle_tag("1"))
    )
    write_lines(
        source / "b.xml", make_trace_lines([299, 300], vehicle_tag("1", speed=20))
    )
    original_write_report = audit.write_report

    def fail_on_gaps_report(findings, kind, *args):
        if kind == "gaps":
            raise OSError("disk full")
        original_write_report(findings, kind, *args)

    with monkeypatch.context() as patch:
        patch.setattr(audit, "write_report", fail_on_gaps_report)
        assert run("audit", source, output) == 1
    completed_parts = {
        part
        for name in ("records", "lanes")
        for part in (output / name).rglob("part-*")
    }
    assert run("audit", source, output) == 0
    assert capsys.readouterr().out == "ran: gaps\n"
    assert all(part.exists() for part in completed_parts)

    assert read_output_lines(output / "lanes/report") == ["e1_0\t300", "e1_0\t2"]
    assert read_output_lines(output / "stuck/report") == [
        "id: 1 count = 300, min = 0, max = 400"
    ]
    assert read_output_lines(output / "gaps/report/trace=a.xml") == ["id: 1 298-400"]
    assert read_output_lines(output / "jumps/report/trace=b.xml") == [
        "1 - 300 d: 0.0 s: 20.0"
    ]

    write_lines(source / "c.xml", make_trace_lines([0], vehicle_tag("1")))
    assert run("audit", source, output) == 1
    assert "other input" in capsys.readouterr().err


def test_full_audit_rejects_modified_input_of_same_size(tmp_path, capsys):
    source = write_lines(
        tmp_path / "day.xml", make_trace_lines([0, 5], vehicle_tag("1"))
    )
    os.utime(source, (1000, 1000))
    assert run("audit", source, tmp_path / "out") == 0
    write_lines(tmp_path / "day.xml", make_trace_lines([0, 1], vehicle_tag("1")))
    assert run("audit", source, tmp_path / "out") == 1
    assert "other input" in capsys.readouterr().err


def test_timesteps_are_listed_in_file_order_across_splits(tmp_path, configure):
    times = [(7 * n) % 50 for n in range(200)]
    lines = [
        *make_trace_lines(times, vehicle_tag("1")),
        '<timestep time="9"/>',
        '<timestep time="a,b">',
    ]
    source = write_lines(tmp_path / "day.xml", lines)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert run("timesteps", source, tmp_path / "out") == 0
    actual = read_output_lines(tmp_path / "out/timesteps/trace=day.xml")
    assert actual == [*(f"{t}.00" for t in times), "a,b"]


def test_full_audit_accepts_trace_without_vehicles(tmp_path):
    source = write_lines(tmp_path / "walk.xml", make_trace_lines([0], person_tag("p")))
    assert run("audit", source, tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out/lanes/report") == []


def test_commands_fail_on_missing_input(tmp_path):
    for command in ("convert", "audit", "jumps", "load-csv"):
        assert run(command, tmp_path / "absent", tmp_path / command) == 1


def test_loading_xml_via_csv_matches_direct_load(spark, tmp_path):
    source = write_lines(
        tmp_path / "day.xml",
        make_trace_lines([0, 1], vehicle_tag("a,&quot;b", y=49.61)),
    )
    assert run("convert-xml", source, tmp_path / "csv") == 0
    assert (
        run("load-csv", tmp_path / "csv/records/kind=vehicle", tmp_path / "from_csv")
        == 0
    )
    assert run("load-xml", source, tmp_path / "from_xml") == 0
    for table in ("from_csv", "from_xml"):
        loaded_df = spark.read.parquet(str(tmp_path / table / "vehicles")).select(
            "id", "y", "time_s"
        )
        assert sorted(collect_rows(loaded_df)) == [
            ('a,"b', 49.61, 0.0),
            ('a,"b', 49.61, 1.0),
        ]


@pytest.mark.parametrize(
    ("command", "dataset"),
    [
        ("export", "persons"),
        ("store", "samples/kind=person"),
        ("despike", "points/status=accepted"),
        ("trial", "sample"),
        ("repair", "repaired"),
        ("merge-resends", "resends/version=1"),
        ("reaudit-gaps", "version=1"),
        ("count-deliveries", "totals/version=0"),
    ],
)
def test_table_jobs_write_their_datasets(tmp_path, tiny_dir, command, dataset):
    assert run(command, tiny_dir, tmp_path / "out") == 0
    assert list((tmp_path / "out" / dataset).rglob("part-*"))


def test_queries_can_be_listed_and_run(spark, tmp_path, tiny_dir, capsys):
    assert run("queries") == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog())
    assert run("query", "road_sample_counts", tiny_dir, tmp_path / "out") == 0
    assert not spark.read.parquet(str(tmp_path / "out/road_sample_counts")).isEmpty()
