"""Tests that streaming jobs match batch results after restarts and crash recovery."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import split

from tests.builders import make_df, sample, vehicle_tag, write_lines, read_output_lines
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from wheeltrack import storage
from wheeltrack.cli import main
from wheeltrack.queries import inputs, live
from wheeltrack.sources import versioned
from wheeltrack.streaming.alerts import LiveJumpAlerts, LiveStuckAlerts
from wheeltrack.streaming.audit import LiveTraceAudit
from wheeltrack.streaming.conversion import LiveConversion
from wheeltrack.streaming.counts import LiveLaneCounts, LiveLaneWindows
from wheeltrack.streaming.job import STREAM_SETTINGS
from wheeltrack.streaming.vehicles import (
    LiveDeduplication,
    LiveGaps,
    LivePositions,
    LiveTrips,
)


class StreamFeeder:
    """Writes rows to the landing directory and processes them with a new job instance."""

    def __init__(self, spark, folder, job_type):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.landed = 0

    @property
    def job(self):
        return self.job_type(
            self.spark, str(self.folder / "landing"), str(self.folder / "out")
        )

    def land(self, rows):
        df = (
            make_df(self.spark, rows, self.job_type.input_schema)
            if isinstance(rows, list)
            else rows
        )
        df.write.parquet(str(self.folder / f"landing/{self.landed}"))
        self.landed += 1

    def deliver(self, rows):
        self.land(rows)
        self.job.catch_up()
        return self.job.result()

    def crash_after_writing(self):
        """Simulate a crash after a micro-batch is written but before it is committed."""
        job = self.job
        original_write = job.write

        def write_and_fail(batch_df, version):
            original_write(batch_df, version)
            raise RuntimeError("power cut")

        job.write = write_and_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (LiveDeduplication, live.STREAM_DEDUPLICATE_SQL),
        (LivePositions, live.STREAM_LATEST_POSITIONS_SQL),
        (LiveTrips, live.STREAM_TRIPS_SQL),
        (LiveGaps, live.STREAM_OPEN_GAPS_SQL),
        (LiveStuckAlerts, live.STREAM_STUCK_ALERTS_SQL),
        (LiveJumpAlerts, live.STREAM_JUMP_ALERTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rows_are_processed_exactly_once_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, job_type, statement
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    feeder = StreamFeeder(spark, tmp_path, job_type)
    samples_df = inputs.read_vehicles(spark, odd_dir)
    feeder.deliver(samples_df.filter("batch_no = 0"))
    feeder.land(samples_df.filter("batch_no BETWEEN 1 AND 3"))
    feeder.crash_after_writing()
    assert_matches_sql(
        feeder.deliver(samples_df.filter("batch_no > 3")), statement, odd_dir
    )


def test_late_samples_split_and_close_gaps(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveGaps)
    assert_same_rows(feeder.deliver([sample("a", 0), sample("a", 6)]), [("a", 0, 6)])
    assert_same_rows(feeder.deliver([sample("a", 2)]), [("a", 0, 2), ("a", 2, 6)])
    assert_same_rows(feeder.deliver([sample("a", 1), sample("a", 5)]), [("a", 2, 5)])


def test_late_samples_go_to_side_output_without_alerting(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveJumpAlerts)
    feeder.deliver([sample("a", 10)])
    second_batch = [
        sample("a", 10, y=50.0, batch_no=1),
        sample("a", 11, speed=12.0, batch_no=1),
    ]
    assert collect_rows(feeder.deliver(second_batch)) == [("a", 11, 1, 0.0, 12.0)]
    assert collect_rows(feeder.job.late.read().select("time_s", "y", "batch_no")) == [
        (10.0, 50.0, 1)
    ]


def test_windows_accept_late_samples_within_watermark(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveLaneWindows)
    for times in ([-1.0, 500.0], [-0.5, 2000.0], [2001.0], [-2.0, 1402.0]):
        windows_df = feeder.deliver([sample("a", time_s) for time_s in times])
    assert_same_rows(
        windows_df.drop("lane"), [(-60, 2), (480, 1), (1380, 1), (1980, 2)]
    )


def test_windows_are_not_double_counted_after_crash(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveLaneWindows)
    feeder.deliver([sample("a", 1)])
    feeder.land([sample("a", 2), sample("a", 61)])
    feeder.crash_after_writing()
    assert_same_rows(feeder.deliver([sample("a", 3)]).drop("lane"), [(0, 3), (60, 1)])


def test_stuck_alerts_do_not_reread_processed_files(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveStuckAlerts)
    for batch_no, ticks in enumerate([range(200), range(200, 350), range(350, 700)]):
        alerts_df = feeder.deliver(
            [sample("a", t, lane=None, batch_no=batch_no) for t in ticks]
        )
        (tmp_path / f"landing/{batch_no}").rename(tmp_path / f"archived-{batch_no}")
    assert collect_rows(alerts_df) == [("a", 6.1, 49.6, None, 1, 350, 0, 349)]


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_micro_batch_cleans_up_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    StreamFeeder(spark, tmp_path, LiveJumpAlerts).deliver(
        [sample("a", t) for t in range(200)]
    )
    assert list((tmp_path / "shared").iterdir()) == []


def test_streaming_audit_reassembles_arbitrary_segments_and_retracts_findings(
    spark, tmp_path, configure
):
    def make_trace_bytes(*times):
        tags = f"{vehicle_tag('007', lane=lane)}\n{vehicle_tag('bus')}"
        return "".join(
            f'<timestep time="{t}">\n{tags}\n</timestep>\n' for t in times
        ).encode()

    def write_segments(trace, first_segment_no, *segments):
        trace_dir = tmp_path / f"landing/trace={trace}"
        trace_dir.mkdir(parents=True, exist_ok=True)
        for segment_no, segment in enumerate(segments, first_segment_no):
            (trace_dir / f"{segment_no}.xml").write_bytes(segment)

    configure("spark.sql.files.maxPartitionBytes", 150)
    feeder = StreamFeeder(spark, tmp_path, LiveTraceAudit)
    lane = "straße\N{BYTE ORDER MARK}"
    content = make_trace_bytes(0, 2, 5)
    # Split mid-tag, after a line, twice in one line, mid-character, before a BOM and before a newline.
    offsets = [0, 5, content.index(b"\n") + 1, 30, 40, content.index("ß".encode()) + 1]
    offsets += [content.index(lane[-1].encode()), content.rindex(b"\n</"), len(content)]
    *leading_segments, last_segment = (
        content[start:end] for start, end in pairwise(offsets)
    )
    write_segments("a", 6, *leading_segments[:5])
    write_segments("b", 0, make_trace_bytes(0, 3))
    feeder.job.catch_up()
    write_segments("a", 11, *leading_segments[5:])
    feeder.crash_after_writing()
    assert read_output_lines(tmp_path / "out/gaps/report/trace=a") == [
        "id: 7 0-2",
        "id: 7 2-5",
    ]

    write_segments("a", 13, last_segment, make_trace_bytes(1).replace(b"007", b"7"))
    feeder.job.catch_up()
    assert_same_rows(
        feeder.job.result(),
        [
            ("a", "lanes", 1, "e1_0\t4"),
            ("a", "lanes", 2, f"{lane}\t4"),
            ("a", "gaps", 1, "id: 7 2-5"),
            ("b", "lanes", 1, "e1_0\t2"),
            ("b", "lanes", 2, f"{lane}\t2"),
            ("b", "gaps", 1, "id: 7 0-3"),
        ],
    )
    timestep_dirs = sorted(tmp_path.glob("out/records/*/kind=timestep/trace=a"))
    assert [time for path in timestep_dirs for time in read_output_lines(path)] == [
        "0",
        "2",
        "5",
        "1",
    ]
    assert feeder.job.quarantine("gaps").read().count() == 6


def test_conversion_restores_timestep_state_after_crash(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveConversion)
    feeder.deliver([(1, 1, '<timestep time="4.00">')])
    feeder.land([(1, 2, vehicle_tag("a")), (1, 3, '<timestep time="5.00">')])
    feeder.land([(2, 1, vehicle_tag("b"))])
    feeder.crash_after_writing()
    records_df = feeder.deliver([(1, 4, vehicle_tag("c")), (1, 5, vehicle_tag("d,e"))])
    fields = split("record", ",")
    vehicle_times_df = records_df.filter("kind = 'vehicle'").select(
        fields[0], fields[7]
    )
    assert_same_rows(vehicle_times_df, [("a", "4.00"), ("b", "empty"), ("c", "5.00")])
    assert (
        len(read_output_lines(tmp_path / "out/records/version=2/kind=quarantine")) == 1
    )


def test_each_csv_file_is_counted_once(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LiveLaneCounts)
    write_lines(tmp_path / "landing/b.csv", ["1,6.1,49.6,0,0,5,a,0", "1,6.1"])
    feeder.crash_after_writing()
    write_lines(
        tmp_path / "landing/a.csv", ["1,6.1,49.6,0,0,5,a,1", "1,6.1,49.6,0,0,5,,2"]
    )
    for _ in range(2):
        assert (
            main(
                ["watch", "lane-counts", feeder.job.source, feeder.job.output, "--once"]
            )
            == 0
        )
    assert_same_rows(feeder.job.result(), [("a", 2), ("", 1)])
    assert collect_rows(feeder.job.quarantine.read().select("line")) == [("1,6.1",)]


def test_job_runs_in_caller_session_without_leaking_config(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, LivePositions)
    feeder.land([sample("a", 0)])
    query = feeder.job.start()
    try:
        assert not STREAM_SETTINGS.keys() & spark.conf.getAll.keys()
        assert [active.id for active in spark.streams.active] == [query.id]
        query.processAllAvailable()
    finally:
        query.stop()
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
