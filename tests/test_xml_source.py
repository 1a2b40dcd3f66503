"""Tests for the XML reader, using hand-written traces and Python's XML parser as a reference."""

import math
import re
from collections import Counter
from xml.parsers import expat

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import person_tag, vehicle_tag, write_lines, read_output_lines
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from wheeltrack import (
    fcd_to_csv,
    read_fcd_persons,
    read_fcd_timesteps,
    read_fcd_vehicles,
)
from wheeltrack.operators.occupancy import stuck_vehicles
from wheeltrack.operators.trajectory import time_gaps
from wheeltrack.plans.convert import compare_conversions, read_parsed_records
from wheeltrack.plans.load import load_xml
from wheeltrack.queries import ingest
from wheeltrack.schemas import MEASURES, ROAD_COLUMN_BY_KIND
from wheeltrack.sources import fcd_xml, line_tables

TRACE_LINES = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    "<fcd-export>",
    '<timestep time="0.00">',
    vehicle_tag("1"),
    person_tag("p1"),
    "</timestep>",
    '<timestep time="1.00">',
    vehicle_tag("1", y=49.6001, speed=11.1),
    vehicle_tag("a,b", lane=":j3_0_0"),
    "</timestep>",
    '<timestep time="2.00"/>',
    '<timestep time="3.00">',
    person_tag("p1", x=6.20005),
    "</timestep>",
    "</fcd-export>",
]


def test_samples_inherit_timestep_time(spark, tmp_path):
    path = write_lines(tmp_path / "day.xml", TRACE_LINES)
    assert collect_rows(read_fcd_vehicles(spark, path)) == [
        ("day.xml", "1", 6.1, 49.6, 0.0, 0.0, 5.1, "e1_0", 0.0),
        ("day.xml", "1", 6.1, 49.6001, 0.0, 11.1, 5.1, "e1_0", 1.0),
        ("day.xml", "a,b", 6.1, 49.6, 0.0, 0.0, 5.1, ":j3_0_0", 1.0),
    ]
    persons = read_fcd_persons(spark, path, raw=True).select(
        "id", "x", "edge", "time_s"
    )
    assert collect_rows(persons) == [
        ("p1", "6.200000", "e9", "0.00"),
        ("p1", "6.200050", "e9", "3.00"),
    ]
    timesteps = read_fcd_timesteps(spark, path).drop("trace")
    assert collect_rows(timesteps) == [
        (0.0, 1, 1),
        (1.0, 2, 0),
        (2.0, 0, 0),
        (3.0, 0, 1),
    ]


def test_conversion_preserves_number_formatting_and_quotes_commas(spark, tmp_path):
    source = write_lines(tmp_path / "day.xml", TRACE_LINES)
    output = str(tmp_path / "csv")
    fcd_to_csv(spark, source, output)
    assert read_output_lines(f"{output}/records/kind=vehicle")[1:] == [
        "1,6.100000,49.600100,0.00,11.10,5.10,e1_0,1.00",
        '"a,b",6.100000,49.600000,0.00,0.00,5.10,:j3_0_0,1.00',
    ]
    persons = read_output_lines(f"{output}/records/kind=person")
    assert persons[0] == "p1,6.200000,49.700000,90.00,1.20,0.00,e9,0.00"
    with pytest.raises(FileExistsError):
        fcd_to_csv(spark, source, output)
    fcd_to_csv(spark, source, output, replace=True)
    assert len(read_output_lines(f"{output}/records/kind=vehicle")) == 3


def test_invalid_blocks_are_not_silently_dropped(spark, tmp_path):
    # Synthetic corruption: a non-numeric time and a file truncated inside a tag.
    corrupt_lines = [
        *TRACE_LINES[:6],
        '<timestep time="soon"/>',
        '<timestep time="9">',
        '<vehicle id="1',
    ]
    path = write_lines(tmp_path / "cut.xml", corrupt_lines)
    samples = read_fcd_vehicles(spark, path)
    for df in (
        samples,
        samples.filter("id = '1' AND time_s < 5"),
        stuck_vehicles(samples),
    ):
        with pytest.raises(PySparkException, match="bad time in trace cut.xml"):
            df.count()
    assert read_fcd_vehicles(spark, path, skip_bad=True).count() == 1

    assert load_xml(spark, path, str(tmp_path / "out")).count() == 1
    quarantine = spark.read.parquet(str(tmp_path / "out/vehicles/status=quarantine"))
    assert_same_rows(
        quarantine.select("trace", "problem", "block"),
        [
            ("cut.xml", "bad time", '<timestep time="soon"/>\n'),
            ("cut.xml", "malformed XML", '<timestep time="9">\n<vehicle id="1\n'),
        ],
    )


def test_conversion_partitions_by_trace_and_quarantines_invalid_blocks(spark, tmp_path):
    timesteps = [
        f'<timestep time="{t}">{vehicle_tag("1")}</timestep>' for t in range(3)
    ]
    write_lines(tmp_path / "in/a.xml", timesteps)
    write_lines(tmp_path / "in/b.xml", [*timesteps, "<timestep time='soon'/>"])
    fcd_to_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records = read_parsed_records(spark, str(tmp_path / "out"))
    assert records.count() == 6 and time_gaps(records, per=["trace"]).isEmpty()
    quarantined = read_output_lines(
        tmp_path / "out/records/kind=quarantine/trace=b.xml"
    )
    assert quarantined[0] == "bad time,\"<timestep time='soon'/>"


def test_truncated_opening_tag_is_not_treated_as_prolog(spark, tmp_path):
    write_lines(tmp_path / "in/whole.xml", TRACE_LINES)
    write_lines(tmp_path / "in/cut.xml", [*TRACE_LINES[:6], "<timestep "])
    with pytest.raises(PySparkException, match="malformed XML in trace cut.xml"):
        read_fcd_vehicles(spark, str(tmp_path / "in")).count()
    invalid_blocks = fcd_xml.scan_timesteps(spark, str(tmp_path / "in")).dropna(
        subset="problem"
    )
    assert collect_rows(invalid_blocks.select("trace", "block")) == [
        ("cut.xml", "<timestep \n")
    ]


def test_ignores_sample_tags_nested_in_other_elements(spark, tmp_path):
    nested = ["<wheeltrack-run>", vehicle_tag("hidden"), "</wheeltrack-run>"]
    path = write_lines(tmp_path / "day.xml", [*TRACE_LINES[:4], *nested, "</timestep>"])
    assert collect_rows(read_fcd_vehicles(spark, path).select("id")) == [("1",)]


def test_splits_single_file_across_partitions(spark, tmp_path, configure):
    blocks = [
        f'<timestep time="{t}">\n{vehicle_tag(str(t))}\n</timestep>' for t in range(500)
    ]
    configure("spark.sql.files.maxPartitionBytes", 1999)
    samples = read_fcd_vehicles(spark, write_lines(tmp_path / "long.xml", blocks))
    assert_same_rows(
        samples.select("id", "time_s"), [(str(t), float(t)) for t in range(500)]
    )
    assert samples.select(spark_partition_id()).distinct().count() > 30


def test_counts_samples_in_large_timestep(spark, tmp_path):
    tags = [
        build_tag(str(n))
        for n in range(3000)
        for build_tag in (vehicle_tag, person_tag)
    ]
    ignored = ["<!--", *tags[:600], "-->", "<container>", *tags[:600], "</container>"]
    block = [
        '<timestep time="1">',
        *tags,
        *ignored,
        vehicle_tag("a/>b"),
        "</timestep>",
        *tags,
    ]
    timesteps = read_fcd_timesteps(spark, write_lines(tmp_path / "rush.xml", block))
    assert collect_rows(timesteps) == [("rush.xml", 1.0, 3001, 3000)]


def parse_number(text):
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def parse_block(block):
    """Return the time and children of the block's first element, or (None, []) if malformed."""
    elements, open_tags, is_closed = [], [], False

    def on_start(name, attributes):
        if len(open_tags) < 2:
            elements.append((name, attributes))
        open_tags.append(name)

    def on_end(_):
        nonlocal is_closed
        open_tags.pop()
        is_closed = not open_tags

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = on_start, on_end
    try:
        parser.Parse(block, True)
    except expat.ExpatError:
        if not is_closed:
            return None, []
    return parse_number(elements[0][1].get("time")), elements[1:]


def iter_valid_blocks(data_dir):
    query = """
        SELECT trace_id, string_agg(line, chr(10) ORDER BY line_no) FROM trace_lines GROUP BY 1"""
    for trace_id, text in connect_duckdb(data_dir).sql(query).fetchall():
        for fragment in text.split("<timestep ")[1:]:
            time_s, children = parse_block(f"<timestep {fragment}")
            if time_s is not None:
                yield trace_id, time_s, children


@pytest.fixture(
    params=[("small_dir", False), ("odd_dir", False), ("odd_dir", True)], ids=str
)
def data_dir(request, as_if_huge, monkeypatch):
    fixture_name, force_large_blocks = request.param
    monkeypatch.setattr(line_tables, "LINES_PER_PAGE", 4)
    if force_large_blocks:
        monkeypatch.setattr(fcd_xml, "LARGE_BLOCK_BYTES", 0)
    return request.getfixturevalue(fixture_name)


@pytest.mark.parametrize("kind", ROAD_COLUMN_BY_KIND)
def test_samples_match_reference_parser(spark, data_dir, kind):
    road_col = ROAD_COLUMN_BY_KIND[kind]
    expected = [
        (
            trace_id,
            attrs.get("id"),
            *[parse_number(attrs.get(m)) for m in MEASURES],
            attrs.get(road_col),
            time_s,
        )
        for trace_id, time_s, children in iter_valid_blocks(data_dir)
        for name, attrs in children
        if name == kind
    ]
    assert_same_rows(getattr(ingest, f"xml_{kind}_samples")(spark, data_dir), expected)


def test_timesteps_match_reference_parser(spark, data_dir):
    expected = [
        (
            trace_id,
            time_s,
            *[
                sum(name == kind for name, _ in children)
                for kind in ROAD_COLUMN_BY_KIND
            ],
        )
        for trace_id, time_s, children in iter_valid_blocks(data_dir)
    ]
    assert_same_rows(ingest.xml_timesteps(spark, data_dir), expected)


def test_csv_round_trip_preserves_attribute_text(spark, odd_dir):
    expected = [
        (
            trace_id,
            name,
            *[
                attrs.get(field) or None
                for field in ("id", *MEASURES, ROAD_COLUMN_BY_KIND[name])
            ],
            time_s,
        )
        for trace_id, time_s, children in iter_valid_blocks(odd_dir)
        for name, attrs in children
        if name in ROAD_COLUMN_BY_KIND
    ]
    actual = ingest.xml_parsed_to_csv(spark, odd_dir)
    assert_same_rows(
        actual.withColumn("time_s", col("time_s").cast("double")), expected
    )


def test_line_and_parser_conversions_drop_different_samples(spark, tmp_path):
    # Synthetic edge cases: a single-quoted tag followed by an unclosed timestep.
    single_quoted = [
        '<timestep time="4">',
        vehicle_tag("2").replace('"', "'"),
        "</timestep>",
    ]
    unclosed = [
        '<timestep time="5">',
        vehicle_tag("1"),
        vehicle_tag("2"),
        person_tag("p1"),
    ]
    source = write_lines(
        tmp_path / "day.xml", [*TRACE_LINES[:-1], *single_quoted, *unclosed]
    )
    assert_same_rows(
        compare_conversions(spark, source),
        [("day.xml", "vehicle", 2, 2, 2), ("day.xml", "person", 2, 1, 0)],
    )


def test_conversion_comparison_totals_match_sample_counts(spark, odd_dir):
    records = connect_duckdb(odd_dir).sql(ingest.TRACE_TO_CSV_SQL).fetchall()
    line_counts = Counter(
        (trace_id, kind) for trace_id, kind, _ in records if kind in ROAD_COLUMN_BY_KIND
    )
    parser_counts = Counter(
        (trace_id, name)
        for trace_id, _, tags in iter_valid_blocks(odd_dir)
        for name, _ in tags
    )
    totals = ingest.conversion_comparison(spark, odd_dir).selectExpr(
        "trace_id", "kind", "n_both + n_lines_only", "n_both + n_parser_only"
    )
    assert_same_rows(
        totals,
        [(*key, count, parser_counts[key]) for key, count in line_counts.items()],
    )
