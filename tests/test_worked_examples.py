"""Test queries on small synthetic inputs against hand-computed results."""

import math

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, sample, vehicle_tag
from tests.compare import assert_same_rows
from wheeltrack.queries import catalog
from wheeltrack.schemas import TABLE_SCHEMAS


def latitude_north_by(metres: float) -> float:
    """Return the latitude the given distance north of the default sample position."""
    return 49.6 + math.degrees(metres / 6_371_000)


def with_line_numbers(*lines: str) -> list[tuple]:
    return [(1, line_no, line) for line_no, line in enumerate(lines, 1)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, vehicle_samples=(), **other_tables):
        tables = {"vehicle_samples": vehicle_samples, **other_tables}
        for table_name, schema in TABLE_SCHEMAS.items():
            arrow_table = make_arrow_table(tables.get(table_name, ()), schema)
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return catalog()[name](spark, str(tmp_path))

    return run_query


def test_jump_causes(run):
    rows = [sample(vehicle_id, 0) for vehicle_id in "abcd"]
    rows += [
        sample("a", 5, y=latitude_north_by(50), speed=10),
        sample("b", 1, y=latitude_north_by(5), speed=30),
    ]
    rows += [sample("c", 1, y=latitude_north_by(100)), sample("c", 2)]
    rows += [
        sample("d", 1, y=latitude_north_by(100)),
        sample("d", 2, y=latitude_north_by(100)),
    ]
    expected = [
        ("a", 5, 50.0, 10.0, "timing"),
        ("b", 1, 5.0, 30.0, "speed"),
        ("c", 1, 100.0, 0.0, "outlier"),
        ("c", 2, 100.0, 0.0, "outlier"),
        ("d", 1, 100.0, 0.0, "teleport"),
    ]
    assert_same_rows(run("jump_causes", rows), expected)


def test_gap_causes(run):
    times_by_vehicle = {"a": [0, 9, 9], "b": [0, 9, 310], "c": [0, 9], "d": [0, 1, 3]}
    rows = [
        sample(vehicle_id, t)
        for vehicle_id, times in times_by_vehicle.items()
        for t in times
    ]
    expected = [(vehicle_id, 0, 9, "outage") for vehicle_id in "abc"]
    expected += [
        ("a", 9, 9, "repeat"),
        ("b", 9, 310, "switched_off"),
        ("d", 1, 3, "dropout"),
    ]
    assert_same_rows(run("gap_causes", rows), expected)


def test_stuck_exits(run):
    rows = [sample(vehicle_id, t) for vehicle_id in "abc" for t in range(300)]
    rows += [
        sample("a", 300, y=latitude_north_by(14), speed=5),
        sample("b", 305, y=latitude_north_by(14), speed=None),
    ]
    expected = [
        ("a", 299, 300, 14.0, "drove_on"),
        ("b", 299, 305, 14.0, "teleported"),
        ("c", 299, None, None, "vanished"),
    ]
    assert_same_rows(run("stuck_exits", rows).drop("x", "y", "lane"), expected)


def test_leader_spacing(run):
    positions = [("a", 10.0), ("a", 30.0), ("c", 25.0), ("b", 25.0), ("d", -1.0)]
    actual = run(
        "leader_spacing",
        [sample(vehicle_id, 0.5, pos=pos) for vehicle_id, pos in positions],
    )
    expected = [
        ("a", 10.0, "b", 15.0),
        ("b", 25.0, None, None),
        ("c", 25.0, None, None),
    ]
    assert_same_rows(actual.drop("lane", "tick"), expected)


def test_trip_summaries(run):
    rows = [
        sample("a", 0, speed=4),
        sample("a", 1, y=latitude_north_by(12), speed=8),
        sample("a", 301, y=latitude_north_by(900), speed=-1),
        sample("a", 602, y=latitude_north_by(905), speed=None),
    ]
    expected = [("a", 0, 301, 3, 12.0, 6.0), ("a", 602, 602, 1, 0.0, None)]
    assert_same_rows(run("trip_summaries", rows), expected)


def test_origin_destination_flows(run):
    visits = [
        ("a", 3590, "n"),
        ("a", 3610, "s"),
        ("b", 0, "n"),
        ("b", 40, "s"),
        ("b", 3600, "?"),
    ]
    lanes = [{"lane": "n", "district": "North"}, {"lane": "s", "district": "South"}]
    rows = [sample(vehicle_id, t, lane=lane) for vehicle_id, t, lane in visits]
    actual = run("origin_destination_flows", rows, road_lanes=lanes)
    assert_same_rows(actual, [(0, "North", "South", 2, 30.0), (1, None, None, 1, 0.0)])


def test_xml_tag_validation(run):
    valid_tag = vehicle_tag("1")
    invalid_tag = vehicle_tag("a,b")
    lines = with_line_numbers(
        valid_tag,
        '<timestep time="0">',
        f"\t{valid_tag} ",
        invalid_tag,
        "</timestep>",
        invalid_tag,
    )
    expected = [(1, 1, False, True), (1, 4, True, False), (1, 6, True, True)]
    assert_same_rows(run("xml_tag_validation", trace_lines=lines), expected)


def test_timestep_clock_check(run):
    lines = with_line_numbers(
        *(f'<timestep time="{t}"/>' for t in (0, "1.00", 1, "soon", 4, -2))
    )
    expected = [
        (1, 3, 1.0, 1.0, "repeat"),
        (1, 5, 1.0, 4.0, "step"),
        (1, 6, 4.0, -2.0, "backward"),
    ]
    assert_same_rows(run("timestep_clock_check", trace_lines=lines), expected)


def test_sample_field_profile(run):
    rows = [
        sample(" a", 0, x=181.0, angle=360.0),
        sample(None, -1, x=math.nan, lane=""),
    ]
    actual = run("sample_field_profile", rows).select(
        "field", "n_rows", "n_null", "n_invalid"
    )
    invalid_fields = [
        ("id", 2, 1, 1),
        ("x", 2, 0, 2),
        ("time_s", 2, 0, 1),
        ("lane", 2, 0, 1),
    ]
    assert_same_rows(
        actual,
        invalid_fields + [(field, 2, 0, 0) for field in ("y", "angle", "speed", "pos")],
    )


def test_conflicting_samples(run):
    rows = [sample("a", 1, speed=math.nan, batch_no=n) for n in (2, 5)]
    rows += [
        sample("b", 1),
        sample("b", 1),
        sample("b", 1, lane=None),
        sample("b", 1.5),
    ]
    expected = [("a", 1.0, 2, 1, 2, 5), ("b", 1.0, 3, 2, 0, 0)]
    assert_same_rows(run("conflicting_samples", rows), expected)


def test_delivery_lateness(run):
    rows = [
        sample(None, 1000),
        *(sample("a", t, batch_no=3) for t in (399, 400, 1000, 2000)),
    ]
    expected = [(0, None, 1, 0, 0, None), (3, 1000.0, 4, 2, 1, 601.0)]
    assert_same_rows(run("delivery_lateness", rows), expected)


def test_outage_timeline(run):
    rows = [
        sample("a", 0),
        sample("a", 3),
        sample("b", 1),
        sample("b", 1.5),
        sample("b", 302),
    ]
    expected = [
        (0, 1, 0, 0.0),
        (1, 1, 1, 0.5),
        (2, 0, 1, 1.0),
        (3, 1, 0, 0.0),
        (302, 1, 0, 0.0),
    ]
    assert_same_rows(run("outage_timeline", rows), expected)
