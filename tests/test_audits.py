"""Tests for the four audits, using hand-written cases at and around their thresholds."""

import math

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_df, sample, write_lines
from tests.compare import assert_same_rows, collect_rows
from wheeltrack import (
    format_report,
    lane_counts,
    position_jumps,
    read_trace_csv,
    step_distances,
    stuck_vehicles,
    time_gaps,
    with_tick,
)


def report_lines(findings_df, kind):
    return [line for (line,) in collect_rows(format_report(findings_df, kind))]


def test_lane_report_counts_samples_and_sorts_lexicographically(spark):
    lanes = ["e2_0", "e2_0", "e2_0", "e2_1", "e10_0", ":j3_0_0"]
    samples_df = make_df(spark, [sample("1", 0, lane=lane) for lane in lanes])
    expected = [":j3_0_0\t1", "e10_0\t1", "e2_0\t3", "e2_1\t1"]
    assert report_lines(lane_counts(samples_df), "lanes") == expected
    persons_df = samples_df.withColumnRenamed("lane", "edge")
    assert report_lines(lane_counts(persons_df, key="edge"), "lanes") == expected


@pytest.mark.parametrize("raw", [False, True])
def test_stuck_vehicles_require_300_samples_at_same_position(spark, tmp_path, raw):
    stops = [
        (1, range(299), "6.1", "a", 0),
        (2, range(300), "6.1", "a", 5),
        (3, [*range(150), *range(1000, 1150)], "6.1", "a", 0),
        (4, range(150), "6.1", "a", 0),
        (4, range(150, 300), "6.1", "b", 0),
        (5, range(150), "6.1", "a", 0),
        (5, range(150, 300), "6.10", "a", 0),
        (10, range(300), "6.1", "a", 0),
        (10, range(300, 600), "6.2", "a", 0),
    ]
    lines = [
        f"{vehicle_id},{x},49.6,0,{speed},5,{lane},{tick}.00"
        for vehicle_id, ticks, x, lane, speed in stops
        for tick in ticks
    ]
    samples_df = read_trace_csv(spark, write_lines(tmp_path / "v.csv", lines), raw=raw)
    numeric_match_lines = [] if raw else ["id: 5 count = 300, min = 0, max = 299"]
    assert report_lines(stuck_vehicles(samples_df), "stuck") == [
        "id: 10 count = 300, min = 0, max = 299",
        "id: 10 count = 300, min = 300, max = 599",
        "id: 2 count = 300, min = 0, max = 299",
        "id: 3 count = 300, min = 0, max = 1149",
        *numeric_match_lines,
    ]


@pytest.mark.parametrize("compat", [False, True])
def test_time_gaps_flag_steps_other_than_one_second(spark, compat):
    times_by_id = {
        "1": [2, 0, 1],
        "2": [0, 1, 5, 6, 10],
        "3": [4, 5, 5, 6],
        "4": [7],
        "5": [0.0, 0.5, 1.0],
        "6": [-1, 3],
        "10": [0, 2],
        None: [0, 9],
    }
    samples_df = make_df(
        spark,
        [
            sample(vehicle_id, t)
            for vehicle_id, times in times_by_id.items()
            for t in times
        ],
    )
    gap_after_minus_one = [] if compat else ["id: 6 -1-3"]
    assert report_lines(time_gaps(samples_df, compat=compat), "gaps") == [
        "id: 2 1-5",
        "id: 2 6-10",
        "id: 3 5-5",
        "id: 5 0-0",
        *gap_after_minus_one,
        "id: 10 0-2",
    ]


def test_time_gaps_with_custom_step(spark):
    samples_df = make_df(spark, [sample("a", t) for t in (0, 5, 10, 11)])
    assert collect_rows(time_gaps(samples_df, step=5)) == [("a", 10, 11)]


# id, time, x, y, speed, then the expected (distance, is_jump) in double and single precision.
MOTION_CASES = [
    ("1", 0, 6.1, 49.6, 0, (None, False), (None, False)),
    ("1", 1, 6.1, 49.6001, 11.1, (11.119, False), (11.453, False)),
    ("1", 2, 6.1, 49.6101, 13.89, (1111.949, True), (1111.763, True)),
    ("1", 3, 6.1, 49.6101, 10, (0.0, False), (0.0, False)),
    ("1", 4, 6.1, 49.6101, 10.01, (0.0, True), (0.0, True)),
    ("2", 0, 6.1, 49.6, 11.1, (None, False), (None, False)),
    ("2", 5, 6.1, 49.6005, 11.1, (55.597, True), (55.567, True)),
    ("3", 0, 0, 49.6, 0, (None, False), (None, False)),
    ("3", 1, 0.01, 49.6, 0, (720.676, True), (720.676, False)),
    ("3", 2, 0, 49.6, 0, (720.676, True), (720.676, True)),
    ("4", 0, 6.1, 49.6, 0, (None, False), (None, False)),
    ("4", 1, 6.1, 49.600089, 0, (9.896, False), (10.18, True)),
    ("5", 0, 6.1, 49.6, 0, (None, False), (None, False)),
    ("5", 1, 6.1, 49.7, math.nan, (11119.493, False), (11119.747, False)),
]


@pytest.fixture
def motion(spark):
    return make_df(
        spark,
        [
            sample(vehicle_id, t, x=x, y=y, speed=speed)
            for vehicle_id, t, x, y, speed, *_ in MOTION_CASES
        ],
    )


@pytest.mark.parametrize("compat", [False, True])
def test_step_distances_and_position_jumps(motion, compat):
    expected = [(row[0], row[1], *row[5 + compat]) for row in MOTION_CASES]
    distances_df = step_distances(motion, compat).selectExpr(
        "id", "tick", "round(distance_m, 3)"
    )
    assert_same_rows(distances_df, [row[:3] for row in expected])
    jumps_df = position_jumps(motion, compat=compat).select("id", "tick")
    assert_same_rows(jumps_df, [row[:2] for row in expected if row[3]])


def test_compat_jump_report_shows_single_precision_speed(motion):
    lines = report_lines(position_jumps(motion, compat=True), "jumps")
    assert lines[1] == "1 - 4 d: 0.0 s: 10.010000228881836"


def test_higher_tolerance_flags_fewer_jumps(motion):
    assert collect_rows(
        position_jumps(motion, tolerance=1000).select("id", "tick")
    ) == [("1", 2)]


def test_position_jumps_sort_raw_time_strings_numerically(spark, tmp_path):
    lines = [f"1,6.1,{49.6 + t / 1e4:.4f},0,11.1,5,a,{t}" for t in (8, 9, 10, 11)]
    samples_df = read_trace_csv(spark, write_lines(tmp_path / "v.csv", lines), raw=True)
    assert position_jumps(samples_df).isEmpty()


def test_ticks_truncate_toward_zero(spark):
    expected_ticks = {
        12.9: (12, 12),
        -0.5: (0, 0),
        86399.999: (86399, 86400),
        16777217.0: (16777217, 16777216),
        1704067260.0: (1704067260, 1704067200),
        1e12: (None, None),
        math.inf: (None, None),
    }
    samples_df = make_df(spark, [sample("1", time_s) for time_s in expected_ticks])
    for compat in (False, True):
        actual = dict(
            collect_rows(with_tick(samples_df, compat).select("time_s", "tick"))
        )
        assert actual == {
            time_s: tick_by_mode[compat]
            for time_s, tick_by_mode in expected_ticks.items()
        }


def test_ids_are_cast_to_int_only_in_compat_mode(spark):
    zero_padded_df = make_df(spark, [sample("007", 0), sample("7", 5)])
    assert time_gaps(zero_padded_df).isEmpty()
    assert report_lines(time_gaps(zero_padded_df, compat=True), "gaps") == ["id: 7 0-5"]

    non_numeric_df = make_df(spark, [sample("veh1", 0), sample("veh1", 5)])
    assert collect_rows(time_gaps(non_numeric_df)) == [("veh1", 0, 5)]
    with pytest.raises(PySparkException, match="not a 32-bit integer"):
        time_gaps(non_numeric_df, compat=True).collect()


def test_format_report_rejects_unknown_kind(motion):
    with pytest.raises(ValueError, match="kind must be"):
        format_report(motion, "speeding")
