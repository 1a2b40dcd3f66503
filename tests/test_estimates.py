"""Tests that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import make_df, sample, read_output_lines
from tests.compare import assert_same_rows, connect_duckdb, metres, collect_rows
from wheeltrack.operators import estimates, repair
from wheeltrack.plans.derive import sample_vehicles, run_trial_audit
from wheeltrack.queries import geometry, inputs, live, traffic
from wheeltrack.queries import sql_parts as sql
from wheeltrack.queries.audits import VEHICLE_SCORECARD_SQL


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def values_within_rank_error(sorted_values, quantile, relative_error):
    min_rank = max(math.floor((quantile - relative_error) * len(sorted_values)), 1)
    return sorted_values[
        min_rank - 1 : math.ceil((quantile + relative_error) * len(sorted_values))
    ]


def test_approx_distinct_vehicle_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT lane, {sql.HOUR} AS hour_no, count(*), count(DISTINCT id) FROM {sql.ON_LANES}
        GROUP BY GROUPING SETS ((lane, hour_no), (lane))""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = collect_rows(traffic.approx_lane_vehicles(spark, data_dir))
    assert len(actual) == len(expected)
    for lane, hour_no, n_samples, n_vehicles in actual:
        assert n_samples == expected[lane, hour_no][0]
        assert n_vehicles == pytest.approx(expected[lane, hour_no][1], rel=0.03)


def test_approx_distinct_vehicle_counts_at_high_cardinality(spark):
    samples_df = spark.range(400_000).selectExpr(
        "string(id % 200000) AS id", "'bridge_0' AS lane", "id / 40 AS time_s"
    )
    counts_df = estimates.estimate_lane_vehicle_counts(samples_df)
    [overall] = counts_df.filter("hour_no IS NULL").collect()
    assert overall.n_vehicles == pytest.approx(200_000, rel=0.03)
    counts_with_duplicates_df = estimates.estimate_lane_vehicle_counts(
        samples_df.union(samples_df).repartition(3)
    )
    assert_same_rows(
        counts_with_duplicates_df.drop("n_samples"), counts_df.drop("n_samples")
    )


def test_approx_speed_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT lane, list(speed ORDER BY speed) FROM vehicle_samples
        WHERE lane != '' AND isfinite(speed) AND speed >= 0 GROUP BY lane""")
    speeds = dict(exact.fetchall())
    actual = collect_rows(traffic.approx_lane_speed_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual], [(k, len(v)) for k, v in speeds.items()]
    )
    for lane, _, *values in actual:
        for quantile, value in zip((0.15, 0.5, 0.85), values):
            assert value in values_within_rank_error(speeds[lane], quantile, 0.01)


def test_approx_jump_error_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT {sql.HOUR}, list(error ORDER BY error) FROM {sql.STEPS}
        WHERE isfinite(error) GROUP BY ALL""")
    errors = dict(exact.fetchall())
    actual = collect_rows(traffic.approx_jump_error_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual], [(k, len(v)) for k, v in errors.items()]
    )
    for hour_no, _, *values in actual:
        for quantile, value in zip((0.5, 0.99, 0.999), values):
            assert (
                min(
                    abs(value - e)
                    for e in values_within_rank_error(errors[hour_no], quantile, 0.0005)
                )
                < 1e-3
            )


def test_streaming_windows_drop_only_samples_behind_watermark(spark, data_dir):
    bounds = connect_duckdb(data_dir).sql(f"""
        WITH valid AS (FROM vehicle_samples WHERE lane != '' AND {sql.VALID_TIME}), timed AS (
            SELECT *, (SELECT max(time_s) FROM valid e WHERE e.batch_no < v.batch_no)
                - time_s >= 600 AS is_overdue
            FROM valid v)
        SELECT lane, floor(time_s / 60)::BIGINT * 60, count(*) FILTER (is_overdue IS NOT TRUE),
            count(*) FROM timed GROUP BY ALL""")
    actual = {
        row[:2]: row[2]
        for row in collect_rows(live.stream_lane_windows(spark, data_dir))
    }
    for lane, start_s, n_on_time, n_total in bounds.fetchall():
        assert n_on_time <= actual.pop((lane, start_s), 0) <= n_total
    assert not actual


def interpolation_errors(points, retained_points):
    ticks, xs, ys = zip(*retained_points)
    return [
        metres(x, y, np.interp(t, ticks, xs), np.interp(t, ticks, ys))
        for t, x, y in points
    ]


def douglas_peucker_size(points):
    size, segments = min(len(points), 2), [points]
    while segments:
        segment = segments.pop()
        errors = interpolation_errors(segment, [segment[0], segment[-1]])
        max_error_idx = int(np.argmax(errors))
        if errors[max_error_idx] > 10:
            size += 1
            segments += [segment[: max_error_idx + 1], segment[max_error_idx:]]
    return size


@pytest.mark.parametrize("piece_points", [repair.PIECE_POINTS, 200])
def test_compression_error_is_within_tolerance(
    spark, data_dir, monkeypatch, piece_points
):
    monkeypatch.setattr(repair, "PIECE_POINTS", piece_points)
    trajectories_sql = (
        f"SELECT id, list((tick, x, y) ORDER BY tick) FROM {sql.points()} GROUP BY id"
    )
    compressed = collect_rows(geometry.trajectory_compression(spark, data_dir))
    reference_size = 0
    for vehicle_id, points in connect_duckdb(data_dir).sql(trajectories_sql).fetchall():
        retained_points = sorted(row[1:] for row in compressed if row[0] == vehicle_id)
        assert set(retained_points) <= set(points)
        assert (retained_points[0], retained_points[-1]) == (points[0], points[-1])
        assert max(interpolation_errors(points, retained_points)) <= 10
        reference_size += douglas_peucker_size(points)
    assert len(set(compressed)) == len(compressed) <= 1.15 * reference_size


@pytest.mark.parametrize(
    ("moves_at", "kept"), [(None, [0]), (60_000, [0, 59_999, 60_000])]
)
def test_compression_reduces_long_standstill_to_endpoints(spark, moves_at, kept):
    x = when(col("id") >= moves_at, 6.2).otherwise(6.1).alias("x")
    samples_df = spark.range(160_000).select(
        x, col("id").cast("double").alias("time_s")
    )
    compressed_df = repair.compress(
        samples_df.withColumns({"id": lit("parked"), "y": lit(49.6)})
    )
    ticks = [row.tick for row in compressed_df.collect()]
    assert set(ticks) >= {*kept, 159_999} and len(ticks) <= 2 * len(kept)


def test_trial_audit_includes_all_rows_of_sampled_vehicles(spark, data_dir, tmp_path):
    scorecards = connect_duckdb(data_dir).sql(VEHICLE_SCORECARD_SQL)
    all_vehicles = set(scorecards.select("id, n_samples, n_stuck, n_gaps").fetchall())
    samples_df = inputs.read_vehicles(spark, data_dir)
    sampled_vehicles = set(collect_rows(run_trial_audit(samples_df, str(tmp_path))))
    assert sampled_vehicles <= all_vehicles
    assert abs(len(sampled_vehicles) - len(all_vehicles) / 10) <= 1 + math.sqrt(
        len(all_vehicles)
    )
    assert (
        set(collect_rows(run_trial_audit(samples_df.repartition(3), str(tmp_path))))
        == sampled_vehicles
    )
    for col_idx, name in enumerate(("sample", "stuck", "gaps"), 1):
        assert len(read_output_lines(tmp_path / name)) == sum(
            row[col_idx] for row in sampled_vehicles
        )


def test_sampling_returns_at_least_one_vehicle(spark):
    samples_df = make_df(
        spark, [sample(vehicle_id, t) for vehicle_id in "abc" for t in (0, 1)]
    )
    assert sample_vehicles(samples_df, fraction=0.0).count() == 2
