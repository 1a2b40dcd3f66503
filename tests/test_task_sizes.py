"""Test that larger inputs increase task count rather than task size. All samples are synthetic."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.builders import make_df, sample
from tests.compare import assert_same_rows, collect_rows
from tests.execution import shuffles
from wheeltrack.operators.encounters import leader_spacing
from wheeltrack.operators.quality import conflicting_samples
from wheeltrack.operators.routes import lane_usage, lane_visits
from wheeltrack.operators.samples import build_ordered_points
from wheeltrack.operators.sequences import MIN_SLICE_ROWS_SETTING
from wheeltrack.plans.derive import write_despiked_trace
from wheeltrack.plans.repair import read_repaired_trace, repair_trace
from wheeltrack.schemas import TABLE_SCHEMAS
from wheeltrack.session import ROWS_PER_TASK_SETTING

TASK_ROWS = 500
VEHICLES = range(1000)
TICKS = range(10)


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(ROWS_PER_TASK_SETTING, TASK_ROWS)


def make_traffic_samples(ticks=TICKS):
    """Return samples for two stationary vehicles per lane, seven metres apart."""
    return [
        sample(str(n), tick, lane=f"e{n // 2}", pos=n % 2 * 7.0)
        for n in VEHICLES
        for tick in ticks
    ]


def assert_task_size_bounded(df, task_id_fn=spark_partition_id):
    task_sizes = df.select(task_id_fn().alias("task")).groupBy("task").count()
    assert max(size for _, size in collect_rows(task_sizes)) <= 2 * TASK_ROWS


def test_leader_spacing_bounds_task_size(spark):
    actual = leader_spacing(make_df(spark, make_traffic_samples()))
    assert_task_size_bounded(actual)
    assert len(shuffles(actual)) == 1
    expected = [
        (str(n), tick, None if n % 2 else str(n + 1))
        for n in VEHICLES
        for tick in TICKS
    ]
    assert_same_rows(actual.select("id", "tick", "leader_id"), expected)


@pytest.mark.parametrize("n_vehicles", [1, 1000])
def test_find_duplicate_samples_bounds_task_size(spark, configure, n_vehicles):
    configure(MIN_SLICE_ROWS_SETTING, 100)
    keys = [(str(n % n_vehicles), float(n)) for n in range(6000)]
    rows = [sample(*key, speed=speed) for key in keys for speed in (1.0, 2.0)]
    actual = conflicting_samples(make_df(spark, rows))
    assert_task_size_bounded(actual)
    assert_same_rows(actual, [(*key, 2, 2, 0, 0) for key in keys])


def test_repair_trace_bounds_task_size(spark, tmp_path):
    samples_path, resends_path, output_path = (
        str(tmp_path / name) for name in ("samples", "resends", "output")
    )
    make_df(spark, make_traffic_samples([0, *TICKS[2:]])).write.parquet(samples_path)
    resends = [sample(str(n), 2, resend_id=n) for n in VEHICLES]
    make_df(spark, resends, TABLE_SCHEMAS["vehicle_resends"]).write.parquet(
        resends_path
    )
    repair_trace(spark, samples_path, resends_path, output_path)
    repaired = read_repaired_trace(spark, output_path)
    assert_task_size_bounded(repaired, input_file_name)
    origins = {1: "filled", 2: "resent"}
    expected = [
        (str(n), tick, origins.get(tick, "recorded"))
        for n in VEHICLES
        for tick in TICKS
    ]
    assert_same_rows(repaired.select("id", "tick", "origin"), expected)


@pytest.mark.parametrize("follow", [lane_usage, lane_visits])
def test_lane_operators_bound_task_size_with_single_shuffle(spark, follow):
    rows = [sample(str(n), tick, lane=f"e{tick}") for n in VEHICLES for tick in TICKS]
    actual = follow(make_df(spark, rows))
    assert_task_size_bounded(actual)
    assert len(shuffles(actual)) == 1
    expected = [(row["id"], row["lane"], 1) for row in rows]
    assert_same_rows(actual.select("id", "lane", "n_samples"), expected)


def test_despiking_bounds_task_size(spark, tmp_path):
    rows = [
        row | {"x": 7.0} if row["time_s"] == 4 else row
        for row in make_traffic_samples()
    ]
    cleaned = write_despiked_trace(make_df(spark, rows), str(tmp_path))
    assert_task_size_bounded(cleaned, input_file_name)
    expected = [
        (str(n), tick, 6.1, 49.6) for n in VEHICLES for tick in TICKS if tick != 4
    ]
    assert_same_rows(cleaned, expected)


def test_despiking_bounds_task_size_with_skewed_tick(spark, configure, tmp_path):
    configure(MIN_SLICE_ROWS_SETTING, 100)
    # Two vehicles send thousands of samples in one second. Only "1" has an outlier as its earliest.
    burst = [
        sample(vehicle_id, 4 + n / 4000) for vehicle_id in "01" for n in range(3000)
    ]
    samples = make_df(
        spark,
        [
            *make_traffic_samples(),
            *burst,
            sample("0", 4.5, x=5.0),
            sample("1", 4, x=5.0),
        ],
    )
    points, window = build_ordered_points(samples)
    assert window.has_heavy_ties
    assert_task_size_bounded(points)
    assert (
        max(n_rows for _, n_rows in shuffles(points))
        <= len(make_traffic_samples()) + TASK_ROWS
    )
    expected_keys = {(str(n), tick) for n in VEHICLES for tick in TICKS} - {("1", 4)}
    cleaned = write_despiked_trace(samples, str(tmp_path))
    assert_same_rows(cleaned, [(*key, 6.1, 49.6) for key in expected_keys])
