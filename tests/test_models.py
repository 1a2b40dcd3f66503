"""Evaluate the models on held-out data. Injected faults are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import make_df, sample
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.odd_tables import simulate_drive
from wheeltrack.models.anomalies import score_vehicles
from wheeltrack.models.speed_forecast import forecast_lane_speeds
from wheeltrack.models.stuck_risk import predict_stuck_risk
from wheeltrack.queries import inputs, learning
from wheeltrack.queries import sql_parts as sql


def held_out(vehicle_id):
    return zlib.crc32(vehicle_id.encode()) % 4 == 0


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_lane_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    speeds = connect_duckdb(data_dir).sql(f"""
        SELECT lane, floor(time_s / 300)::BIGINT * 300 AS start_s, avg(speed) AS speed
        FROM vehicle_samples WHERE lane != '' AND {sql.VALID_TIME} AND speed BETWEEN 0 AND 70
        GROUP BY ALL""").df()
    window_starts = sorted(set(speeds.start_s))
    is_test = speeds.start_s >= window_starts[-math.ceil(len(window_starts) / 4)]
    forecast = learning.lane_speed_forecast(spark, data_dir).toPandas()
    assert_same_rows(
        forecast.iloc[:, :3].itertuples(index=False),
        speeds[is_test].itertuples(index=False),
    )

    def mae(predicted):
        return (forecast.actual_speed - predicted).abs().mean()

    global_mean = speeds[~is_test].speed.mean()
    lane_means = forecast.lane.map(
        speeds[~is_test].groupby("lane").speed.mean()
    ).fillna(global_mean)
    assert (
        mae(forecast.predicted_speed) < 0.95 * mae(lane_means) < 0.9 * mae(global_mean)
    )


def test_forecast_does_not_leak_future_data(spark, small_dir):
    samples = inputs.read_vehicles(spark, small_dir)
    perturbed_speed = expr("if(time_s >= 12000 AND speed <= 70, speed / 2, speed)")
    baseline_df, perturbed_df = (
        forecast_lane_speeds(df).where("start_s <= 12000").drop("actual_speed")
        for df in (samples, samples.withColumn("speed", perturbed_speed))
    )
    assert not baseline_df.where("start_s = 12000").isEmpty()
    assert_same_rows(baseline_df, perturbed_df)


def test_stuck_risk_ranks_stuck_halts_higher(spark, medium_dir):
    halts = connect_duckdb(medium_dir).sql(
        f"SELECT id, x, y, lane, n_samples >= 300 FROM {sql.positions(sql.LOCATED, 10)}"
    )
    actual = collect_rows(learning.stuck_risk_model(spark, medium_dir))
    assert_same_rows(
        [row[:5] for row in actual], [h for h in halts.fetchall() if held_out(h[0])]
    )
    stuck_risks, moved_risks = (
        [row[5] for row in actual if row[4] is label] for label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(stuck_risks, moved_risks)).mean() + 1) / 2
    assert roc_auc > 0.8


def test_stuck_risk_does_not_leak_held_out_labels(spark, small_dir):
    samples = inputs.read_vehicles(spark, small_dir)
    baseline_df = predict_stuck_risk(samples)
    future_rows = [
        sample(row.id, 20_000 + t, x=row.x, y=row.y, lane=row.lane)
        for row in baseline_df.collect()
        for t in range(300)
    ]
    perturbed_df = predict_stuck_risk(samples.union(make_df(spark, future_rows)))
    assert perturbed_df.where("NOT is_stuck").isEmpty()
    assert_same_rows(perturbed_df.drop("is_stuck"), baseline_df.drop("is_stuck"))


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_lane_clusters_have_low_inertia(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_samples = (
        connect_duckdb(data_dir)
        .sql(
            f"""
        SELECT lane, {sql.HOUR} AS hour_no, speed FROM vehicle_samples
        WHERE lane != '' AND time_s >= 0 AND time_s < 1e12 AND speed BETWEEN 0.1 AND 70"""
        )
        .df()
    )
    lane_stats = (
        valid_samples.groupby("lane").speed.agg(["mean", "size"]).query("size >= 100")
    )
    clusters = (
        learning.lane_profile_clusters(spark, data_dir).toPandas().set_index("lane")
    )
    assert clusters.n_samples.to_dict() == lane_stats["size"].to_dict()

    hourly_speeds = valid_samples.pivot_table("speed", "lane", "hour_no").loc[
        lane_stats.index
    ]
    profiles = hourly_speeds.div(lane_stats["mean"], axis=0).fillna(1)
    centroids = profiles.groupby(clusters.cluster).mean()
    sq_distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1), axis=1
    )
    assert (
        sq_distances.idxmin() == clusters.cluster.loc[lane_stats.index]
    ).mean() >= 0.98
    assert (
        sq_distances.min().sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_vehicle_type_model_beats_majority_class_baseline(spark, medium_dir):
    vehicles = connect_duckdb(medium_dir).sql("""
        WITH typed AS (
            SELECT trace_id, string_split(line, '"')[2] AS id, string_split(line, '"')[10] AS kind,
                count(*) AS n
            FROM trace_lines
            WHERE regexp_full_match(line, replace(' *<vehicle id=# x=# y=# angle=# '
                || 'type=# speed=# pos=# lane=# slope=#/> *', '#', '"[^"]+"')) GROUP BY ALL)
        SELECT trace_id, id, first(kind ORDER BY n DESC, kind) FROM typed
        GROUP BY trace_id, id HAVING sum(n) >= 30""").fetchall()
    predictions = collect_rows(learning.vehicle_type_model(spark, medium_dir))
    assert_same_rows(
        [row[:3] for row in predictions], [row for row in vehicles if held_out(row[1])]
    )
    [(majority_class, _)] = Counter(
        row[2] for row in vehicles if not held_out(row[1])
    ).most_common(1)
    accuracy = np.mean([actual == predicted for *_, actual, predicted in predictions])
    assert accuracy > np.mean([row[2] == majority_class for row in predictions]) + 0.2


def test_injected_faults_are_flagged_with_correct_reason(spark):
    rng = random.Random(4)
    rows = [row for n in range(40) for row in simulate_drive(rng, str(n), 0, 120)]
    rows += [
        {**row, "speed": row["speed"] * 3.6}
        for row in simulate_drive(rng, "speed_scale", 0, 120)
    ]
    rows += [
        {**row, "angle": row["angle"] + 180}
        for row in simulate_drive(rng, "heading", 0, 120)
    ]
    rows += [
        {**row, "x": 6.1, "y": 49.6}
        for row in simulate_drive(rng, "frozen_position", 0, 120)
    ]
    rows += simulate_drive(rng, "two_places", 0, 120)
    rows += [
        {**row, "x": row["x"] + 0.02}
        for row in simulate_drive(rng, "two_places", 0, 120)
    ]
    rows += (
        simulate_drive(rng, "oversampled", 0, 120) * 2
        + simulate_drive(rng, "dropouts", 0, 360)[::3]
    )
    rows += [sample("single", 0), sample("blank", 0, speed=None, angle=math.nan)]
    flagged = (
        score_vehicles(make_df(spark, rows)).where("is_anomaly").select("id", "reason")
    )
    faults = [
        "speed_scale",
        "heading",
        "frozen_position",
        "two_places",
        "oversampled",
        "dropouts",
    ]
    assert_same_rows(flagged, zip(faults, faults))


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (learning.lane_speed_forecast, "predicted_speed", 0, 70),
        (learning.stuck_risk_model, "risk", 0, 1),
        (learning.lane_profile_clusters, "cluster", 0, 3),
        (learning.vehicle_type_model, "predicted_type", "car", "car"),
        (learning.trajectory_anomaly_scores, "score", 0, 1000),
    ],
)
def test_model_outputs_stay_in_range_on_edge_case_rows(
    spark, odd_dir, query, column, low, high
):
    assert all(
        low <= value <= high
        for (value,) in collect_rows(query(spark, odd_dir).select(column))
    )
