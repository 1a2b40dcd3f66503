"""Test that spatial joins match brute-force results without a full cross join."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import make_df, sample
from tests.compare import assert_same_rows, metres, collect_rows
from wheeltrack.operators import encounters
from wheeltrack.operators.lane_geometry import join_nearby_lanes
from wheeltrack.operators.nearest import find_nearest_candidates


@pytest.mark.parametrize(
    ("centre", "spread"),
    [
        ((6.1, 49.6), (1e-4, 1e-4)),
        ((180.0, 0.0), (1e-4, 1e-4)),
        ((0.0, 89.9998), (180.0, 2e-4)),
    ],
    ids=["town", "date line", "pole"],
)
def test_nearest_candidates_match_brute_force_on_dense_sites(spark, centre, spread):
    rng = random.Random(6)

    def random_position(scale):
        x, y = (
            mid + scale * rng.uniform(-delta, delta)
            for mid, delta in zip(centre, spread)
        )
        return (x + 180) % 360 - 180, min(y, 90.0)

    sites = [random_position(rng.choice([1, 0.01])) for _ in range(3000)]
    probes = [random_position(3) for _ in range(150)]
    pairs = find_nearest_candidates(
        make_df(spark, probes, "x double, y double"),
        make_df(spark, sites, "x double, y double").withColumn("site", lit(0)),
        keys=[],
        radius_m=10.0,
    )
    nearest = [
        (*probe, min(metres(*probe, *site) for site in sites)) for probe in probes
    ]
    actual = (
        pairs.groupBy("x", "y")
        .agg(F.min("distance_m").alias("least"))
        .filter("least <= 10")
    )
    assert_same_rows(actual, [row for row in nearest if row[2] <= 10])
    assert 0 < pairs.count() < len(probes) * len(sites) / 10


def test_colocated_vehicles_do_not_cause_join_explosion(spark, monkeypatch):
    route = [sample("bus", tick, x=6.1 + tick / 1e4) for tick in range(10)]
    parked = [sample(str(n), 0) for n in range(1000)]
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(encounters, "materialize", record_row_count)
    samples = make_df(spark, route + parked)
    assert collect_rows(encounters.detect_person_rides(samples, samples)) == [
        ("bus", "bus", 0, 9, 10)
    ]
    assert max(row_counts) <= len(route + parked)


@pytest.mark.parametrize("latitude", [0.0, -47.3, 89.99])
def test_grid_join_finds_all_lanes_within_radius(spark, latitude):
    rng = np.random.default_rng(8)
    degrees_per_metre = np.array([1 / np.cos(np.radians(latitude)), 1]) / 111_195

    def random_points(count):
        return rng.uniform(-200, 200, (count, 2)) * degrees_per_metre + (0, latitude)

    points = random_points(1500)
    starts = random_points(40)
    ends = random_points(40)
    # Edge cases: a zero-length lane, an east-west lane and a north-south lane.
    ends[0], ends[1, 1], ends[2, 0] = starts[0], starts[1, 1], starts[2, 0]
    expected = []
    for point_id, point in enumerate(points):
        scale = 111_195 * np.array([np.cos(np.radians(point[1])), 1])
        to_point = (point - starts) * scale
        to_end = (ends - starts) * scale
        projection = (to_point * to_end).sum(1) / np.maximum((to_end**2).sum(1), 1e-30)
        distances = np.linalg.norm(
            to_point - projection.clip(0, 1)[:, None] * to_end, axis=1
        )
        expected += [
            (point_id, lane) for lane in np.flatnonzero(distances < 10.0005).tolist()
        ]

    positions = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    lanes = [
        (lane, *segment)
        for lane, segment in enumerate(np.hstack([starts, ends]).tolist())
    ]
    actual = join_nearby_lanes(
        make_df(spark, positions, "point int, x double, y double"),
        make_df(spark, lanes, "lane int, x0 double, y0 double, x1 double, y1 double"),
        radius_m=10.0,
    )
    assert_same_rows(actual.select("point", "lane"), expected)
