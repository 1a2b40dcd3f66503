"""Map matching tests. The samples' lane column is the ground truth; the matcher never reads it."""

import random
from itertools import groupby, pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import make_df, sample
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.execution import shuffles, spy_on_dataframes
from tests.odd_tables import simulate_drive, make_street_grid
from wheeltrack.operators import map_matching
from wheeltrack.operators.map_matching import match_routes
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.queries.geometry import trajectory_map_matching
from wheeltrack.schemas import TABLE_SCHEMAS


def run_map_matching(spark, rows, lanes=None, **options):
    lanes = make_df(spark, lanes or make_street_grid(), TABLE_SCHEMAS["road_lanes"])
    return match_routes(make_df(spark, rows).drop("lane"), lanes, **options)


def collect_route(spark, rows, lanes=None, **options):
    return (
        run_map_matching(spark, rows, lanes, **options)
        .dropna()
        .orderBy("step_no")
        .collect()
    )


def eastbound_samples(ticks, y=49.6, start_s=0):
    """Return samples moving east along a row of the street grid at ten seconds per lane."""
    return [
        sample("v", start_s + tick, x=6.1 + (tick + 0.5) / 1e4, y=y) for tick in ticks
    ]


def assert_routes_connected(spark, data_dir, routes_df):
    lanes = {row.lane: row for row in inputs.read_lanes(spark, data_dir).collect()}
    ordered_df = routes_df.filter("lane IS NOT NULL").orderBy("id", "step_no")
    for _, steps in groupby(ordered_df.collect(), lambda row: row.id):
        steps = list(steps)
        assert [step.step_no for step in steps] == list(range(1, len(steps) + 1))
        for prev, curr in pairwise(steps):
            from_lane = lanes[prev.lane]
            to_lane = lanes[curr.lane]
            is_adjacent = (
                from_lane.to_node == to_lane.from_node or from_lane.edge == to_lane.edge
            )
            assert curr.leg_no == prev.leg_no + 1 or (
                curr.leg_no == prev.leg_no and is_adjacent
            )
            assert prev.first_tick <= curr.first_tick


def test_outliers_and_chunk_boundaries_do_not_change_route(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(map_matching, "PIECE_POINTS", 60)
    rows = simulate_drive(random.Random(1), "v", 0, 160)
    expected_lanes = [lane for lane, _ in groupby(row["lane"] for row in rows)]
    # Inject synthetic outliers: two positions on other streets and one far from any street.
    rows[20]["y"] += 0.0007
    rows[75]["x"] -= 0.001
    rows[100]["x"] = 0.0
    route = collect_route(spark, rows)
    assert [step.lane for step in route] == expected_lanes
    assert {step.leg_no for step in route} == {1}


def test_gap_is_filled_with_shortest_path(spark):
    route = collect_route(spark, eastbound_samples([*range(8), *range(22, 30)]))
    assert [
        (s.lane, s.first_tick, s.last_tick, s.n_points, s.is_inferred) for s in route
    ] == [
        ("e0to1_0", 0, 7, 8, False),
        ("e1to2_0", 7, 22, 0, True),
        ("e2to3_0", 22, 29, 8, False),
    ]


def test_multi_kilometre_gap_is_filled_when_drivable(spark):
    node_xs = [6.1, 6.101, 6.12, 6.145, 6.146]
    lanes = [
        {
            "lane": f"{n}_0",
            "edge": str(n),
            "from_node": n,
            "to_node": n + 1,
            "y0": 49.6,
            "y1": 49.6,
        }
        | {"x0": x0, "x1": x1}
        for n, (x0, x1) in enumerate(pairwise(node_xs))
    ]
    route = collect_route(
        spark,
        eastbound_samples(range(8)) + eastbound_samples(range(451, 459), start_s=-300),
        lanes,
    )
    assert [(s.leg_no, s.lane, s.is_inferred) for s in route] == [
        (1, "0_0", False),
        (1, "1_0", True),
        (1, "2_0", True),
        (1, "3_0", False),
    ]


def test_off_road_points_are_counted_and_match_with_larger_radius(spark):
    rows = eastbound_samples(range(2, 8), y=49.6 - 12 / 111_195)
    assert collect_rows(run_map_matching(spark, rows)) == [
        ("v", None, None, None, 2, 7, 6, False)
    ]
    assert [(s.lane, s.n_points) for s in collect_route(spark, rows, radius_m=30)] == [
        ("e0to1_0", 6)
    ]


def test_noisy_routes_are_independent_of_chunk_size(spark, monkeypatch):
    rng = random.Random(4)
    rows = [
        row for vehicle_id in "abc" for row in simulate_drive(rng, vehicle_id, 0, 148)
    ]
    # Add synthetic noise, strong enough to make lanes ambiguous and leave some points unmatched.
    for row in rows:
        row["x"], row["y"] = rng.gauss(row["x"], 6e-5), rng.gauss(row["y"], 4e-5)
    expected = collect_rows(run_map_matching(spark, rows))
    assert sum(row[6] for row in expected) == len(rows) and any(
        row[3] is None for row in expected
    )
    for chunk_size in (3, 49):
        monkeypatch.setattr(map_matching, "PIECE_POINTS", chunk_size)
        assert_same_rows(run_map_matching(spark, rows), expected)


def test_teleport_and_new_trip_start_new_legs(spark):
    teleported_rows = eastbound_samples(range(8), y=49.6021, start_s=8)
    route = collect_route(
        spark,
        eastbound_samples(range(8))
        + teleported_rows
        + eastbound_samples(range(8), start_s=900),
    )
    assert [(s.leg_no, s.lane) for s in route] == [
        (1, "e0to1_0"),
        (2, "e12to13_0"),
        (3, "e0to1_0"),
    ]


def test_routes_agree_with_reported_lanes(spark, small_dir):
    routes_df = trajectory_map_matching(spark, small_dir)
    assert_routes_connected(spark, small_dir, routes_df)
    conn = connect_duckdb(small_dir)
    conn.register("routes", routes_df.dropna().filter(~col("is_inferred")).toArrow())
    assert (
        collect_rows(routes_df.agg(F.sum("n_points")))
        == conn.sql(sql.points()).count("*").fetchall()
    )
    [(agreement,)] = conn.sql(
        f"""
        SELECT avg((s.lane IS NOT DISTINCT FROM r.lane)::INT)
        FROM {sql.LOCATED} s SEMI JOIN road_lanes USING (lane)
        LEFT JOIN routes r ON r.id = s.id AND tick BETWEEN first_tick AND last_tick"""
    ).fetchall()
    assert agreement > 0.95


def test_routes_from_edge_case_rows_are_connected(spark, odd_dir):
    assert_routes_connected(spark, odd_dir, trajectory_map_matching(spark, odd_dir))


def test_candidate_shuffles_exclude_derived_columns(spark, monkeypatch):
    recorded_shuffles = spy_on_dataframes(
        monkeypatch, map_matching, "materialize", shuffles
    )
    assert (
        sum(
            step.n_points for step in collect_route(spark, eastbound_samples(range(25)))
        )
        == 25
    )
    candidate_columns = [
        columns for columns, _ in recorded_shuffles if {"step", "lane"} <= columns
    ]
    assert candidate_columns
    assert not set.union(*candidate_columns) & {"node", "entry_cost", "exit_cost"}
