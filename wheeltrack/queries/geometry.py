"""Queries for trajectory repair, lane matching and proximity analysis."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.operators import encounters, lane_geometry, repair
from wheeltrack.operators.map_matching import match_routes
from wheeltrack.plans.derive import write_despiked_trace
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql

# Adds the point-to-segment distance in metres to a `pairs` table of samples and lanes.
LANE_OFFSETS_SQL = """(
    SELECT *, 111195 * cos(radians(y)) AS scale,
        (x - x0) * scale AS px, (y - y0) * 111195 AS py,
        (x1 - x0) * scale AS dx, (y1 - y0) * 111195 AS dy,
        least(greatest((px * dx + py * dy) / nullif(dx * dx + dy * dy, 0), 0), 1) AS along,
        sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2)) AS offset_m
    FROM pairs
)"""


def despiked_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one position per vehicle and second, with single-sample outliers removed."""
    return write_despiked_trace(
        inputs.read_vehicles(spark, data_dir), inputs.new_output_path(spark)
    )


DESPIKED_TRACE_SQL = f"""
SELECT id, tick, x, y FROM (
    SELECT *, lag(p) OVER w AS a, lead(p) OVER w AS b
    FROM {sql.points()} p WINDOW w AS (PARTITION BY id ORDER BY tick)
)
WHERE ({sql.haversine_sql("a.x", "a.y", "x", "y")} > 70 * (tick - a.tick)
    AND {sql.haversine_sql("x", "y", "b.x", "b.y")} > 70 * (b.tick - tick)
    AND {sql.haversine_sql("a.x", "a.y", "b.x", "b.y")} <= 70 * (b.tick - a.tick)) IS NOT TRUE
"""


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill trajectory gaps of up to 30 seconds by linear interpolation."""
    return repair.fill_gaps(inputs.read_vehicles(spark, data_dir))


GAP_INTERPOLATION_SQL = f"""
WITH points AS {sql.points()}, holes AS (
    SELECT a, b, unnest(range(a.tick + 1, b.tick)) AS tick
    FROM (SELECT lag(p) OVER (PARTITION BY id ORDER BY tick) AS a, p AS b FROM points p)
    WHERE b.tick - a.tick <= 30
)
SELECT *, false AS is_filled FROM points
UNION ALL
SELECT a.id, tick, a.x + (b.x - a.x) * (tick - a.tick) / (b.tick - a.tick),
    a.y + (b.y - a.y) * (tick - a.tick) / (b.tick - a.tick), true
FROM holes
"""


def off_lane_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples more than 10 metres from their reported lane."""
    samples = inputs.read_vehicles(spark, data_dir)
    lanes = inputs.read_lanes(spark, data_dir)
    return lane_geometry.find_off_lane_samples(samples, lanes)


OFF_LANE_SAMPLES_SQL = f"""
WITH pairs AS (
    SELECT * FROM vehicle_samples JOIN road_lanes USING (lane)
    WHERE {sql.VALID_POSITION} AND isfinite(x0) AND isfinite(y0) AND isfinite(x1) AND isfinite(y1)
)
SELECT id, time_s, x, y, lane, offset_m FROM {LANE_OFFSETS_SQL} WHERE offset_m > 10
"""


def missing_lane_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest lane for each sample whose lane is missing or unknown."""
    samples = inputs.read_vehicles(spark, data_dir)
    lanes = inputs.read_lanes(spark, data_dir)
    return lane_geometry.recover_lanes(samples, lanes)


MISSING_LANE_RECOVERY_SQL = f"""
WITH lost AS (
    SELECT id, time_s, x, y FROM vehicle_samples ANTI JOIN road_lanes USING (lane)
    WHERE {sql.VALID_POSITION}
), pairs AS (
    SELECT * FROM (SELECT DISTINCT x, y FROM lost)
    JOIN road_lanes ON y BETWEEN least(y0, y1) - 0.0001 AND greatest(y0, y1) + 0.0001
    WHERE abs(x0) <= 180 AND abs(x1) <= 180 AND abs(y0) <= 90 AND abs(y1) <= 90
), nearest AS (
    SELECT x, y, first(lane ORDER BY round(offset_m * 1000), lane) AS nearest_lane
    FROM {LANE_OFFSETS_SQL} WHERE round(offset_m * 1000) <= 10000 GROUP BY x, y
)
SELECT * FROM lost LEFT JOIN nearest USING (x, y)
"""


def trajectory_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each vehicle to its most likely route of connected lanes, using positions only."""
    return match_routes(
        inputs.read_vehicles(spark, data_dir), inputs.read_lanes(spark, data_dir)
    )


def trajectory_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trajectory to the points needed to reconstruct it within 10 metres."""
    return repair.compress(inputs.read_vehicles(spark, data_dir))


def leader_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's leader in the same lane at each second, with the spacing in metres."""
    return encounters.leader_spacing(inputs.read_vehicles(spark, data_dir))


LEADER_SPACING_SQL = f"""
WITH queue AS (
    SELECT lane, tick, id, min(pos) AS pos FROM {sql.ON_LANES}
    WHERE isfinite(pos) AND pos >= 0 GROUP BY lane, tick, id
)
SELECT q.*, l.id AS leader_id, l.pos - q.pos AS spacing_m
FROM queue q LEFT JOIN queue l ON l.lane = q.lane AND l.tick = q.tick AND l.pos > q.pos
QUALIFY row_number() OVER (PARTITION BY q.lane, q.tick, q.id ORDER BY l.pos, l.id) = 1
"""


def person_nearest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest vehicle within 10 metres of each person at each second."""
    persons = inputs.read_persons(spark, data_dir)
    vehicles = inputs.read_vehicles(spark, data_dir)
    return encounters.find_nearest_vehicles(persons, vehicles)


PERSON_NEAREST_VEHICLE_SQL = f"""
SELECT p.id AS person_id, tick, v.id AS vehicle_id,
    round(1000 * {sql.haversine_sql("p.x", "p.y", "v.x", "v.y")})::BIGINT AS distance_mm
FROM {sql.points("person_samples")} p JOIN {sql.points()} v USING (tick)
WHERE distance_mm <= 10000
QUALIFY row_number() OVER (PARTITION BY p.id, tick ORDER BY distance_mm, v.id) = 1
"""


def person_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the vehicles each person rides in, with boarding and alighting times."""
    persons = inputs.read_persons(spark, data_dir)
    vehicles = inputs.read_vehicles(spark, data_dir)
    return encounters.detect_person_rides(persons, vehicles)


PERSON_RIDES_SQL = f"""
WITH matches AS (
    SELECT DISTINCT p.id AS person_id, v.id AS vehicle_id, tick, x, y
    FROM {sql.tracked_sql("person_samples", sql.VALID_POSITION)} p JOIN {sql.LOCATED} v USING (tick, x, y)
)
SELECT person_id, vehicle_id, min(tick) AS first_tick, max(tick) AS last_tick,
    count(DISTINCT (x, y)) AS n_positions
FROM {sql.sessionize_sql("matches", "person_id, vehicle_id", 60)}
GROUP BY person_id, vehicle_id, run_no HAVING n_positions >= 10
"""
