"""Traffic statistics: trips, routes, and traffic volume by lane, area and hour."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.operators import estimates, routes, traffic
from wheeltrack.operators.line_audits import LINE_AUDITS, parse_lines
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.sources.tables import read_table


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip's start and end times, distance excluding jumps, and mean speed."""
    return routes.trip_summaries(inputs.read_vehicles(spark, data_dir))


TRIP_SUMMARIES_SQL = f"""
SELECT id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_samples,
    coalesce(sum(distance_m) FILTER (error <= 10 AND tick - prev_tick <= 300), 0) AS distance_m,
    avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed
FROM {sql.sessionize_sql(sql.STEPS, "id", 300)} GROUP BY id, run_no
"""


def lane_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's lane visits in order, with entry and exit times."""
    return routes.lane_visits(inputs.read_vehicles(spark, data_dir))


LANE_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(lane != lag(lane) OVER w OR tick - lag(tick) OVER w > 300, true) AS starts
    FROM {sql.ON_LANES} WINDOW w AS (PARTITION BY id ORDER BY time_s, lane)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY time_s, lane) AS visit_no
    FROM marked
)
SELECT id, visit_no, lane, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_samples
FROM numbered GROUP BY id, visit_no, lane
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin district, destination district and departure hour."""
    samples_df = inputs.read_vehicles(spark, data_dir)
    lanes_df = inputs.read_lanes(spark, data_dir)
    return routes.origin_destination_flows(samples_df, lanes_df)


ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH trips AS (
    SELECT floor(min(tick) / 3600)::BIGINT AS hour_no, max(tick) - min(tick) AS duration_s,
        first(district ORDER BY time_s, lane) AS origin,
        last(district ORDER BY time_s, lane) AS destination
    FROM {sql.sessionize_sql(sql.ON_LANES, "id", 300)} LEFT JOIN road_lanes USING (lane) GROUP BY id, run_no
)
SELECT hour_no, origin, destination, count(*) AS n_trips, avg(duration_s) AS mean_duration_s
FROM trips GROUP BY hour_no, origin, destination
"""


def lane_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's volume, mean speed and halted sample count per five-minute interval."""
    return traffic.compute_lane_interval_stats(inputs.read_vehicles(spark, data_dir))


LANE_INTERVAL_STATS_SQL = f"""
SELECT lane, floor(time_s / 300)::BIGINT * 300 AS start_s, count(*) AS n_samples,
    count(DISTINCT id) AS n_vehicles,
    avg(speed) FILTER (isfinite(speed) AND speed >= 0) AS mean_speed,
    count(*) FILTER (speed >= 0 AND speed < 0.1) AS n_halted
FROM vehicle_samples WHERE lane != '' AND {sql.VALID_TIME} GROUP BY lane, start_s
"""


def busiest_lanes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lanes by sample count for each hour."""
    return traffic.rank_busiest_lanes(inputs.read_vehicles(spark, data_dir))


BUSIEST_LANES_BY_HOUR_SQL = f"""
WITH counts AS (
    SELECT {sql.HOUR} AS hour_no, lane, count(*) AS n_samples
    FROM vehicle_samples WHERE lane != '' AND {sql.VALID_TIME} GROUP BY hour_no, lane
)
SELECT hour_no, (row_number() OVER (PARTITION BY hour_no ORDER BY n_samples DESC, lane))::INT
    AS place, lane, n_samples, n_samples / sum(n_samples) OVER (PARTITION BY hour_no) AS share
FROM counts QUALIFY place <= 10
"""


def lane_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-lane sample distributions of the typed and CSV recordings."""
    lines_df = parse_lines(read_table(spark, data_dir, "vehicle_csv_lines"), ["lanes"])
    csv_samples_df = LINE_AUDITS["lanes"].samples(lines_df)
    return traffic.compare_lane_counts(
        inputs.read_vehicles(spark, data_dir), csv_samples_df
    )


LANE_COUNT_COMPARISON_SQL = """
WITH samples AS (
    SELECT lane, true AS in_a FROM vehicle_samples
    UNION ALL SELECT string_split(line, ',')[7], false FROM vehicle_csv_lines
), counts AS (
    SELECT lane, count(*) FILTER (in_a) AS n_a, count(*) FILTER (NOT in_a) AS n_b
    FROM samples WHERE lane != '' GROUP BY lane
)
SELECT *, n_a / nullif(sum(n_a) OVER (), 0) AS share_a,
    n_b / nullif(sum(n_b) OVER (), 0) AS share_b, share_b / nullif(share_a, 0) AS share_ratio
FROM counts
"""


def network_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lane counts to the edge, district and network levels."""
    return traffic.rollup_network_usage(
        inputs.read_vehicles(spark, data_dir), inputs.read_lanes(spark, data_dir)
    )


NETWORK_USAGE_ROLLUP_SQL = """
WITH lanes AS (
    SELECT *, (SELECT count(*) FROM vehicle_samples s WHERE s.lane = l.lane) AS n FROM road_lanes l
), areas AS (
    SELECT *, unnest(['edge', 'district', 'network']) AS scope,
        unnest([edge, district, NULL]) AS area
    FROM lanes
)
SELECT scope, area, count(*) AS n_lanes, count(*) FILTER (n = 0) AS n_unused,
    sum(n)::BIGINT AS n_samples,
    1000 * n_samples / sum(length_m) FILTER (isfinite(length_m) AND length_m > 0) AS samples_per_km
FROM areas GROUP BY scope, area
"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles and persons per grid cell and hour for a heat map."""
    return traffic.build_density_grid(
        inputs.read_vehicles(spark, data_dir), inputs.read_persons(spark, data_dir)
    )


DENSITY_GRID_SQL = f"""
SELECT {sql.HOUR} AS hour_no, floor(x * 1000)::BIGINT AS cell_x, floor(y * 1000)::BIGINT AS cell_y,
    count(*) FILTER (drives) AS vehicle_rows, count(*) FILTER (NOT drives) AS person_rows,
    count(DISTINCT id) FILTER (drives) AS n_vehicles,
    count(DISTINCT id) FILTER (NOT drives) AS n_persons
FROM (SELECT *, true AS drives FROM vehicle_samples UNION ALL SELECT *, false FROM person_samples)
WHERE {sql.VALID_TIME} AND {sql.VALID_POSITION} GROUP BY hour_no, cell_x, cell_y
"""


def approx_lane_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vehicle count per lane, by hour and over the whole trace."""
    return estimates.estimate_lane_vehicle_counts(inputs.read_vehicles(spark, data_dir))


def approx_lane_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper speed quantiles for each lane."""
    return estimates.estimate_lane_speed_quantiles(
        inputs.read_vehicles(spark, data_dir)
    )


def approx_jump_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the error between distance moved and reported speed."""
    return estimates.estimate_jump_error_quantiles(
        inputs.read_vehicles(spark, data_dir)
    )
