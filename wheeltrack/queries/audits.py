"""Queries that audit typed samples and analyze the findings."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.functions.clock import to_tick
from wheeltrack.operators import diagnosis, occupancy, samples, spans, trajectory
from wheeltrack.plans.derive import write_person_findings
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql


def sample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate sample times to seconds, in full precision and the text reports' single precision."""
    ticks = samples.with_tick(
        inputs.read_vehicles(spark, data_dir).select("id", "time_s")
    )
    return ticks.withColumn("legacy_tick", to_tick(compat=True))


SAMPLE_TICKS_SQL = f"""
SELECT id, time_s, CASE WHEN {sql.VALID_TIME} THEN trunc(time_s)::BIGINT END AS tick,
    CASE WHEN {sql.VALID_TIME} THEN trunc(time_s::FLOAT::DOUBLE)::BIGINT END AS legacy_tick
FROM vehicle_samples
"""


def road_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle samples per lane and person samples per edge."""
    all_samples = samples.union_vehicles_and_persons(
        inputs.read_vehicles(spark, data_dir), inputs.read_persons(spark, data_dir)
    )
    return occupancy.lane_counts(all_samples, key="road", per=["kind"])


ROAD_SAMPLE_COUNTS_SQL = """
SELECT 'vehicle' AS kind, lane AS road, count(*) AS n_samples FROM vehicle_samples GROUP BY lane
UNION ALL SELECT 'person', edge, count(*) FROM person_samples GROUP BY edge
"""


def stuck_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact positions where a vehicle has 300 or more samples."""
    return occupancy.stuck_vehicles(inputs.read_vehicles(spark, data_dir))


STUCK_POSITIONS_SQL = f"SELECT * FROM {sql.positions(sql.TRACKED)}"


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive samples of a vehicle that are not exactly one second apart."""
    return trajectory.time_gaps(inputs.read_vehicles(spark, data_dir))


TIME_GAPS_SQL = f"SELECT * FROM {sql.gaps_sql(sql.TRACKED)}"


def step_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance between consecutive samples of each vehicle."""
    motion_samples = inputs.read_vehicles(spark, data_dir).select(
        "id", *trajectory.MOTION_ORDER
    )
    return trajectory.step_distances(motion_samples).select(
        "id", "time_s", "tick", "x", "y", "prev_x", "prev_y", "distance_m"
    )


STEP_DISTANCES_SQL = (
    f"SELECT id, time_s, tick, x, y, prev_x, prev_y, distance_m FROM {sql.STEPS}"
)


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose step distance differs from their reported speed by more than 10."""
    jumps = trajectory.position_jumps(inputs.read_vehicles(spark, data_dir))
    return jumps.select("id", "tick", "distance_m", "speed")


POSITION_JUMPS_SQL = (
    f"SELECT id, tick, distance_m, speed FROM {sql.STEPS} WHERE is_jump"
)


def jump_precision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jump findings that differ between double and single precision."""
    return diagnosis.find_jump_precision_drift(inputs.read_vehicles(spark, data_dir))


JUMP_PRECISION_DRIFT_SQL = f"""
WITH narrowed AS (
    SELECT id, time_s, distance_m, is_jump,
        COLUMNS(['x', 'y', 'prev_x', 'prev_y', 'speed'])::FLOAT::DOUBLE
    FROM {sql.STEPS}
)
SELECT id, time_s, distance_m, {sql.haversine_sql("x", "y", "prev_x", "prev_y")} AS legacy_distance_m,
    is_jump
FROM narrowed
WHERE is_jump != coalesce(abs(legacy_distance_m - speed) > 10 AND NOT isnan(speed)
    AND prev_x != 0 AND prev_y != 0, false)
"""


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle with its counts of gaps, jumps and stuck positions."""
    return diagnosis.vehicle_scorecard(inputs.read_vehicles(spark, data_dir))


VEHICLE_SCORECARD_SQL = f"""
SELECT id, count(*) AS n_samples, min(tick) AS first_tick, max(tick) AS last_tick,
    count(*) FILTER (is_gap) AS n_gaps, count(*) FILTER (is_jump) AS n_jumps,
    (SELECT count(*) FROM {sql.positions(sql.TRACKED)} p WHERE p.id = s.id) AS n_stuck
FROM {sql.STEPS} s GROUP BY id
"""


def lane_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's rate of gaps, jumps and stuck positions per 1,000 samples."""
    return diagnosis.compute_lane_fault_rates(inputs.read_vehicles(spark, data_dir))


LANE_FAULT_RATES_SQL = f"""
SELECT *, 1000 * (n_gaps + n_jumps + n_stuck) / n_samples AS faults_per_1000 FROM (
    SELECT lane, count(*) AS n_samples,
        count(*) FILTER (is_gap) AS n_gaps, count(*) FILTER (is_jump) AS n_jumps,
        (SELECT count(*) FROM {sql.positions(sql.TRACKED)} p
            WHERE p.lane IS NOT DISTINCT FROM s.lane) AS n_stuck
    FROM {sql.steps(sql.TRACKED, sql.MOTION_ORDER + ", lane NULLS FIRST")} s GROUP BY lane
)
"""


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify gaps as repeated ticks, pauses between trips, shared outages or isolated dropouts."""
    return diagnosis.gap_causes(inputs.read_vehicles(spark, data_dir))


GAP_CAUSES_SQL = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (tick - prev_tick BETWEEN 2 AND 300)
            OVER (PARTITION BY prev_tick) AS n_silent,
        (SELECT count(DISTINCT id) FROM {sql.TRACKED} s WHERE s.tick = g.prev_tick) AS n_reporting
    FROM {sql.gaps_sql(sql.TRACKED)} g
)
SELECT id, prev_tick, tick,
    CASE WHEN tick = prev_tick THEN 'repeat' WHEN tick - prev_tick > 300 THEN 'switched_off'
         WHEN n_silent >= 3 AND 2 * n_silent > n_reporting THEN 'outage' ELSE 'dropout' END AS cause
FROM counted
"""


def jump_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify jumps as timing faults, incorrect speeds, outliers or teleports."""
    return diagnosis.jump_causes(inputs.read_vehicles(spark, data_dir))


JUMP_CAUSES_SQL = f"""
SELECT id, tick, distance_m, speed,
    CASE WHEN is_gap THEN 'timing' WHEN speed > distance_m THEN 'speed'
         WHEN lag(is_jump) OVER w OR lead(is_jump) OVER w THEN 'outlier'
         ELSE 'teleport' END AS cause
FROM {sql.STEPS} WINDOW w AS (PARTITION BY id ORDER BY step_no) QUALIFY is_jump
"""


def stuck_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether each stuck vehicle resumed driving, was teleported or stopped reporting."""
    return diagnosis.stuck_exits(inputs.read_vehicles(spark, data_dir))


STUCK_EXITS_SQL = f"""
SELECT p.id, p.x, p.y, p.lane, last_tick, e.tick AS exit_tick,
    {sql.haversine_sql("p.x", "p.y", "e.x", "e.y")} AS exit_distance_m,
    CASE WHEN e.tick IS NULL THEN 'vanished'
         WHEN exit_distance_m - if(NOT isnan(e.speed), e.speed, 0) > 10 THEN 'teleported'
         ELSE 'drove_on' END AS outcome
FROM {sql.positions(sql.LOCATED)} p
LEFT JOIN {sql.steps(sql.LOCATED)} e ON e.id = p.id AND e.tick > last_tick
QUALIFY row_number() OVER (PARTITION BY p.id, p.x, p.y, p.lane ORDER BY step_no) = 1
"""


def person_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stuck, gap and jump findings for pedestrians to a single table and return it."""
    return write_person_findings(
        inputs.read_persons(spark, data_dir), inputs.new_output_path(spark)
    )


PERSON_AUDIT_SQL = f"""
WITH persons AS {sql.tracked_sql("person_samples")}, steps AS {sql.steps("persons")}
SELECT 'gap' AS audit, id, prev_tick AS from_tick, tick AS to_tick,
    (tick - prev_tick)::DOUBLE AS amount
FROM steps WHERE is_gap
UNION ALL SELECT 'jump', id, prev_tick, tick, distance_m FROM steps WHERE is_jump
UNION ALL SELECT 'stuck', id, first_tick, last_tick, n_samples
FROM {sql.positions("persons", road="edge")}
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stuck and jump findings across a range of thresholds."""
    return diagnosis.sweep_thresholds(inputs.read_vehicles(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT 'stuck' AS audit, threshold, count(id) AS n_findings, count(DISTINCT id) AS n_vehicles
FROM unnest([60, 120, 300, 600, 1200]) t(threshold)
LEFT JOIN {sql.positions(sql.TRACKED, 1)} ON n_samples >= threshold GROUP BY threshold
UNION ALL
SELECT 'jump', threshold, count(id), count(DISTINCT id)
FROM unnest([1, 2, 5, 10, 20, 50]) t(threshold)
LEFT JOIN {sql.STEPS} ON error > threshold GROUP BY threshold
"""


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous standstill, with its start time and duration."""
    return spans.standstill_episodes(inputs.read_vehicles(spark, data_dir))


STANDSTILL_EPISODES_SQL = f"""
SELECT id, x, y, lane, min(tick) AS first_tick, max(tick) AS last_tick,
    count(DISTINCT tick) AS n_ticks
FROM {sql.sessionize_sql(sql.LOCATED, "id, x, y, lane", 1)}
GROUP BY id, x, y, lane, run_no HAVING n_ticks > 1
"""
