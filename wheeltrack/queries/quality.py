"""Data quality checks on traces and delivery batches."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.operators import quality
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.sources.tables import read_table


def xml_tag_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample lines that line-by-line conversion may drop, corrupt or assign the wrong time."""
    return quality.find_irregular_tags(read_table(spark, data_dir, "trace_lines"))


XML_TAG_VALIDATION_SQL = r"""
WITH marked AS (
    SELECT *, last_value(if(regexp_matches(line, '<timestep |</timestep>'), line, NULL)
        IGNORE NULLS) OVER (PARTITION BY trace_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marker
    FROM trace_lines
)
SELECT trace_id, line_no,
    NOT regexp_full_match(line, replace('[ \t]*<(vehicle id=# x=# y=# angle=# type=# speed=# '
        || 'pos=# lane=#|person id=# x=# y=# angle=# speed=# pos=# edge=#) slope=#/>[ \t]*',
        '#', '"[^",]+"')) AS is_irregular,
    coalesce(regexp_matches(marker, '</timestep>|/>'), true) AS is_outside
FROM marked WHERE regexp_matches(line, '<vehicle|<person') AND (is_irregular OR is_outside)
"""


def timestep_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped, repeated and out-of-order timesteps in each trace."""
    return quality.find_clock_faults(read_table(spark, data_dir, "trace_lines"))


TIMESTEP_CLOCK_CHECK_SQL = r"""
WITH clock AS (
    SELECT trace_id, line_no, try_cast(
        regexp_extract(line, '<timestep time="(-?[0-9]+(\.[0-9]+)?)"', 1) AS DOUBLE) AS time_s
    FROM trace_lines WHERE time_s IS NOT NULL
)
SELECT trace_id, line_no, lag(time_s) OVER (PARTITION BY trace_id ORDER BY line_no) AS prev_time_s,
    time_s, CASE WHEN time_s < prev_time_s THEN 'backward'
                 WHEN time_s = prev_time_s THEN 'repeat' ELSE 'step' END AS problem
FROM clock QUALIFY abs(time_s - (prev_time_s + 1)) > 1e-6
"""


def sample_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per field in each batch of vehicle and person samples."""
    vehicle_profile_df = quality.profile_fields(
        inputs.read_vehicles(spark, data_dir), "vehicle"
    )
    return vehicle_profile_df.union(
        quality.profile_fields(inputs.read_persons(spark, data_dir), "person")
    )


SAMPLE_FIELD_PROFILE_SQL = """
WITH samples AS (
    SELECT 'vehicle' AS kind, 'lane' AS road_field, * FROM vehicle_samples
    UNION ALL SELECT 'person', 'edge', * FROM person_samples
), verdicts AS (
    SELECT kind, batch_no,
        unnest(['id', road_field, 'x', 'y', 'angle', 'speed', 'pos', 'time_s']) AS field,
        unnest([id != '' AND id = trim(id, ' '), lane != '' AND lane = trim(lane, ' '),
            abs(x) <= 180, abs(y) <= 90, angle BETWEEN 0 AND 360, isfinite(speed) AND speed >= 0,
            isfinite(pos) AND pos >= 0, isfinite(time_s) AND time_s >= 0]) AS is_valid
    FROM samples
)
SELECT kind, batch_no, field, count(*) AS n_rows, count(*) - count(is_valid) AS n_null,
    count(*) FILTER (NOT is_valid) AS n_invalid
FROM verdicts GROUP BY kind, batch_no, field
"""


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (id, time_s) keys, whether their rows are identical or conflicting."""
    return quality.conflicting_samples(inputs.read_vehicles(spark, data_dir))


CONFLICTING_SAMPLES_SQL = f"""
SELECT id, time_s, count(*) AS n_rows,
    count(DISTINCT (x, y, angle, speed, pos, lane)) AS n_versions,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM {sql.TRACKED} GROUP BY id, time_s HAVING n_rows > 1
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lateness per batch, which determines how long audits must wait."""
    return quality.delivery_lateness(inputs.read_vehicles(spark, data_dir))


DELIVERY_LATENESS_SQL = f"""
WITH valid AS (
    SELECT batch_no, time_s FROM vehicle_samples WHERE {sql.VALID_TIME}
), timed AS (
    SELECT *, (SELECT max(time_s) FROM valid e WHERE e.batch_no < v.batch_no) AS front_s
    FROM valid v
)
SELECT batch_no, front_s, count(*) AS n_rows, count(*) FILTER (time_s < front_s) AS n_late,
    count(*) FILTER (front_s - time_s > 600) AS n_over_600,
    max(front_s - time_s) FILTER (time_s < front_s) AS max_lateness_s
FROM timed GROUP BY batch_no, front_s
"""


def outage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each second, count the vehicles that are reporting and those that are inside a gap."""
    return quality.outage_timeline(inputs.read_vehicles(spark, data_dir))


OUTAGE_TIMELINE_SQL = f"""
WITH states AS (
    SELECT DISTINCT id, tick, true AS is_present FROM {sql.TRACKED}
    UNION ALL
    SELECT id, unnest(range(prev_tick + 1, tick)), false FROM {sql.gaps_sql(sql.TRACKED)}
    WHERE tick - prev_tick <= 300
)
SELECT tick, count(*) FILTER (is_present) AS n_present,
    count(*) FILTER (NOT is_present) AS n_missing, n_missing / count(*) AS missing_share
FROM states GROUP BY tick
"""
