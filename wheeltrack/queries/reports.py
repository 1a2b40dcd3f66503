"""Queries that generate the four text reports from CSV files or directly from XML traces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from wheeltrack.plans.audit import (
    audit_csv,
    audit_traces,
    read_trace_reports,
    get_report_dir,
)
from wheeltrack.plans.derive import run_trial_audit
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.queries.ingest import TRACE_TO_CSV_SQL
from wheeltrack.sources.reports import read_report

# CTEs that compute the four reports per `trace_id` from a table of CSV lines named `input`.
REPORTS_PER_TRACE_SQL = f"""
fields AS (
    SELECT trace_id, string_split(line, ',') AS f, string_split(rtrim(line, ','), ',')[7] AS lane,
        [if(regexp_full_match(n, '{sql.DECIMAL_PATTERN}|NaN|-?Infinity'), try_cast(n AS DOUBLE), NULL)
            FOR n IN string_split(line, ',')] AS n,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS INT), NULL) AS id
    FROM input
), timed AS (
    SELECT *, trunc(n[8]::FLOAT::DOUBLE)::BIGINT AS tick FROM fields WHERE abs(n[8]) < 2e9
), lanes AS (
    SELECT trace_id, row_number() OVER (PARTITION BY trace_id ORDER BY lane) AS line_no,
        lane || chr(9) || count(*) AS line
    FROM fields WHERE lane IS NOT NULL GROUP BY trace_id, lane
), stuck AS (
    SELECT trace_id, row_number() OVER (PARTITION BY trace_id
            ORDER BY concat_ws(',', f[1], f[2], f[3], f[7])) AS line_no,
        printf('id: %s count = %d, min = %d, max = %d',
            f[1], count(*), min(tick), max(tick)) AS line
    FROM timed GROUP BY trace_id, f[1], f[2], f[3], f[7] HAVING count(*) >= 300
), gaps AS (
    SELECT trace_id, row_number() OVER (PARTITION BY trace_id ORDER BY id, prev, tick) AS line_no,
        printf('id: %d %d-%d', id, prev, tick) AS line
    FROM (SELECT *, lag(tick) OVER (PARTITION BY trace_id, id ORDER BY tick) AS prev
        FROM timed WHERE id IS NOT NULL)
    WHERE tick - prev != 1 AND prev != -1
), steps AS (
    SELECT *, row_number() OVER w AS step_no, lag(x) OVER w AS prev_x, lag(y) OVER w AS prev_y
    FROM (SELECT trace_id, id, tick, n[8] AS time_s, n[2]::FLOAT::DOUBLE AS x,
        n[3]::FLOAT::DOUBLE AS y, n[5]::FLOAT::DOUBLE AS speed FROM timed)
    WHERE id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND speed IS NOT NULL
    WINDOW w AS (PARTITION BY trace_id, id ORDER BY time_s, x, y, speed)
), jumps AS (
    SELECT trace_id, row_number() OVER (PARTITION BY trace_id ORDER BY id, step_no) AS line_no,
        id, tick, {sql.haversine_sql("x", "y", "prev_x", "prev_y")} AS distance_m, speed
    FROM steps
    WHERE abs(distance_m - speed) > 10 AND NOT isnan(speed) AND prev_x != 0 AND prev_y != 0
)"""

_CSV_REPORTS = f"""
WITH input AS (SELECT 0 AS trace_id, line FROM vehicle_csv_lines), {REPORTS_PER_TRACE_SQL}"""


def _run_csv_audit(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    output_path = inputs.new_output_path(spark)
    audit_csv(spark, kind, inputs.stage_csv_files(spark, data_dir), output_path)
    return read_report(spark, get_report_dir(output_path))


def lane_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sample count per lane in the vehicle CSV files."""
    return _run_csv_audit(spark, data_dir, "lanes")


LANE_COUNT_REPORT_SQL = f"{_CSV_REPORTS} SELECT line_no, line FROM lanes"


def stuck_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicles with 300 or more CSV lines at the same position."""
    return _run_csv_audit(spark, data_dir, "stuck")


STUCK_REPORT_SQL = f"{_CSV_REPORTS} SELECT line_no, line FROM stuck"


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's consecutive CSV samples that are not one second apart."""
    return _run_csv_audit(spark, data_dir, "gaps")


GAP_REPORT_SQL = f"{_CSV_REPORTS} SELECT line_no, line FROM gaps"


def jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV lines whose distance moved and speed disagree, as text and typed columns."""
    tokens = split("line", " ")
    return _run_csv_audit(spark, data_dir, "jumps").select(
        "line_no",
        tokens[0].cast("int").alias("id"),
        tokens[2].cast("long").alias("tick"),
        tokens[4].cast("double").alias("distance_m"),
        tokens[6].cast("double").alias("speed"),
        "line",
    )


# Omits `line` because the distance's last digits depend on the engine's trigonometric functions.
JUMP_REPORT_VALUES_SQL = (
    f"{_CSV_REPORTS} SELECT line_no, id, tick, distance_m, speed FROM jumps"
)


def trace_audit_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each XML trace and run all four audits on it. Jumps are formatted as `ID - TICK`."""
    output_path = inputs.new_output_path(spark)
    audit_traces(spark, inputs.stage_trace_files(spark, data_dir), output_path)
    return inputs.reports_to_findings(read_trace_reports(spark, output_path))


TRACE_AUDIT_END_TO_END_SQL = f"""
WITH input AS (
    SELECT trace_id, record AS line FROM ({TRACE_TO_CSV_SQL}) WHERE kind = 'vehicle'
), {REPORTS_PER_TRACE_SQL}
SELECT trace_id, 'lanes' AS report, line_no, line AS finding FROM lanes
UNION ALL SELECT trace_id, 'stuck', line_no, line FROM stuck
UNION ALL SELECT trace_id, 'gaps', line_no, line FROM gaps
UNION ALL SELECT trace_id, 'jumps', line_no, id || ' - ' || tick FROM jumps
"""


def vehicle_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial of the stuck and gap audits on about 10% of the vehicles."""
    return run_trial_audit(
        inputs.read_vehicles(spark, data_dir), inputs.new_output_path(spark)
    )
