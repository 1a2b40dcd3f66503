"""Streaming queries. Each replays a full table through a job and returns the final output table."""

from pyspark.sql import DataFrame, SparkSession

from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.queries.ingest import TRACE_TO_CSV_SQL
from wheeltrack.queries.reports import TRACE_AUDIT_END_TO_END_SQL
from wheeltrack.sources.tables import read_table
from wheeltrack.streaming.alerts import LiveJumpAlerts, LiveStuckAlerts
from wheeltrack.streaming.audit import LiveTraceAudit
from wheeltrack.streaming.conversion import LiveConversion
from wheeltrack.streaming.counts import LiveLaneCounts, LiveLaneWindows
from wheeltrack.streaming.replay import (
    replay_deliveries,
    replay_files,
    replay_text,
    replay_trace_lines,
)
from wheeltrack.streaming.vehicles import (
    LiveDeduplication,
    LiveGaps,
    LivePositions,
    LiveTrips,
)


def stream_trace_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert XML traces to CSV while they are still being written."""
    return replay_trace_lines(
        LiveConversion, read_table(spark, data_dir, "trace_lines")
    )


STREAM_TRACE_TO_CSV_SQL = TRACE_TO_CSV_SQL


def stream_trace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw XML text as it arrives and update each trace's four audit reports."""
    lines_df = read_table(spark, data_dir, "trace_lines")
    return inputs.reports_to_findings(replay_text(LiveTraceAudit, lines_df))


STREAM_TRACE_AUDIT_SQL = TRACE_AUDIT_END_TO_END_SQL


def stream_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-lane sample counts as CSV files arrive."""
    return replay_files(
        LiveLaneCounts, read_table(spark, data_dir, "vehicle_csv_lines")
    )


STREAM_LANE_COUNTS_SQL = """
SELECT string_split(rtrim(line, ','), ',')[7] AS lane, count(*) AS n_samples
FROM vehicle_csv_lines WHERE lane IS NOT NULL GROUP BY lane
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each distinct sample once."""
    return replay_deliveries(LiveDeduplication, inputs.read_vehicles(spark, data_dir))


STREAM_DEDUPLICATE_SQL = f"""
SELECT id, x, y, angle, speed, pos, lane, time_s, min(batch_no) AS first_batch
FROM {sql.TRACKED} GROUP BY ALL
"""


def stream_lane_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lane counts in one-minute windows with a ten-minute watermark for late samples."""
    return replay_deliveries(LiveLaneWindows, inputs.read_vehicles(spark, data_dir))


def stream_stuck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert as soon as a vehicle reaches 300 samples at the same position."""
    return replay_deliveries(LiveStuckAlerts, inputs.read_vehicles(spark, data_dir))


STREAM_STUCK_ALERTS_SQL = f"""
WITH running AS (
    SELECT DISTINCT id, x, y, lane, batch_no AS alert_batch, count(*) OVER w AS n_samples,
        min(tick) OVER w AS first_tick, max(tick) OVER w AS last_tick
    FROM {sql.TRACKED} WINDOW w AS (PARTITION BY id, x, y, lane ORDER BY batch_no)
)
SELECT * FROM running WHERE n_samples >= 300
QUALIFY alert_batch = min(alert_batch) OVER (PARTITION BY id, x, y, lane)
"""


def stream_open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of open gaps, closing or splitting them as late samples arrive."""
    return replay_deliveries(LiveGaps, inputs.read_vehicles(spark, data_dir))


STREAM_OPEN_GAPS_SQL = (
    f"SELECT * FROM {sql.gaps_sql(sql.TRACKED)} WHERE tick > prev_tick"
)


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit jump alerts without waiting for late samples."""
    return replay_deliveries(LiveJumpAlerts, inputs.read_vehicles(spark, data_dir))


STREAM_JUMP_ALERTS_SQL = f"""
WITH samples AS {sql.TRACKED}, on_time AS (
    SELECT * FROM samples s
    WHERE (time_s <= (SELECT max(time_s) FROM samples e
        WHERE e.id = s.id AND e.batch_no < s.batch_no)) IS NOT TRUE
)
SELECT id, tick, batch_no, distance_m, speed FROM {sql.steps("on_time")} WHERE is_jump
"""


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's last known position."""
    return replay_deliveries(LivePositions, inputs.read_vehicles(spark, data_dir))


STREAM_LATEST_POSITIONS_SQL = f"""
SELECT id, time_s, x, y, speed, lane FROM {sql.LOCATED}
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY time_s DESC, batch_no DESC, x, y, speed, lane) = 1
"""


def stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize samples into trips with a five-minute gap, accepting arbitrarily late samples."""
    return replay_deliveries(LiveTrips, inputs.read_vehicles(spark, data_dir))


STREAM_TRIPS_SQL = f"""
SELECT id, min(tick) AS first_tick, max(tick) AS last_tick, count(*) AS n_samples
FROM {sql.sessionize_sql(sql.TRACKED, "id", 300)} GROUP BY id, run_no
"""
