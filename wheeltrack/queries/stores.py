"""Queries that build persisted tables and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wheeltrack.plans.incremental import GapFindingsStore, LaneCountLedger
from wheeltrack.plans.repair import read_repaired_trace, repair_trace
from wheeltrack.plans.store import SampleStore, build_trace_store
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.queries.geometry import DESPIKED_TRACE_SQL, GAP_INTERPOLATION_SQL
from wheeltrack.sources.tables import read_table


def trace_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sample table deduplicated on kind, id and time, and partitioned by kind and hour."""
    vehicles_df = inputs.read_vehicles(spark, data_dir)
    persons_df = inputs.read_persons(spark, data_dir)
    return build_trace_store(vehicles_df, persons_df, inputs.new_output_path(spark))


TRACE_STORE_BUILD_SQL = f"""
WITH samples AS (
    SELECT 'vehicle' AS kind, * FROM vehicle_samples
    UNION ALL SELECT 'person', * FROM person_samples
)
SELECT kind, id, time_s, x, y, angle, speed, pos, lane AS road, batch_no, {sql.HOUR} AS hour_no
FROM {sql.tracked_sql("samples")}
QUALIFY row_number() OVER (PARTITION BY kind, id, time_s
    ORDER BY batch_no DESC, x, y, angle, speed, pos, lane) = 1
"""


def resend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the resends into the stored vehicle samples and return the merged table."""
    store = SampleStore(spark, inputs.new_output_path(spark))
    store.create(inputs.read_vehicles(spark, data_dir))
    store.merge(read_table(spark, data_dir, "vehicle_resends"))
    return store.read()


RESEND_UPSERT_SQL = f"""
WITH winners AS (
    SELECT id, x, y, angle, speed, pos, lane, time_s, resend_id
    FROM {sql.tracked_sql("vehicle_resends")}
    QUALIFY resend_id = max(resend_id) OVER (PARTITION BY id, time_s)
)
SELECT * FROM winners
UNION ALL
SELECT * EXCLUDE (batch_no), NULL FROM vehicle_samples ANTI JOIN winners USING (id, time_s)
"""


def trace_repair_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the recording in one run: merge resends, remove spikes and interpolate short gaps."""
    output_path = inputs.new_output_path(spark)
    table_paths = (
        f"{data_dir}/{name}.parquet" for name in ("vehicle_samples", "vehicle_resends")
    )
    repair_trace(spark, *table_paths, output_path)
    return read_repaired_trace(spark, output_path)


TRACE_REPAIR_END_TO_END_SQL = f"""
WITH merged AS ({RESEND_UPSERT_SQL}), despiked AS (
    WITH vehicle_samples AS (FROM merged) FROM ({DESPIKED_TRACE_SQL})
), filled AS (
    WITH vehicle_samples AS (SELECT id, x, y, tick::DOUBLE AS time_s FROM despiked)
    FROM ({GAP_INTERPOLATION_SQL})
), origins AS (
    SELECT id, tick, arg_min(if(resend_id IS NULL, 'recorded', 'resent'), time_s) AS origin
    FROM {sql.tracked_sql("merged", sql.VALID_POSITION)} GROUP BY id, tick
)
SELECT id, tick, x, y, if(is_filled, 'filled', origin) AS origin
FROM filled LEFT JOIN origins USING (id, tick)
"""


def gap_reaudit_after_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored gap findings that were closed or opened by the resends."""
    samples_df = inputs.read_vehicles(spark, data_dir)
    findings_store = GapFindingsStore(spark, inputs.new_output_path(spark))
    findings_store.create(samples_df)
    return findings_store.reaudit(
        samples_df, read_table(spark, data_dir, "vehicle_resends")
    )


GAP_REAUDIT_AFTER_RESENDS_SQL = f"""
WITH merged AS ({RESEND_UPSERT_SQL}), findings AS (
    SELECT *, true AS is_before FROM {sql.gaps_sql(sql.TRACKED)}
    UNION ALL SELECT *, false FROM {sql.gaps_sql(sql.tracked_sql("merged"))}
)
SELECT id, prev_tick, tick, count(*) FILTER (is_before) AS n_before,
    count(*) FILTER (NOT is_before) AS n_after
FROM findings GROUP BY id, prev_tick, tick HAVING n_before != n_after
"""


def incremental_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lane count history after applying all but the last batch, then the full table."""
    samples_df = inputs.read_vehicles(spark, data_dir)
    ledger = LaneCountLedger(spark, inputs.new_output_path(spark))
    ledger.apply(
        samples_df.filter(col("batch_no") < samples_df.agg(F.max("batch_no")).scalar())
    )
    ledger.apply(samples_df)
    return ledger.history()


INCREMENTAL_LANE_COUNTS_SQL = """
SELECT batch_no, lane, count(*) AS n_added,
    (sum(count(*)) OVER (PARTITION BY lane ORDER BY batch_no))::BIGINT AS n_total
FROM vehicle_samples GROUP BY batch_no, lane
"""
