"""Trace repair pipeline: merge resends, remove spikes and fill short gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from wheeltrack import storage
from wheeltrack.operators.repair import fill_gaps
from wheeltrack.operators.samples import filter_untracked
from wheeltrack.plans.derive import despike_points
from wheeltrack.plans.load import write_with_quarantine
from wheeltrack.plans.resume import bind_output_to_inputs
from wheeltrack.plans.store import SampleStore, upsert_resends, with_null_resend_id
from wheeltrack.schemas import TABLE_SCHEMAS
from wheeltrack.session import setting, get_shuffle_partitions, compute_task_count

REPAIRED_SCHEMA = "id string, tick bigint, x double, y double, origin string"
_POINT_SCHEMA = "id string, tick bigint, x double, y double, resend_id bigint"


def repair_trace(
    spark: SparkSession, samples: str, resends: str, output: str
) -> list[str]:
    """Write `merged/`, `despiked/` and `repaired/` from Parquet tables of samples and resends.

    Invalid resends are quarantined in `merged/`, and invalid samples and spikes in `despiked/`,
    under `status=quarantine` with the reason in `problem`. Rerunning with the same arguments skips
    completed stages. Returns the names of the stages that ran.
    """
    bind_output_to_inputs(spark, [samples, resends], output)

    def read_accepted(stage: str, schema: str) -> DataFrame:
        stage_df = spark.read.schema(f"{schema}, status string").parquet(
            f"{output}/{stage}"
        )
        return stage_df.filter(col("status") == "accepted")

    def merge_resends(path: str) -> None:
        samples_df = spark.read.schema(TABLE_SCHEMAS["vehicle_samples"]).parquet(
            samples
        )
        resends_df = spark.read.schema(TABLE_SCHEMAS["vehicle_resends"]).parquet(
            resends
        )
        merged_df = upsert_resends(with_null_resend_id(samples_df), resends_df)
        output_df = merged_df.unionByName(
            filter_untracked(resends_df), allowMissingColumns=True
        )
        # Unlike a repartition, setting the config still lets Spark broadcast or split a skewed key.
        num_partitions = max(
            get_shuffle_partitions(spark),
            compute_task_count(spark, samples_df.count() + resends_df.count()),
        )
        with setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
            write_with_quarantine(output_df, path, "overwrite")

    def remove_spikes(path: str) -> None:
        points_df = despike_points(
            read_accepted("merged", SampleStore.SCHEMA), ["resend_id"]
        )
        write_with_quarantine(points_df, path, "overwrite")

    def interpolate_gaps(path: str) -> None:
        points_df = read_accepted("despiked", _POINT_SCHEMA).withColumn(
            "time_s", expr("double(tick)")
        )
        origin = when(col("is_filled"), "filled").when(isnull("resend_id"), "recorded")
        repaired_df = fill_gaps(points_df, carried=["resend_id"]).select(
            "id", "tick", "x", "y", origin.otherwise("resent").alias("origin")
        )
        storage.save(repaired_df, path, "overwrite")

    stages = {
        "merged": merge_resends,
        "despiked": remove_spikes,
        "repaired": interpolate_gaps,
    }
    pending_stages = [
        name
        for name in stages
        if not storage.is_write_complete(spark, f"{output}/{name}")
    ]
    for name in pending_stages:
        stages[name](f"{output}/{name}")
    return pending_stages


def read_repaired_trace(spark: SparkSession, output: str) -> DataFrame:
    """Read the repaired trace, which has one position per vehicle and second.

    The `origin` column is `recorded`, `resent` or `filled`.
    """
    return spark.read.schema(REPAIRED_SCHEMA).parquet(f"{output}/repaired")
