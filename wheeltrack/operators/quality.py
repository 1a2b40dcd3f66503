"""Data quality checks on the input. Review these before relying on audit results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    sequence,
    struct,
    when,
)

from wheeltrack.functions.clock import TRIP_BREAK_S, is_valid_time
from wheeltrack.functions.numbers import is_finite
from wheeltrack.functions.tags import is_single_tag
from wheeltrack.operators.lookups import look_up
from wheeltrack.operators.samples import filter_tracked
from wheeltrack.operators.sequences import SkewAwareWindow, order_by_line_no
from wheeltrack.schemas import MEASURES, sample_columns
from wheeltrack.storage import materialize

VALID_RANGES = {
    "x": (-180, 180),
    "y": (-90, 90),
    "angle": (0, 360),
    "speed": (0, float("inf")),
    "pos": (0, float("inf")),
    "time_s": (0, float("inf")),
}

# How long the streaming jobs wait for late samples.
ALLOWED_LATENESS_S = 600

TIMESTEP_TAG_PATTERN = r'<timestep time="(-?[0-9]+(?:\.[0-9]+)?)"'
CLOCK_TOLERANCE_S = 1e-6


def _is_invalid(field: str) -> Column:
    value = col(field)
    if field in VALID_RANGES:
        return ~(is_finite(value) & value.between(*VALID_RANGES[field]))
    return (value == "") | value.startswith(" ") | value.endswith(" ")


def profile_fields(samples: DataFrame, kind: str = "vehicle") -> DataFrame:
    """Count null and invalid values per batch and field."""
    field_stats = [
        struct(
            lit(field).alias("field"),
            count("*").alias("n_rows"),
            count_if(col(field).isNull()).alias("n_null"),
            count_if(_is_invalid(field)).alias("n_invalid"),
        )
        for field in sample_columns(kind)
    ]
    batch_stats = samples.groupBy("batch_no").agg(array(*field_stats).alias("fields"))
    return batch_stats.select(lit(kind).alias("kind"), "batch_no", inline("fields"))


def conflicting_samples(samples: DataFrame) -> DataFrame:
    """Find duplicate (`id`, `time_s`) keys. An `n_versions` of 1 means exact duplicates."""
    tracked = filter_tracked(samples)
    versions = (
        SkewAwareWindow.of(tracked, ["id"], ["time_s"])
        .gather_ties(tracked)
        .groupBy("id", "time_s", *MEASURES, "lane")
        .agg(
            count("*").alias("n_rows"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )
    return (
        versions.groupBy("id", "time_s")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .filter(col("n_rows") > 1)
    )


def delivery_lateness(samples: DataFrame) -> DataFrame:
    """Measure each batch's lateness against `front_s`, the maximum event time of earlier batches."""
    time_counts = materialize(
        samples.filter(is_valid_time()).groupBy("batch_no", "time_s").count()
    )
    batch_max_times = time_counts.groupBy("batch_no").agg(
        F.max("time_s").alias("latest_s")
    )
    # This unpartitioned window sees only one row per batch, regardless of the sample count.
    high_watermarks = SkewAwareWindow([], ["batch_no"]).greatest_before(
        batch_max_times, "front_s", col("latest_s")
    )
    lateness = col("front_s") - col("time_s")

    def count_late_rows(threshold_s: int) -> Column:
        return F.sum(when(lateness > threshold_s, col("count")).otherwise(0))

    return (
        look_up(time_counts, high_watermarks, ["batch_no"])
        .groupBy("batch_no", "front_s")
        .agg(
            F.sum("count").alias("n_rows"),
            count_late_rows(0).alias("n_late"),
            count_late_rows(ALLOWED_LATENESS_S).alias(f"n_over_{ALLOWED_LATENESS_S}"),
            F.max(when(lateness > 0, lateness)).alias("max_lateness_s"),
        )
    )


def outage_timeline(samples: DataFrame, max_gap_s: int = TRIP_BREAK_S) -> DataFrame:
    """Count reporting and missing vehicles per tick. Outages appear as spikes in `n_missing`."""
    ticks = filter_tracked(samples).select("id", "tick")
    window = SkewAwareWindow.of(ticks, ["id"], ["tick"])
    gap_s = col("tick") - col("previous.tick")
    gap_start = when(gap_s <= max_gap_s, col("previous.tick") + 1)
    # Aggregate vehicles with the same gap interval before exploding it into ticks.
    interval_counts = (
        window.previous(window.weighted(ticks), "tick")
        .filter(~gap_s.eqNullSafe(0))
        .groupBy(coalesce(gap_start, "tick").alias("since"), col("tick").alias("seen"))
        .count()
    )
    is_present = col("tick") == col("seen")
    return (
        interval_counts.withColumn("tick", explode(sequence("since", "seen")))
        .groupBy("tick")
        .agg(
            F.sum(when(is_present, col("count")).otherwise(0)).alias("n_present"),
            F.sum(when(is_present, 0).otherwise(col("count"))).alias("n_missing"),
        )
        .withColumn("missing_share", expr("n_missing / (n_present + n_missing)"))
    )


def find_irregular_tags(lines: DataFrame) -> DataFrame:
    """Find sample lines that line-based conversion may drop, corrupt or give the wrong timestamp."""
    line = col("line")
    is_sample = line.contains("<vehicle") | line.contains("<person")
    is_regular = is_single_tag(line, "vehicle", '[^",]++', r" \t") | is_single_tag(
        line, "person", '[^",]++', r" \t"
    )
    leaves_timestep_open = when(line.contains("</timestep>"), False).when(
        line.contains("<timestep "), ~line.contains("/>")
    )
    line_flags, window = order_by_line_no(
        lines.select(
            "trace_id",
            "line_no",
            when(is_sample, ~is_regular).alias("is_irregular"),
            leaves_timestep_open.alias("leaves_open"),
        ),
        "trace_id",
    )
    return (
        window.latest_before(line_flags, "is_open", col("leaves_open"))
        .withColumn("is_outside", ~coalesce("is_open", lit(False)))
        .filter("is_irregular IS NOT NULL AND (is_irregular OR is_outside)")
        .select("trace_id", "line_no", "is_irregular", "is_outside")
    )


def find_clock_faults(lines: DataFrame) -> DataFrame:
    """Find timesteps that skip, repeat or go backward. Each would appear as a gap in every vehicle."""
    time_s = regexp_extract("line", TIMESTEP_TAG_PATTERN, 1).try_cast("double")
    is_timestep = col("line").contains("<timestep ") & col("line").rlike(
        TIMESTEP_TAG_PATTERN
    )
    timesteps, window = order_by_line_no(
        lines.filter(is_timestep).select("trace_id", "line_no", time_s.alias("time_s")),
        "trace_id",
    )
    curr_time = col("time_s")
    prev_time = col("previous.time_s")
    fault_type = (
        when(curr_time < prev_time, "backward")
        .when(curr_time == prev_time, "repeat")
        .otherwise("step")
    )
    return (
        window.previous(timesteps, "time_s")
        .filter(F.abs(curr_time - (prev_time + 1)) > CLOCK_TOLERANCE_S)
        .select(
            "trace_id",
            "line_no",
            prev_time.alias("prev_time_s"),
            curr_time,
            fault_type.alias("problem"),
        )
    )
