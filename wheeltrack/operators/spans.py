"""Operators on time intervals (spans), represented as `first_tick, last_tick, n_samples`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wheeltrack.operators.samples import filter_located
from wheeltrack.operators.sequences import SkewAwareWindow


def to_unit_spans(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each row to a single-tick span."""
    return df.select(
        *keys,
        col("tick").alias("first_tick"),
        col("tick").alias("last_tick"),
        lit(1).cast("long").alias("n_samples"),
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_step: int) -> DataFrame:
    """Merge the spans of each key that overlap or are at most `max_step` ticks apart.

    Also adds `prev_tick`, the end of the previous merged span. Merging incrementally gives the
    same result as merging all at once, which lets the streaming jobs handle late-arriving samples.
    """
    window = SkewAwareWindow.of(spans, keys, ["first_tick"])
    aggregates = [
        F.max("last_tick").alias("last_tick"),
        F.sum("n_samples").alias("n_samples"),
    ]
    with_max_end = window.greatest_before(
        window.reduce(spans, *aggregates), "reached", col("last_tick")
    )
    is_span_start = coalesce(col("first_tick") - col("reached") > max_step, lit(True))
    return (
        window.number_runs(with_max_end, "span_no", is_span_start)
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_tick").alias("first_tick"),
            *aggregates,
            F.max(when(is_span_start, col("reached"))).alias("prev_tick"),
        )
        .drop("span_no")
    )


def standstill_episodes(samples: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive seconds at the same position.

    Unlike the stuck audit, which sums all visits to a position, this distinguishes one long
    standstill from several separate stops.
    """
    location_cols = ["x", "y", "lane"]
    df = filter_located(samples).select("id", *location_cols, "tick")
    window = SkewAwareWindow.of(df, ["id"], [*location_cols, "tick"])
    is_same_episode = expr(
        "x = previous.x AND y = previous.y AND lane <=> previous.lane AND tick <= previous.tick + 1"
    )
    steps = window.previous(window.weighted(df), *location_cols, "tick")
    return (
        window.number_runs(steps, "episode_no", ~is_same_episode.eqNullSafe(True))
        # Moving samples form single-row episodes, so filter them out before aggregating.
        .filter(is_same_episode)
        .groupBy("id", "episode_no", *location_cols)
        .agg(
            F.min("previous.tick").alias("first_tick"), F.max("tick").alias("last_tick")
        )
        .withColumn("n_ticks", col("last_tick") - col("first_tick") + 1)
        .filter(col("n_ticks") > 1)
        .drop("episode_no")
    )
