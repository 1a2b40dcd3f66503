"""Shared preprocessing: filter valid samples and derive their ticks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wheeltrack.functions.clock import is_valid_time, to_tick
from wheeltrack.functions.geo import is_valid_position
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.schemas import ROAD_COLUMN_BY_KIND


def with_tick(samples: DataFrame, compat: bool = False) -> DataFrame:
    """Add `tick`, the time truncated toward zero; see `to_tick`."""
    return samples.withColumn("tick", to_tick("time_s", compat))


def has_lane() -> Column:
    return col("lane") != ""


def filter_tracked(samples: DataFrame, compat: bool = False) -> DataFrame:
    """Keep samples with a non-null id and a valid time, and add `tick`."""
    return with_tick(samples.filter(col("id").isNotNull() & is_valid_time()), compat)


def filter_untracked(samples: DataFrame, need_position: bool = False) -> DataFrame:
    """Return the samples rejected by `filter_tracked`, with the reason in `problem`.

    With `need_position`, return those rejected by `filter_located` instead.
    """
    checks = {"no id": col("id").isNotNull(), "bad time": is_valid_time()}
    if need_position:
        checks["bad position"] = is_valid_position()
    problem = coalesce(
        *[when(ok, None).otherwise(reason) for reason, ok in checks.items()]
    )
    return samples.withColumn("problem", problem).filter(col("problem").isNotNull())


def filter_located(samples: DataFrame) -> DataFrame:
    """Keep tracked samples with a valid position."""
    return filter_tracked(samples).filter(is_valid_position())


def filter_on_lane(samples: DataFrame) -> DataFrame:
    """Keep tracked samples with a non-empty lane."""
    return filter_tracked(samples).filter(has_lane())


def union_vehicles_and_persons(vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Union vehicles and persons, adding `kind` and renaming the lane or edge column to `road`."""
    dfs = (
        samples.withColumnRenamed(ROAD_COLUMN_BY_KIND[kind], "road").select(
            lit(kind).alias("kind"), "*"
        )
        for kind, samples in (("vehicle", vehicles), ("person", persons))
    )
    return reduce(DataFrame.unionByName, dfs)


def _earliest_position(*extra_columns: str) -> Column:
    return F.min(struct("time_s", "x", "y", *extra_columns)).alias("earliest")


def points(samples: DataFrame) -> DataFrame:
    """Deduplicate to the earliest position per id and tick, returning `id, tick, x, y`."""
    earliest = filter_located(samples).groupBy("id", "tick").agg(_earliest_position())
    return earliest.select("id", "tick", "earliest.x", "earliest.y")


def build_ordered_points(
    samples: DataFrame, *extra_columns: str
) -> tuple[DataFrame, SkewAwareWindow]:
    """Return `points` with their samples' `extra_columns`, and a window by id ordered by tick.

    The window reuses the deduplication's partitioning, so it needs no additional shuffle.
    """
    df = filter_located(samples).select(
        "id", "tick", "time_s", "x", "y", *extra_columns
    )
    window = SkewAwareWindow.of(df, ["id"], ["tick"])
    earliest = window.reduce(df, _earliest_position(*extra_columns))
    return earliest.select("*", "earliest.*").drop("earliest", "time_s"), window
