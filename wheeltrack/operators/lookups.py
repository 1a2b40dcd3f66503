"""Many-to-one joins structured so that Spark can apply its skew join optimization.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read
directly from a shuffle. An aggregate on the join key does not, because it is already partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per join key."""
    return df.join(lookup_df.hint("rebalance"), list(on), how)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other`. Both sides may be skewed."""
    return look_up(df, other.select(*on).distinct(), on, "left_semi")
