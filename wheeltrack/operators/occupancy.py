"""Count-based audits: samples per lane, and vehicles stuck at one position.

`per` lists additional grouping columns, such as the recording. Each group is audited separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wheeltrack.operators.samples import filter_tracked

# Five minutes at one sample per second.
MIN_STUCK_SAMPLES = 300

POSITION_KEY = ("id", "x", "y", "lane")


def lane_counts(
    samples: DataFrame, key: str = "lane", per: Sequence[str] = ()
) -> DataFrame:
    """Count samples, not vehicles, per lane. Use `key="edge"` for persons."""
    return samples.groupBy(*per, key).agg(count("*").alias("n_samples"))


def occupancy_aggregates() -> list[Column]:
    """Return the aggregate expressions for `n_samples`, `first_tick` and `last_tick`."""
    return [
        count("*").alias("n_samples"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
    ]


def stuck_vehicles(
    samples: DataFrame,
    min_samples: int = MIN_STUCK_SAMPLES,
    compat: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row per vehicle and exact position with at least `min_samples` samples.

    The samples need not be consecutive and their speed is ignored. Coordinates are compared in
    their input type: numeric, or string after a `raw` read. `compat` uses single-precision ticks.
    """
    positions = (
        filter_tracked(samples, compat)
        .groupBy(*per, *POSITION_KEY)
        .agg(*occupancy_aggregates())
    )
    return positions.filter(col("n_samples") >= min_samples)
