"""Ordered window functions that handle data skew.

A standard window sends all rows of a key to one task. `SkewAwareWindow` first samples the input
to detect hot keys. If there are none, its methods are standard windows over a single shuffle.
Otherwise each hot key is range-partitioned into slices of roughly equal size. The window then runs
per slice, and state is carried across slices through a summary with one row per slice.

The sample also estimates the row count, so that the number of tasks scales with the input. It
affects only parallelism and the choice of split points; results are exact for any sample.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    from_json,
    get,
    greatest,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    raise_error,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from wheeltrack.session import get_shuffle_partitions, compute_task_count
from wheeltrack.storage import materialize

MIN_SLICE_ROWS_SETTING = "spark.wheeltrack.minSliceRows"
MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 4
# Limits the split points embedded in the query plan and the slice summaries that are broadcast.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 1

LINES_PER_CHUNK = 8192
COPIES_PER_CHUNK = 16_384

SLICE = "_slice"
_SUMMARY = "_summary"
_CARRIED = "_carried"


@dataclass(frozen=True)
class SplitPoints:
    """Slice boundaries for hot keys, as ascending JSON rows of the key and order columns."""

    points: Sequence[str]
    schema: StructType
    key_hashes: Sequence[int]
    tie_hashes: Sequence[int]

    @property
    def has_ties(self) -> bool:
        return bool(self.tie_hashes)

    def is_heavy(self, keys: Sequence[str]) -> Column:
        return xxhash64(*keys).isin(*self.key_hashes)

    def is_heavy_tie(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return whether a row equals a duplicate split point. Tied rows get the same result."""
        row = [
            col(name).cast(field.dataType)
            for name, field in zip([*keys, *order], self.schema)
        ]
        return xxhash64(*row).isin(*self.tie_hashes)

    def with_slice(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Add `SLICE`: the number of split points before the row, or null if its key is not hot.

        Uses a binary search with one projection per step, so that it stays within codegen.
        """
        pairs = list(zip([*keys, *order], self.schema))
        row = struct(
            *[col(name).cast(field.dataType).alias(field.name) for name, field in pairs]
        )
        pivots_type = ArrayType(StructType([field for _, field in pairs]))
        df = df.withColumn(SLICE, when(self.is_heavy(keys), 0))
        for power in reversed(range(len(self.points).bit_length())):
            pivots = ",".join(self.points[2**power - 1 :: 2 ** (power + 1)])
            pivot = get(from_json(lit(f"[{pivots}]"), pivots_type), col(SLICE))
            df = df.withColumn(
                SLICE, 2 * col(SLICE) + when(pivot < row, 1).otherwise(0)
            )
        return df


def _get_min_slice_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


def estimate_row_counts(df: DataFrame, keys: Sequence[str]) -> tuple[float, float]:
    """Estimate the total row count and the row count of the most frequent key from a sample."""
    fraction = min(1.0, SAMPLES_PER_SLICE / _get_min_slice_rows(df))
    sampled_keys = df.select(xxhash64(*keys).alias("key")).sample(fraction, SAMPLE_SEED)
    # The two largest counts in a rollup are the grand total and that of the most frequent key.
    top_counts = sampled_keys.rollup("key").count().orderBy(desc("count")).take(2)
    total_rows, max_key_rows = [row["count"] / fraction for row in top_counts] or (0, 0)
    return total_rows, max_key_rows


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    total_rows: float,
    max_key_rows: float,
) -> SplitPoints | None:
    """Return split points for keys that exceed the target slice size, or None if no key does."""
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession),
        compute_task_count(df.sparkSession, total_rows),
    )
    slice_rows = max(
        _get_min_slice_rows(df),
        total_rows / min(SLICES_PER_PARTITION * n_tasks, MAX_SLICES),
    )
    if max_key_rows <= slice_rows:
        return None

    fraction = min(1.0, SAMPLES_PER_SLICE / slice_rows)
    sample = df.select(*keys, *order).sample(fraction, SAMPLE_SEED)
    boundaries = (
        sample.withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(col("_rank") % round(slice_rows * fraction) == 0)
        .orderBy(*keys, *order)
        .select(
            to_json(struct(*keys, *order)), xxhash64(*keys), xxhash64(*keys, *order)
        )
        .take(2 * MAX_SLICES)
    )
    if not boundaries:
        return None
    points, key_hashes, row_hashes = zip(*boundaries)
    tie_hashes = {
        row_hash for row_hash, (a, b) in zip(row_hashes, pairwise(points)) if a == b
    }
    return SplitPoints(
        points, sample.schema, sorted(set(key_hashes)), sorted(tie_hashes)
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `keys` and sorted by `order` (nulls first, NaN last).

    Chained calls on one instance share a shuffle. Rows that tie in the sort order must be
    interchangeable. Create an instance with `of`, or pass `chunks`: columns that already split
    each key into bounded, contiguous ranges, in which case keys must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: SplitPoints | None = None
    chunks: Sequence[str] = ()
    tasks: int = 1

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Build a window by sampling `df` for size and hot keys. Runs a job on its key columns."""
        total_rows, max_key_rows = estimate_row_counts(df, keys)
        split_points = find_split_points(df, keys, order, total_rows, max_key_rows)
        return cls(
            keys,
            order,
            split_points,
            tasks=compute_task_count(df.sparkSession, total_rows),
        )

    def by(self, *order: str) -> SkewAwareWindow:
        """Return a copy with the same slices, for a derived table with renamed order columns."""
        return replace(self, order=order)

    @property
    def is_sliced(self) -> bool:
        return bool(self.cuts or self.chunks)

    @property
    def has_heavy_ties(self) -> bool:
        """Whether any group of rows with equal key and order values is larger than a slice."""
        return self.cuts is not None and self.cuts.has_ties

    def spread(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition by `columns` into enough tasks. Spark skips the shuffle if redundant."""
        return (
            df.repartition(self.tasks, *columns)
            if self.tasks > 1
            else df.repartition(*columns)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key unless keys are sliced, so that later aggregations need no shuffle."""
        return df if self.is_sliced else self.spread(df, *self.keys)

    def gather_ties(self, df: DataFrame) -> DataFrame:
        """Like `gather`, for grouping by keys and order, which is also safe for most hot keys."""
        if self.is_sliced and not self.has_heavy_ties:
            return self.spread(df, *self.keys, *self.order)
        return self.gather(df)

    def reduce(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate rows with equal key and order values, sharing the window's shuffle.

        Groups too large for one task are aggregated separately with map-side combining, so that
        the remaining rows can still be partitioned evenly. The window then needs its own shuffle.
        """

        def aggregate_by_slice(rows: DataFrame) -> DataFrame:
            partitioned = self.spread(self._sliced(rows), *self._group)
            return partitioned.groupBy(*self._group, *self.order).agg(*aggregates)

        if not self.has_heavy_ties:
            return aggregate_by_slice(df)
        is_hot = self.cuts.is_heavy_tie(self.keys, self.order)
        hot_df = materialize(
            df.filter(is_hot).groupBy(*self.keys, *self.order).agg(*aggregates)
        )
        return aggregate_by_slice(df.filter(~is_hot)).unionByName(self._sliced(hot_df))

    def weighted(self, df: DataFrame) -> DataFrame:
        """Add `copies`, the number of input rows that each row represents.

        Duplicate rows are collapsed only when there are too many of them for one task.
        """
        if self.has_heavy_ties:
            return df.groupBy(df.columns).agg(count("*").alias("copies"))
        return df.withColumn("copies", lit(1).cast("long"))

    def unweighted(self, df: DataFrame) -> DataFrame:
        """Restore the duplicates collapsed by `weighted`, flagging them with `is_repeat`."""
        result = df.withColumn("is_repeat", lit(False))
        if self.has_heavy_ties:
            duplicates = replicate_rows(
                df, col("copies") - 1, [*self.keys, *self.order]
            )
            result = result.union(duplicates.withColumn("is_repeat", lit(True)))
        return result

    def previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `previous` struct with the prior row's `columns`; null on a key's first row."""
        value = struct(*columns)
        slice_agg = max_by(value, struct(*self.order))
        return self._apply(df, "previous", value, _lag, slice_agg, coalesce)

    def following(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `following` struct with the next row's `columns`; null on a key's last row."""
        value = struct(*columns)
        slice_agg = min_by(value, struct(*self.order))
        return self._apply(df, "following", value, _lead, slice_agg, coalesce)

    def total_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of `value` over the preceding rows, or 0 if there are none."""
        return self._apply(
            df, name, value, _preceding_sum, F.sum(value), _add_carryover
        )

    def greatest_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` over the preceding rows."""
        return self._apply(df, name, value, _preceding_max, F.max(value), greatest)

    def latest_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null `value` among the preceding rows."""
        slice_agg = max_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._apply(
            df, name, value, _preceding_last_non_null, slice_agg, coalesce
        )

    def earliest_after(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the first non-null `value` among the following rows."""
        slice_agg = min_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._apply(
            df,
            name,
            value,
            _preceding_last_non_null,
            slice_agg,
            coalesce,
            direction=desc,
        )

    def number_runs(self, df: DataFrame, name: str, is_run_start: Column) -> DataFrame:
        """Add a 1-based run number that increments on each row where `is_run_start` is true."""
        increment = is_run_start.cast("long")
        return self.total_before(df, name, increment).withColumn(
            name, col(name) + increment
        )

    def with_piece(self, df: DataFrame, rows: int) -> DataFrame:
        """Add `piece`, which buckets each key into consecutive groups of at most `rows` rows."""
        numbered = self.total_before(df, "piece", lit(1))
        return numbered.withColumn("piece", floor(col("piece") / rows))

    @property
    def _group(self) -> list[str]:
        """The window's partition columns, with the more selective first for faster sorting."""
        if self.chunks:
            return [SLICE, *self.keys]
        return [*self.keys, SLICE] if self.cuts else [*self.keys]

    def _sliced(self, df: DataFrame) -> DataFrame:
        if SLICE in df.columns or not self.is_sliced:
            return df
        if self.chunks:
            return df.withColumn(SLICE, xxhash64(*self.chunks))
        return self.cuts.with_slice(df, self.keys, self.order)

    def _apply(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        merge_fn: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
    ) -> DataFrame:
        """Apply `window_fn` within each slice and across slice summaries, and merge the results."""
        df = self._sliced(df)
        row_window = Window.partitionBy(*self._group).orderBy(
            *map(direction, self.order)
        )
        partitioned = self.spread(df, *self._group) if self.tasks > 1 else df
        windowed = partitioned.withColumn(name, window_fn(value, row_window))
        if not self.is_sliced:
            return windowed

        slice_order = self.chunks or [SLICE]
        summary_window = Window.partitionBy(*self.keys).orderBy(
            *map(direction, slice_order)
        )
        sliced_df = df.filter(self.cuts.is_heavy(self.keys)) if self.cuts else df
        summaries = sliced_df.groupBy(*self.keys, *slice_order).agg(
            slice_agg.alias(_SUMMARY)
        )
        carried = self._sliced(summaries).select(
            *self._group, window_fn(col(_SUMMARY), summary_window)
        )
        joined = self._with_carried(windowed, carried)
        return joined.withColumn(name, merge_fn(col(name), col(_CARRIED))).drop(
            _CARRIED
        )

    def _with_carried(self, df: DataFrame, carried: DataFrame) -> DataFrame:
        """Join each row to its slice's carry-over value from `carried`."""
        right_keys = [f"{_CARRIED}_{column}" for column in self._group]
        carried = carried.toDF(*right_keys, _CARRIED)
        key_pairs = [
            (col(left), col(right)) for left, right in zip(self._group, right_keys)
        ]
        if self.cuts:
            # Materialize so that chained calls do not recompute the summaries of earlier calls.
            carried = broadcast(materialize(carried))
            return df.join(
                carried, [a.eqNullSafe(b) for a, b in key_pairs], "left"
            ).drop(*right_keys)
        # Rows and summaries come from separate scans, so raise an error if a chunk has no summary.
        error = raise_error(
            "the input changed while it was being read; run the job again"
        )
        validated = when(isnull(right_keys[0]), error).otherwise(col(_CARRIED))
        joined = df.join(carried, [a == b for a, b in key_pairs], "left")
        return joined.withColumn(_CARRIED, validated).drop(*right_keys)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the prior row's `columns`, preserving duplicate rows.

    Ties in `order` are broken by the remaining columns, so the result is deterministic.
    """
    order = [*order, *[name for name in df.columns if name not in (*keys, *order)]]
    window = SkewAwareWindow.of(df, keys, order)
    lagged = window.unweighted(window.previous(window.weighted(df), *columns))
    previous = when(col("is_repeat"), struct(*columns)).otherwise(col("previous"))
    return lagged.select(*df.columns, previous.alias("previous"))


def replicate_rows(df: DataFrame, n_copies: Column, keys: Sequence[str]) -> DataFrame:
    """Return `n_copies` of each row, identified by `keys`, distributing the copies across tasks."""
    chunks = df.filter(n_copies > 0).withColumn(
        "_done", explode(sequence(lit(0), n_copies - 1, lit(COPIES_PER_CHUNK)))
    )
    chunk_size = least(n_copies - col("_done"), lit(COPIES_PER_CHUNK))
    shuffled = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *keys, "_done"
    )
    return shuffled.withColumn("_copy", explode(sequence(lit(1), chunk_size))).select(
        df.columns
    )


def order_by_line_no(lines: DataFrame, key: str) -> tuple[DataFrame, SkewAwareWindow]:
    """Return the lines with a chunk column, and a window ordered by `line_no`.

    Line numbers are unique per key, so fixed-width chunks are bounded in size.
    """
    chunked = lines.withColumn("_chunk", floor(col("line_no") / LINES_PER_CHUNK))
    return chunked, SkewAwareWindow([key], ["line_no"], chunks=["_chunk"])


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _lag(values: Column, window: WindowSpec) -> Column:
    return lag(values).over(window)


def _lead(values: Column, window: WindowSpec) -> Column:
    return lead(values).over(window)


def _preceding_sum(values: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(values).over(_preceding_rows_frame(window)), lit(0))


def _add_carryover(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _preceding_max(values: Column, window: WindowSpec) -> Column:
    return F.max(values).over(_preceding_rows_frame(window))


def _preceding_last_non_null(values: Column, window: WindowSpec) -> Column:
    return last(values, ignorenulls=True).over(_preceding_rows_frame(window))
