"""Inverted index over MinHash signatures, with one posting list per (coordinate, value) pair."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wheeltrack.llm.arrays import (
    HashIndex,
    from_binary_column,
    expand_lengths,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    sum_by_hash,
)
from wheeltrack.llm.packets import (
    PACKET_COLUMNS,
    Columns,
    ShardPartitioner,
    sum_packets_by_key,
    iter_packet_chunks,
    unpack_all_packets,
)
from wheeltrack.llm.tables import MAX_HOT_KEYS, store
from wheeltrack.storage import release_materialized

POSTINGS_PER_SHARD = 1_000_000


def compute_prefixes(
    nodes: DataFrame, n_coordinates: int, min_collisions: int
) -> DataFrame:
    """Materialize the `prefix` of each `row` that is in at least `min_collisions` shared lists.

    A posting list is shared if it occurs in more than one row's `signature`. A row's prefix is its
    shared lists, shortest first, excluding the last `min_collisions` - 1. Any two rows with at
    least `min_collisions` collisions therefore have overlapping prefixes. `typicality` is the sum
    of the log lengths of the row's lists.
    """
    n_postings = nodes.count() * n_coordinates
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    partitioner = ShardPartitioner(
        max(math.ceil(n_postings / POSTINGS_PER_SHARD), n_cores)
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(_extract_postings, batches):
            yield partitioner.address(
                map(_count_postings, iter_chunks(postings)),
                lambda list_ids, _: list_ids,
            )

    signatures = nodes.select("row", "signature")
    partial_counts = partitioner.deliver(
        signatures.mapInArrow(count_batches, PACKET_COLUMNS)
    ).groupBy("shard")
    shared_lists = store(
        partial_counts.applyInArrow(_shared_lists, "list long, length long")
    )
    postings = _shared_postings(
        signatures, shared_lists, partitioner, n_postings / MAX_HOT_KEYS
    )
    sharded_by_row = partitioner.deliver(postings).groupBy("shard")
    schema = "row long, prefix array<long>, typicality double"
    prefixes = store(
        sharded_by_row.applyInArrow(
            lambda packets: _build_prefix_table(packets, min_collisions), schema
        )
    )
    release_materialized(shared_lists)
    return prefixes


def _shared_postings(
    signatures: DataFrame,
    shared_lists: DataFrame,
    partitioner: ShardPartitioner,
    hot_threshold: float,
) -> DataFrame:
    """Return packets of (row, list, length) for the postings in shared lists, partitioned by row.

    Every task gets a copy of the hot lists (at most `MAX_HOT_KEYS`), so their postings can be
    routed to any shard to avoid skew.
    """
    is_hot = col("length") > hot_threshold
    hot_lists = shared_lists.filter(is_hot).toArrow()

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_index = HashIndex(mix64(hot_lists["list"].to_numpy()))

        def get_partition_keys(list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.where(
                hot_index.find(mix64(list_ids)) < 0,
                list_ids,
                mix64(rows).view(np.int64),
            )

        return (
            partitioner.address([_extract_postings(batch)], get_partition_keys)
            for batch in batches
        )

    def join_list_lengths(packets: pa.Table, shard_lists: pa.Table) -> pa.Table:
        lookup = pa.concat_tables(
            [hot_lists, shard_lists.select(hot_lists.column_names)]
        )
        lookup_ids, lengths = (column.to_numpy() for column in lookup.columns)
        index, matches = HashIndex(mix64(lookup_ids)), []
        for list_ids, rows in iter_packet_chunks(packets):
            positions = index.find(mix64(list_ids))
            matches.append(
                [
                    rows[positions >= 0],
                    list_ids[positions >= 0],
                    lengths[positions[positions >= 0]],
                ]
            )
        return pa.Table.from_batches(
            [partitioner.address(matches, lambda rows, *_: mix64(rows))]
        )

    cold_lists = shared_lists.filter(~is_hot).withColumn(
        "home", partitioner.of_column("list")
    )
    packets = signatures.mapInArrow(partition_postings, PACKET_COLUMNS)
    return partitioner.visit(packets, cold_lists, join_list_lengths, PACKET_COLUMNS)


def _build_prefix_table(packets: pa.Table, min_collisions: int) -> pa.Table:
    rows, list_ids, lengths = unpack_all_packets(packets)
    order = np.lexsort([list_ids, lengths, rows])
    rows, n_shared = np.unique(rows, return_counts=True)
    row_indices, ranks = expand_lengths(n_shared)
    prefix_lengths = np.maximum(n_shared - min_collisions + 1, 0)
    prefix = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths),
        list_ids[order[ranks < prefix_lengths[row_indices]]],
    )
    typicality = np.bincount(row_indices, np.log(lengths[order]))
    return pa.table({"row": rows, "prefix": prefix, "typicality": typicality}).filter(
        prefix_lengths > 0
    )


def _extract_postings(batch: pa.RecordBatch) -> Columns:
    list_ids, offsets = from_binary_column(batch["signature"], "<i8")
    return list_ids, batch["row"].to_numpy().repeat(np.diff(offsets))


def _count_postings(postings: Columns) -> Columns:
    distinct_indices, counts = sum_by_hash(
        mix64(postings[0]), np.ones_like(postings[0])
    )
    return postings[0].take(distinct_indices), counts


def _shared_lists(packets: pa.Table) -> pa.Table:
    list_ids, lengths = sum_packets_by_key(packets)
    return pa.table({"list": list_ids[lengths > 1], "length": lengths[lengths > 1]})
