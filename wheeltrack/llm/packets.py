"""Shuffles small integer records in compressed packets instead of one row per record.

Stored as a Spark row, a token takes several times as many bytes as its text. In a columnar packet,
it takes fewer bytes than its text. A packet is a row with a destination `shard` and a `payload`.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from wheeltrack.llm.arrays import (
    bounded_slices,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    sum_by_hash,
)

PACKET_COLUMNS = "shard long, payload binary"
PACKET_SCHEMA = pa.schema([("shard", pa.int64()), ("payload", pa.binary())])
FAN_OUT = 256

_CHUNK_BYTES = 2**17
_AGGREGATION_BATCH_BYTES = 2**23
# Ids are skewed but rarely repeat consecutively, so zstd match finding would only add CPU time.
_ENTROPY_CODING = {"hash_log": 6, "min_match": 7}

Columns = Sequence[np.ndarray]
ShardKeyFunc = Callable[..., np.ndarray]


def pack_columns(columns: Columns) -> bytes:
    """Compress equal-length integer columns using frame-of-reference encoding and byte planes."""
    length = len(columns[0])
    bases = [int(column.min()) if length else 0 for column in columns]
    spans = [
        int(column.max(initial=base)) - base for column, base in zip(columns, bases)
    ]
    widths = [(span.bit_length() + 7) // 8 for span in spans]
    parts = [
        struct.pack(_header_format(len(columns)), len(columns), length, *bases, *widths)
    ]
    params = zstandard.ZstdCompressionParameters.from_level(1, **_ENTROPY_CODING)
    n_bytes = sum(widths) * length
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj(
        n_bytes
    )
    for column, base, width in zip(columns, bases, widths):
        values = np.empty(length if width else 0, _dtype_for_width(width))
        np.subtract(column[: len(values)], np.int64(base), out=values, casting="unsafe")
        for _ in range(width):
            parts.append(compressor.compress(values.astype(np.uint8)))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            values >>= 8
    return b"".join([*parts, compressor.flush()])


def unpack_columns(*payloads: bytes) -> np.ndarray:
    """Decode and concatenate payloads into a matrix with one row per packed column."""
    n_columns = payloads[0][0]
    header = struct.Struct(_header_format(n_columns))
    decompressor = zstandard.ZstdDecompressor()
    offsets = lengths_to_offsets(
        [header.unpack_from(payload)[1] for payload in payloads]
    )
    columns = np.empty((n_columns, offsets[-1]), np.int64)
    for payload, start in zip(payloads, offsets):
        _, length, *layout = header.unpack_from(payload)
        bases = layout[:n_columns]
        widths = layout[n_columns:]
        data = np.frombuffer(decompressor.decompress(payload[header.size :]), np.uint8)
        planes = np.split(data.reshape(sum(widths), length), np.cumsum(widths))
        for column, base, column_planes in zip(columns, bases, planes):
            values = np.zeros(length, _dtype_for_width(len(column_planes)))
            for plane in column_planes[::-1]:
                values <<= 8
                values |= plane
            np.add(values, np.int64(base), out=column[start : start + length])
    return columns


def _dtype_for_width(width: int) -> type:
    return np.uint16 if width <= 2 else np.uint32 if width <= 4 else np.int64


def _header_format(n_columns: int) -> str:
    return f"<Bq{n_columns}q{n_columns}B"


def iter_packet_chunks(
    packets: pa.Table, max_bytes: int = _CHUNK_BYTES
) -> Iterator[np.ndarray]:
    """Yield the record columns of delivered packets in size-bounded chunks."""
    payloads = packets["payload"]
    for chunk in bounded_slices(pc.binary_length(payloads).to_numpy(), max_bytes):
        yield unpack_columns(*payloads[chunk].to_pylist())[1:]


def unpack_all_packets(packets: pa.Table) -> np.ndarray:
    """Like `iter_packet_chunks`, but return all records in a single chunk."""
    return unpack_columns(*packets["payload"].to_pylist())[1:]


def sum_packets_by_key(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (key, value) records and return the distinct keys and their sums."""
    keys, totals = np.empty((2, 0), np.int64)
    for chunk in iter_packet_chunks(packets, _AGGREGATION_BATCH_BYTES):
        keys, values = np.hstack([[keys, totals], chunk])
        distinct_idx, totals = sum_by_hash(mix64(keys), values)
        keys = keys[distinct_idx]
    return keys, totals


@dataclass(frozen=True)
class ShardPartitioner:
    """Hash-partitions records into `count` shards.

    Each sender splits its records at most `fan_out` ways to keep packets large. With more shards
    than that, packets are first sent to a range of shards and then split further in later stages.
    """

    count: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if not 2 <= self.fan_out <= FAN_OUT:
            raise ValueError(f"fan_out must be between 2 and {FAN_OUT}")

    @property
    def first_range(self) -> int:
        """The number of shards in a new packet's destination range."""
        range_size = 1
        while range_size * self.fan_out < self.count:
            range_size *= self.fan_out
        return range_size

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a shard by its low 32 bits, leaving the high bits for lookups."""
        return hashes.astype(np.uint32).astype(np.int64) * self.count >> 32

    def of_column(self, name: str) -> Column:
        return shiftright(F.col(name).bitwiseAND(2**32 - 1) * self.count, 32)

    def address(
        self,
        records: Iterable[Columns],
        key_func: ShardKeyFunc,
        selected_ranges: slice = slice(None),
    ) -> pa.RecordBatch:
        """Partition records into packets by the hash that `key_func` computes from their columns.

        Packets are only produced for the shard ranges in `selected_ranges`.
        """
        chunks = (chunk for columns in records for chunk in iter_chunks(columns))
        sharded_chunks = ([self.of(key_func(*chunk)), *chunk] for chunk in chunks)
        return _split_by_shard_range(
            sharded_chunks, 0, self.first_range, selected_ranges
        )

    def visit(
        self,
        packets: DataFrame,
        table: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard's packets with the `table` rows whose `home` matches; apply `func`."""
        grouped_packets = self.deliver(packets).groupBy("shard")
        return grouped_packets.cogroup(table.groupBy("home")).applyInArrow(func, schema)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Repartition the records until every packet targets a single shard."""
        range_size = self.first_range
        while range_size > 1:
            packets = _repartition_packets(
                packets, range_size, range_size // self.fan_out
            )
            range_size //= self.fan_out
        return packets


def _repartition_packets(
    packets: DataFrame, range_size: int, new_range_size: int
) -> DataFrame:
    def split_group(group: pa.Table) -> pa.Table:
        chunks = iter_chunks(unpack_columns(*group["payload"].to_pylist()))
        return pa.Table.from_batches(
            [_split_by_shard_range(chunks, group["shard"][0].as_py(), new_range_size)]
        )

    # Salt the grouping key so that each range is processed by as many groups as it has shards.
    salted = packets.withColumn("lane", pmod(xxhash64("payload"), lit(range_size)))
    return salted.groupBy("shard", "lane").applyInArrow(split_group, PACKET_COLUMNS)


def _split_by_shard_range(
    chunks: Iterable[Columns],
    first_shard: int,
    range_size: int,
    selected_ranges: slice = slice(None),
) -> pa.RecordBatch:
    """Build one packet per range of `range_size` shards.

    The first column of each record is its shard offset within the range.
    """
    buffers = defaultdict(list)
    is_selected = np.zeros(FAN_OUT, bool)
    is_selected[selected_ranges] = True
    for offsets, *columns in chunks:
        range_ids = offsets // range_size
        indices = np.flatnonzero(is_selected.take(range_ids))
        indices = indices.take(
            np.argsort(range_ids.take(indices).astype(np.uint8), kind="stable")
        )
        records = np.stack(
            [col.take(indices) for col in (offsets - range_ids * range_size, *columns)]
        )
        bounds = lengths_to_offsets(
            np.bincount(range_ids, minlength=FAN_OUT) * is_selected
        )
        for range_id, (start, end) in enumerate(pairwise(bounds.tolist())):
            if start < end:
                buffers[first_shard + range_id * range_size].append(
                    records[:, start:end]
                )
    payloads = [
        pack_columns(np.concatenate(parts, axis=1)) for parts in buffers.values()
    ]
    return pa.record_batch([list(buffers), payloads], PACKET_SCHEMA)
