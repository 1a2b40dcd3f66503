"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array.

`offsets` holds the start index of each sequence, followed by the end index of the last one.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_CHUNK_RECORDS = 2**15
_MIN_TABLE_BITS = 14
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and position within it."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - lengths_to_offsets(lengths)[sequence_ids],
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def bounded_slices(weights: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below `limit`."""
    starts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def iter_chunks(columns: Sequence[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Yield the columns in chunks that fit in the CPU cache, which makes NumPy much faster."""
    for start in range(0, len(columns[0]), _CHUNK_RECORDS):
        yield [column[start : start + _CHUNK_RECORDS] for column in columns]


def top_n_per_group(
    groups: np.ndarray, order_by: Sequence[np.ndarray], n: int
) -> np.ndarray:
    """Return the indices of the first `n` elements per group, sorted by group, then `order_by`."""
    order = np.lexsort([*reversed(order_by), groups])
    _, ranks = expand_lengths(np.unique(groups, return_counts=True)[1])
    return order[ranks < n]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class HashIndex:
    """Vectorised lookup index over an array of hashes, which may contain duplicates.

    The table holds one entry per slot. Hashes displaced by a collision go into an overflow index.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(len(hashes).bit_length() + 1, _MIN_TABLE_BITS)
        self._known = hashes
        self._shift = 64 - bits
        self._table = np.full(2**bits, -1, np.int32)
        slots = (hashes >> self._shift).view(np.int64)
        self._table[slots] = np.arange(len(hashes), dtype=np.int32)
        # Canonical index of each input hash, equal to `find(hashes)`.
        self.owners = self._table.take(slots).astype(np.int64)
        self._displaced = np.flatnonzero(hashes.take(self.owners) != hashes)
        if len(self._displaced):
            self._further = HashIndex(mix64(hashes[self._displaced]))
            self.owners[self._displaced] = self._displaced[self._further.owners]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's position in the indexed array, or -1 if it is absent.

        Equal hashes map to the same position.
        """
        positions = self._table.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        if not len(self._known):
            return positions
        collisions = np.flatnonzero(
            (positions >= 0) & (self._known.take(positions) != hashes)
        )
        positions[collisions] = -1
        if len(collisions) and len(self._displaced):
            overflow = self._further.find(mix64(hashes[collisions]))
            positions[collisions] = np.where(
                overflow < 0, -1, self._displaced.take(overflow)
            )
        return positions

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices into `hashes` that have a match. Faster than `find` when few do."""
        candidates = np.flatnonzero(
            self._table.take((hashes >> self._shift).view(np.int64)) >= 0
        )
        return candidates[self.find(hashes.take(candidates)) >= 0]


def sum_by_hash(hashes: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by hash and return one index per group, in ascending order, and the group sums."""
    canonical = HashIndex(hashes).owners
    is_canonical = canonical == np.arange(len(canonical))
    distinct = np.flatnonzero(is_canonical)
    duplicates = np.flatnonzero(~is_canonical)
    sums = [column.copy() for column in values]
    for column in sums:
        np.add.at(column, canonical[duplicates], column[duplicates])
    return distinct, *(column[distinct] for column in sums)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers.

    This is much faster when the key and index can be packed into a single int64.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & 2**index_bits - 1


def hash_columns(
    columns: Sequence[np.ndarray], seeds: np.ndarray | None = None
) -> np.ndarray:
    """Hash each row of 64-bit integer columns.

    Pass the hashes of preceding columns as `seeds` to extend them incrementally.
    """
    hashes = (
        np.full(len(columns[0]), _GOLDEN_RATIO_64) if seeds is None else seeds.copy()
    )
    for chunk_hashes, *chunk_columns in iter_chunks([hashes, *columns]):
        for column in chunk_columns:
            chunk_hashes += column.view(np.uint64)
            chunk_hashes *= _MULTIPLIERS[0]
            chunk_hashes ^= chunk_hashes >> 32
    return hashes


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `values[start:end]`, reading eight bytes at a time."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_bytes = (ends - starts) * values.itemsize
    span_ids, chunk_indices = expand_lengths(n_bytes // 8 + 1)
    chunks = uint64_view[starts[span_ids] * values.itemsize + 8 * chunk_indices]
    remaining_bytes = n_bytes[span_ids] - 8 * chunk_indices
    chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunks += remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64
    return np.add.reduceat(mix64(chunks), np.flatnonzero(chunk_indices == 0))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, indexed by the window's start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each sequence as raw bytes in an Arrow binary array, one value per sequence."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_column(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a column created by `to_binary_column` into its values and offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
