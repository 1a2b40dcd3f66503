"""Splits texts into size-bounded batches and extracts code points and word hashes with NumPy."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wheeltrack.llm.arrays import (
    bounded_slices,
    hash_spans,
    lengths_to_offsets,
    find_runs,
)

# Small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
# Fixed per-row overhead, which bounds the number of empty texts in a slice.
ROW_OVERHEAD_BYTES = 64

SPACE = ord(" ")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, max_bytes
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's `text` column exceeds `max_bytes` by at most one row."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def map_texts(
    func: Callable[[list[str]], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to size-bounded slices of sanitized text as an Arrow UDF of `return_type`."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _slice_by_bytes(texts, SLICE_BYTES):
                yield func(texts[row_slice].to_pylist())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return apply.asNondeterministic()(sanitize_text(text))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets, with a newline after each text."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) + 1 for text in texts])


class CharacterLookupTable:
    """Applies a per-character function to arrays of code points, memoizing the results."""

    def __init__(self, func: Callable[[str], int], dtype: type = np.uint32) -> None:
        self._function = func
        self._unset = np.iinfo(dtype).max
        self._values = np.empty(0, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if not len(self._values):
            self._values = np.full(sys.maxunicode + 1, self._unset, self._values.dtype)
        values = self._values.take(code_points)
        uncached = np.unique(code_points[values == self._unset])
        if not len(uncached):
            return values
        self._values[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._values.take(code_points)

    def __reduce__(self) -> tuple:
        return type(self), (self._function, self._values.dtype.type)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the per-text offsets into it.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([*encoded, b""]).lower(), np.uint8)
    starts, ends = find_runs(~is_ascii_whitespace(data))
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return hash_spans(data, starts, ends), np.searchsorted(starts, text_starts)
