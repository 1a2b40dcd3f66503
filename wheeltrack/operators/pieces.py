"""Align Arrow batches to group boundaries, so NumPy can process many bounded groups at once."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def align_batches_to_keys(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str] = ("id", "piece")
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so that rows with equal `keys` are never split across batches.

    Yields each table together with the start offset of every group in it.
    """
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if remainder is not None:
            table = pa.concat_tables([remainder, table])
        key_changes = [pc.not_equal(table[key][1:], table[key][:-1]) for key in keys]
        group_starts = np.flatnonzero(
            np.r_[True, reduce(pc.or_, key_changes).to_numpy()]
        )
        if len(group_starts) > 1:
            yield table[: group_starts[-1]], group_starts[:-1]
        remainder = table[group_starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([0])
