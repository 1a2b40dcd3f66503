"""Shingling, MinHash signatures, and task-local candidate generation and verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from wheeltrack.llm.arrays import (
    to_binary_column,
    from_binary_column,
    bounded_slices,
    changes,
    expand_lengths,
    top_n_per_group,
    hash_columns,
    hash_windows,
    mix64,
    lengths_to_offsets,
)
from wheeltrack.llm.texts import split_batches_by_bytes, hash_words
from wheeltrack.operators.pieces import align_batches_to_keys

PARITY_BITS = 4096
N_PARITIES = 3
TILE_KEY = ("bundle", "tile")

_MERGE_STRIDE = 64
_PAIRS_PER_BATCH = 2**15


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    Signatures have length `n_coordinates` and a false negative rate of at most `miss_probability`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not self.min_collisions
        ):
            raise ValueError(
                f"signatures cannot tell links from other pairs with {self}"
            )

    @property
    def min_collisions(self) -> int:
        """The number of equal coordinates a true match reaches with high probability."""
        n, p = self.n_coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        words, offsets = hash_words(texts)
        padding = self.shingle_words - 1
        windows = hash_windows(
            np.insert(words, offsets[1:].repeat(padding), 0), self.shingle_words
        )
        sets = []
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            n_windows = max(end - start - padding, end > start)
            shingles = np.sort(windows[start + text_idx * padding :][:n_windows])
            sets.append(shingles[changes(shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per non-empty set. Each value hashes its coordinate and minimum."""
        shingles = np.concatenate(sets)
        starts = lengths_to_offsets([len(hashes) for hashes in sets if len(hashes)])[
            :-1
        ]
        permutations = mix64(np.arange(self.n_coordinates)) | 1
        minima = [
            np.minimum.reduceat(shingles * factor, starts) for factor in permutations
        ]
        return (mix64(np.column_stack(minima) + permutations) >> 1).astype("<i8")

    def may_link(self, total_sizes: np.ndarray, n_differing: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold given two sets' total size and symmetric difference size."""
        return 100 * (total_sizes - n_differing) >= self.min_percent * (
            total_sizes + n_differing
        )

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with the size, digest and signature of its shingle set."""
        for batch in split_batches_by_bytes(batches):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            offsets = lengths_to_offsets(np.where(sizes, self.n_coordinates, 0))
            yield _replace_text_column(
                batch,
                n_shingles=sizes,
                digest=[xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                signature=to_binary_column(self.signatures(sets).ravel(), offsets),
            )

    def profile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with the features used for pairwise comparison.

        These are `shingles`, `coordinates` (the low 16 bits of each signature value) and `parity`
        (the shingle count modulo 2 in each of `PARITY_BITS` buckets, for `N_PARITIES` different
        bucketings). Every text must contain at least one word.
        """
        for batch in split_batches_by_bytes(batches):
            sets = self.shingle_sets(batch["text"])
            coordinates = self.signatures(sets).astype("<u2")
            offsets = np.arange(len(sets) + 1) * self.n_coordinates
            yield _replace_text_column(
                batch,
                shingles=[shingles.tobytes() for shingles in sets],
                coordinates=to_binary_column(coordinates.ravel(), offsets),
                parity=[_parity_sketch(shingles) for shingles in sets],
            )

    def colliding(self, coordinates: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that have at least `min_collisions` equal coordinates.

        Signatures are compared block by block, pruning pairs that can no longer reach that count.
        """
        misses = np.zeros(len(pairs), np.int64)
        limit = self.n_coordinates - self.min_collisions
        for start in range(0, self.n_coordinates, _MERGE_STRIDE):
            block = coordinates[:, start : start + _MERGE_STRIDE]
            misses += np.count_nonzero(block[pairs[:, 0]] != block[pairs[:, 1]], axis=1)
            pairs = pairs[misses <= limit]
            misses = misses[misses <= limit]
        return pairs

    def propose(
        self, batches: Iterator[pa.RecordBatch], quota: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the nearest candidates for each probe row. Input must be sorted by `TILE_KEY`.

        Within a tile, a probe gets at most `quota` candidates from each other component and
        `quota**2` in total.
        """
        for table, tile_starts in align_batches_to_keys(batches, TILE_KEY):
            [members] = table.combine_chunks().to_batches()
            row_ids, sizes, components = (
                members[name].to_numpy() for name in ("row", "n_shingles", "component")
            )
            coordinates = _to_matrix(members["coordinates"], "<u2")
            parities = np.hsplit(_to_matrix(members["parity"], "<u8"), N_PARITIES)
            for pairs in _iter_unconnected_pairs(
                members, np.diff(tile_starts, append=len(members))
            ):
                left, right = self.colliding(coordinates, pairs).T
                selected = np.arange(len(left))
                distances = np.zeros_like(left)
                for parity in parities:
                    # Each bucket whose parity differs holds a shingle found in only one set, so
                    # the Hamming distance is a lower bound on the symmetric difference size.
                    a, b = left[selected], right[selected]
                    hamming = np.bitwise_count(parity[a] ^ parity[b]).sum(
                        1, dtype=np.int64
                    )
                    distances[selected] = np.maximum(distances[selected], hamming)
                    selected = selected[self.may_link(sizes[a] + sizes[b], hamming)]
                for groups, n in (
                    (hash_columns([left, components[right]]), quota),
                    (left, quota**2),
                ):
                    sort_keys = [distances[selected], row_ids[right[selected]]]
                    selected = selected[top_n_per_group(groups[selected], sort_keys, n)]
                left, right = left[selected], right[selected]
                candidates = [
                    row_ids[left],
                    row_ids[right],
                    components[right],
                    distances[selected],
                ]
                yield pa.record_batch(
                    candidates, ["row", "partner", "component", "distance"]
                )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an edge for each `one`/`other` pair passing the MinHash and exact Jaccard tests."""
        for batch in batches:
            left, right = batch["one"], batch["other"]
            signatures = [
                _to_matrix(side.field("coordinates"), "<u2") for side in (left, right)
            ]
            pairs = np.arange(2 * len(batch)).reshape(2, -1).T
            is_match = np.zeros(len(batch), bool)
            for i in self.colliding(np.vstack(signatures), pairs)[:, 0]:
                combined = left[i]["shingles"].as_py() + right[i]["shingles"].as_py()
                shingles = np.sort(np.frombuffer(combined, np.uint64))
                n_differing = 2 * np.count_nonzero(changes(shingles)) - len(shingles)
                is_match[i] = self.may_link(len(shingles), n_differing)
            edges = {"source": left.field("node"), "target": right.field("node")}
            yield pa.record_batch(edges).filter(is_match)


def _iter_unconnected_pairs(
    members: pa.RecordBatch, tile_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tile's cross-component (probe, partner) pairs, in chunks of complete probes."""
    is_probe, is_partner, components = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("is_probe", "is_partner", "component")
    )
    probes = np.flatnonzero(is_probe)
    tiles = expand_lengths(tile_sizes)[0][probes]
    tile_starts = lengths_to_offsets(tile_sizes)
    for chunk in bounded_slices(tile_sizes[tiles], _PAIRS_PER_BATCH):
        probe_idx, positions = expand_lengths(tile_sizes[tiles[chunk]])
        left = probes[chunk][probe_idx]
        right = tile_starts[tiles[chunk]][probe_idx] + positions
        is_candidate = is_partner[right] & (components[left] != components[right])
        yield np.column_stack([left[is_candidate], right[is_candidate]])


def _parity_sketch(shingles: np.ndarray) -> bytes:
    buckets = shingles.view(np.uint16).reshape(-1, 4)[:, :N_PARITIES] % PARITY_BITS
    bit_positions = buckets + PARITY_BITS * np.arange(N_PARITIES)
    counts = np.bincount(bit_positions.ravel(), minlength=N_PARITIES * PARITY_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _to_matrix(column: pa.Array, dtype: str) -> np.ndarray:
    return from_binary_column(column, dtype)[0].reshape(len(column), -1)


def _replace_text_column(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    passthrough = {name: batch[name] for name in batch.column_names if name != "text"}
    return pa.record_batch(passthrough | columns)
