"""Task-local lookup tables for a Katz backoff model: one shard plus the replicated head.

N-grams are passed as one array of word ids per position. For a context h and a word w,

    P(w | h) = discounted count(h w) / total(h)    if h w was seen,
             = backoff(h) * P(w | h without its first word)    otherwise.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wheeltrack.llm.arrays import HashIndex, changes, hash_columns, stable_argsort
from wheeltrack.llm.packets import pack_columns, unpack_columns
from wheeltrack.llm.vocabulary import WordCounts

# Larger counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

NgramColumns = Sequence[np.ndarray]


def _take_or_zero(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Gather each array's values at `indices`, using 0 for lookup misses (negative indices)."""
    return [
        np.where(indices < 0, 0, array.take(indices) if len(array) else 0)
        for array in arrays
    ]


def count_of_counts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams seen r times, for r from 1 to `MAX_DISCOUNTED_COUNT` + 1."""
    n_bins = MAX_DISCOUNTED_COUNT + 3
    return np.bincount(np.minimum(counts, n_bins - 1), weights, n_bins)[1:-1].astype(
        np.int64
    )


class Discounts(NamedTuple):
    """`ratios[r]` is the retained fraction of count r. The last also applies to larger counts."""

    ratios: np.ndarray

    @classmethod
    def good_turing(cls, n_with_count: Sequence[int]) -> "Discounts":
        """Estimate Katz discount ratios from the output of `count_of_counts`.

        A small or heavily duplicated corpus can produce a ratio that is undefined or outside
        (0, 1). Such counts fall back to an absolute discount of 0.5.
        """
        n = np.array(n_with_count, float)
        r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[0]
            ratios = ((r + 1) * n[1:] / (r * n[:-1]) - correction) / (1 - correction)
        return cls(
            np.array(
                [0, *np.where((ratios > 0) & (ratios < 1), ratios, 1 - 0.5 / r), 1]
            )
        )

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.ratios.take(counts, mode="clip")


def compute_backoff_weights(
    observed: np.ndarray, reserved: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the totals and backoff weights that normalize each context's distribution.

    The arguments are sums over the words seen after a context: their counts (`observed`), the count
    mass removed by discounting (`reserved`) and their lower-order probabilities (`lower_mass`). If
    no mass was reserved, the total is incremented so that unseen words keep a nonzero probability.
    """
    totals = observed + (reserved == 0)
    return totals, np.where(reserved == 0, 1, reserved) / totals / (1 - lower_mass)


@dataclass(frozen=True)
class NgramEntries:
    """Context and n-gram hashes for part of one order, with their statistics."""

    contexts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    @cached_property
    def context_index(self) -> HashIndex:
        return HashIndex(self.contexts)

    @cached_property
    def gram_index(self) -> HashIndex:
        return HashIndex(self.grams)


@dataclass(frozen=True)
class Unigrams:
    """The unigram model. Mass reserved by discounting is the out-of-vocabulary probability."""

    words: WordCounts
    discounts: Discounts
    total: int
    unknown: float
    order: int = 1

    @classmethod
    def of(cls, words: WordCounts) -> "Unigrams":
        discounts = Discounts.good_turing(count_of_counts(words.counts, words.n_words))
        reserved = (words.counts - discounts.kept(words.counts)) @ words.n_words
        total, oov_probability = compute_backoff_weights(words.n_tokens, reserved, 0)
        return cls(words, discounts, int(total), float(oov_probability))

    def route(self, ngrams: NgramColumns, salts: np.ndarray) -> np.ndarray:
        return hash_columns([*ngrams, salts])

    def look_up(
        self, ngrams: NgramColumns, shard: NgramEntries | None = None
    ) -> list[np.ndarray]:
        return [self.words.of(ngrams[0]), np.full(len(ngrams[0]), self.total)]

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        counts = self.words.of(words)
        return np.where(counts, self.discounts.kept(counts) / self.total, self.unknown)


@dataclass(frozen=True)
class Level:
    """One model order above unigrams.

    `head` holds the most frequent contexts and n-grams and is replicated to every task.
    """

    order: int
    discounts: Discounts
    head: NgramEntries
    lower: "Level | Unigrams"

    def route(self, ngrams: NgramColumns, salts: np.ndarray) -> np.ndarray:
        """Return the shard key that routes each n-gram to a shard able to look it up.

        A context is normally co-located with its n-grams. The n-grams of a hot context (one in the
        head) are spread over all shards. N-grams in the head are available on every shard, so their
        keys are salted.
        """
        shard_keys = hash_columns(ngrams[:-1])
        hot_idx = self.head.context_index.select(shard_keys)
        ngram_hashes = hash_columns([ngrams[-1][hot_idx]], shard_keys[hot_idx])
        shard_keys[hot_idx] = ngram_hashes
        salted_idx = hot_idx[self.head.gram_index.select(ngram_hashes)]
        shard_keys[salted_idx] = hash_columns(
            [salts[salted_idx]], shard_keys[salted_idx]
        )
        return shard_keys

    def route_tokens(self, *columns: np.ndarray) -> np.ndarray:
        """Apply `route` to (n-gram, document row id) records, using the row id as the salt."""
        return self.route(columns[:-1], columns[-1])

    def build_shard(self, records: np.ndarray) -> tuple[bytes, bytes]:
        """Serialize a shard's contexts and their successor words.

        Each record holds an n-gram, its count, and its count and total at the next lower order.
        """
        *contexts, words, counts, lower_counts, lower_totals = records
        hashes = hash_columns(contexts)
        context_ids = HashIndex(hashes).owners
        order = stable_argsort(contexts[0] * len(context_ids) + context_ids)
        starts = np.flatnonzero(changes(context_ids.take(order)))
        distinct = context_ids.take(order[starts])
        reserved = counts - self.discounts.kept(counts)
        lower_probs = self.lower.discounts.kept(lower_counts) / lower_totals
        sums = (
            np.bincount(context_ids, values).take(distinct)
            for values in (counts, reserved, lower_probs)
        )
        totals, backoffs = compute_backoff_weights(*sums)
        # A shard has only partial counts for a hot context; the head holds the global values.
        hot_idx = self.head.context_index.select(hashes.take(distinct))
        totals[hot_idx], backoffs[hot_idx] = 0, 0
        values = (
            np.diff(starts, append=len(words)),
            totals.astype(int),
            backoffs.view(np.int64),
        )
        successors = pack_columns([words.take(order), counts.take(order)])
        return (
            pack_columns([*(column.take(distinct) for column in contexts), *values]),
            successors,
        )

    def open_shard(self, shard_table: pa.Table) -> NgramEntries:
        """Return the head entries followed by the entries of the stored shard, if any."""
        if not len(shard_table):
            return self.head
        *contexts, n_successors, totals, backoffs = unpack_columns(
            shard_table["contexts"][0].as_py()
        )
        words, counts = unpack_columns(shard_table["followers"][0].as_py())
        hashes = hash_columns(contexts)
        ngrams = hash_columns([words], hashes.repeat(n_successors))
        is_local = totals > 0
        entries = (
            hashes[is_local],
            totals[is_local],
            backoffs[is_local].view(float),
            ngrams,
            counts,
        )
        return NgramEntries(*map(np.concatenate, zip(astuple(self.head), entries)))

    def look_up(self, ngrams: NgramColumns, shard: NgramEntries) -> list[np.ndarray]:
        """Return each n-gram's count and its context's total and backoff weight, or 0 if unseen."""
        contexts = hash_columns(ngrams[:-1])
        counts = _take_or_zero(
            shard.gram_index.find(hash_columns(ngrams[-1:], contexts)), shard.counts
        )
        return counts + _take_or_zero(
            shard.context_index.find(contexts), shard.totals, shard.backoffs
        )

    def factors(
        self, ngrams: NgramColumns, shard: NgramEntries
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this order's factor in each n-gram's probability, and whether it backs off."""
        counts, totals, backoffs = self.look_up(ngrams, shard)
        factors = np.where(totals, backoffs, 1.0)
        np.divide(self.discounts.kept(counts), totals, out=factors, where=counts > 0)
        return factors, counts == 0
