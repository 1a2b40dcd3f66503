"""Detects benchmark items in documents, even when their numbers, names or units were changed.

Documents and items are converted to templates, and their token windows are joined on hash. Windows
that place an item at the same offset in a document form an alignment. An alignment counts only if
its slots are consistent, meaning that the item's values map one-to-one to the document's. Both
sides are also compared without slots, so verbatim passages match regardless of content or context.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wheeltrack.llm.arrays import hash_windows, lengths_to_offsets
from wheeltrack.llm.tables import document_key, filter_by_key, store
from wheeltrack.llm.templates import LITERAL, Tokens, tokenize
from wheeltrack.llm.texts import split_batches_by_bytes, sanitize_text
from wheeltrack.storage import release_materialized

# The Bloom filter is fixed at 8 MiB regardless of benchmark size. Beyond five million windows its
# false positive rate exceeds 1%, which increases shuffle volume but does not affect results.
BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_SHIFTS = (40, 46, 52)

_TEMPLATE, _LITERAL_NAMES, _VERBATIM = range(3)

_WINDOW_COLUMNS = "window long, reading long, position long, width long, n_tokens long, slots array<long>"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent windows of `window` tokens must cover a `min_coverage` fraction of the item's tokens,
    or at least `enough_tokens` of them. An item shorter than `window` is a single window. Items
    with fewer than `min_item_tokens` tokens could match by chance, so they never match. A window
    that is more than half placeholders only matches verbatim. `min_consistency` is the minimum
    fraction of slot values that map one-to-one.
    """

    window: int = 8
    min_coverage: float = 0.5
    enough_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.9


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    The columns are the document's `key`, the `item_id`, the `coverage` of the item's tokens, and
    `reparameterised`, which is true if the templates align but no alignment has all of the item's
    original slot values. Null and empty texts on either side never match. Duplicate rows count
    once.
    """
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = benchmark.select(item_key.alias("key"), sanitize_text()).distinct()
    all_widths = range(min(rule.min_item_tokens, rule.window), rule.window + 1)
    is_widest = col("width") == least("n_tokens", lit(rule.window))
    item_windows = store(
        _extract_windows(items, all_widths, np.ones_like).filter(is_widest)
    )

    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    bloom = _build_bloom_filter(item_windows)
    texts = docs.select(document_key(), sanitize_text())
    doc_windows = _extract_windows(
        texts, widths, lambda hashes: _may_contain(bloom.value, hashes)
    )

    n_covered = size("covered")
    coverage = size("covered") / col("n_tokens")
    # A reparameterised copy still matches verbatim between its slots, so only check the templates.
    has_changed_slots = when(
        col("reading") != _VERBATIM,
        exists("slots", lambda slot: slot["was"] != slot["now"]),
    )
    matches = store(
        _align_windows(doc_windows, item_windows)
        .filter(_slot_consistency() >= rule.min_consistency)
        .groupBy("key", "item", "n_tokens")
        .agg(
            _collect_array_union("covered").alias("covered"),
            coalesce(bool_and(has_changed_slots), lit(False)).alias("changed"),
        )
        .filter((coverage >= rule.min_coverage) | (n_covered >= rule.enough_tokens))
        .select("key", "item.item_id", coverage.alias("coverage"), "changed")
        .withColumnRenamed("changed", "reparameterised")
    )
    release_materialized(item_windows)
    bloom.unpersist()
    return matches


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the windows passing `hash_filter` per `key` and `text`, in all three variants."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            tokens = tokenize(batch["text"].to_pylist())
            variants = {
                _TEMPLATE: tokens,
                _LITERAL_NAMES: tokens.with_literal_names(),
                _VERBATIM: tokens.verbatim(),
            }
            for variant, variant_tokens in variants.items():
                for width in widths:
                    hashes = hash_windows(variant_tokens.template(), width).view(
                        np.int64
                    )
                    starts = np.flatnonzero(hash_filter(hashes))
                    if len(starts):
                        yield _window_rows(
                            batch["key"], variant_tokens, variant, width, hashes, starts
                        )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(generate_windows, f"key {key_type}, {_WINDOW_COLUMNS}")


def _window_rows(
    keys: pa.Array,
    tokens: Tokens,
    variant: int,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    token_indices = starts[:, None] + np.arange(width)
    is_slot = tokens.slots[token_indices] != LITERAL
    n_slots = is_slot.sum(axis=1)
    slot_values = tokens.values[token_indices[is_slot]].view(np.int64)
    rows = pa.record_batch(
        {
            "key": keys.take(text_indices),
            "window": hashes[starts],
            "reading": np.full(len(starts), variant),
            "position": starts - tokens.offsets[text_indices],
            "width": np.full(len(starts), width),
            "n_tokens": np.diff(tokens.offsets)[text_indices],
            "slots": pa.ListArray.from_arrays(lengths_to_offsets(n_slots), slot_values),
        }
    )
    return rows.filter(
        (starts + width <= tokens.offsets[text_indices + 1]) & (2 * n_slots <= width)
    )


def _build_bloom_filter(windows: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter (three bits in one word per window) to prune before the shuffle."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(`window` >> {shift} & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_index = col("window").bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("word")
    nonzero_words = (
        windows.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bitset = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitset)


def _may_contain(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
    )
    return bitset[hashes & BLOOM_FILTER_WORDS - 1] & masks == masks


def _align_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the `covered` tokens and `slots` value pairs of each item-to-document alignment.

    Group size is bounded by the item's window count. Both join inputs come directly from a
    shuffle, so Spark's skew join handling can split a window shared by very many documents.
    """
    pairs = doc_windows.selectExpr(
        "key", "window", "reading", "position AS place", "slots AS now"
    ).join(
        item_windows.withColumnsRenamed({"key": "item", "slots": "was"}),
        ["window", "reading"],
    )
    position = col("position")
    return pairs.groupBy(
        "key", "item", "n_tokens", "reading", col("place") - position
    ).agg(
        _collect_array_union(sequence(position, position + col("width") - 1)).alias(
            "covered"
        ),
        _collect_array_union(arrays_zip("was", "now")).alias("slots"),
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _slot_consistency() -> Column:
    """Return 1 if item and document slot values map one-to-one; each conflict lowers the score."""
    distinct_counts = [size(array_distinct(f"slots.{side}")) for side in ("was", "now")]
    return coalesce(try_divide(least(*distinct_counts), size("slots")), lit(1.0))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match, if any, for every row.

    The best match is the `item_id`, `coverage` and `reparameterised` from `find_contamination` for
    the item with the highest coverage, with ties broken by the smallest id. Null ids and duplicate
    rows are kept, and other columns are ignored. Empty input gives empty output, and an empty
    benchmark marks all documents as clean.
    """
    sort_key = struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    doc_matches = find_contamination(docs, benchmark, rule).groupBy("key")
    doc_matches = doc_matches.agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return (
        docs.select("doc_id", document_key())
        .join(doc_matches.hint("rebalance"), "key", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns; see `find_contamination`."""
    return filter_by_key(docs, find_contamination(docs, benchmark, rule), "left_anti")
