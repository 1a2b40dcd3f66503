"""Encodes a corpus as word ids assigned in descending order of frequency.

These ids compress well, and a word's count can be derived from its id, so no task needs to load
the full vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from wheeltrack.llm.arrays import HashIndex, mix64, lengths_to_offsets
from wheeltrack.llm.packets import (
    PACKET_COLUMNS,
    ShardPartitioner,
    sum_packets_by_key,
    iter_packet_chunks,
    unpack_all_packets,
    pack_columns,
    unpack_columns,
)
from wheeltrack.llm.tables import store, store_uncompressed, with_running_total
from wheeltrack.llm.texts import split_batches_by_bytes, sanitize_text, hash_words
from wheeltrack.storage import release_materialized

UNKNOWN, START, FIRST_WORD = range(3)
BLOCK_BYTES = 2**23

# Sentinel hash for the end-of-text token, which is counted as a word.
_END_TOKEN_ID = 0
# Counts for ids below this limit come from a lookup table instead of a binary search.
_NUM_COMMON_IDS = 2**17
_BLOCK_SCHEMA = "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, tokens binary"


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts by word id. The run starting at `firsts[i]` has `counts[i]`.

    N tokens produce fewer than sqrt(2 N) distinct counts, which bounds the number of runs.
    """

    firsts: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.n_words)

    @cached_property
    def _common(self) -> np.ndarray:
        return self.counts.repeat(
            np.diff(np.minimum(self.firsts, _NUM_COMMON_IDS), append=_NUM_COMMON_IDS)
        )

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._common.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _NUM_COMMON_IDS)
        counts[rare_indices] = self.counts[
            np.searchsorted(self.firsts, ids[rare_indices], "right") - 1
        ]
        return counts


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary. `ids` is a materialized table mapping each `word` hash to its `id`."""

    ids: DataFrame
    counts: WordCounts


class TokenBlock(NamedTuple):
    """A batch of documents with concatenated tokens. `rows` holds corpus-wide unique row ids."""

    rows: np.ndarray
    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBlock]:
    """Deserialize each row of an encoded corpus into a `TokenBlock`."""
    for batch in batches:
        for first_row_id, doc_ids, training, lengths, tokens in zip(*batch.columns):
            yield TokenBlock(
                first_row_id.as_py() + np.arange(len(lengths)),
                doc_ids.values,
                training.values.to_numpy(zero_copy_only=False),
                lengths.values.to_numpy(),
                unpack_columns(tokens.as_py())[0],
            )


def encode_corpus(
    docs: DataFrame, is_training: Column, vocabulary: Vocabulary | None = None
) -> tuple[DataFrame, Vocabulary]:
    """Encode documents as a materialized table of token blocks and return it with its vocabulary.

    If no `vocabulary` is given, one is built from the training texts.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        is_training.eqNullSafe(True).alias("training"),
        monotonically_increasing_id().alias("row"),
        sanitize_text(),
    )
    local_blocks = store_uncompressed(
        texts.mapInArrow(
            _build_blocks, f"{_BLOCK_SCHEMA}, words binary, block_hash long"
        )
    )
    partitioner = ShardPartitioner(max(local_blocks.count(), 1))

    def emit_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, counts in _unpack_word_lists(batches):
            yield partitioner.address(
                [(words[counts > 0], counts[counts > 0])], _word_partition_key
            )

    def emit_id_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, words, _ in _unpack_word_lists(batches):
            records = words, np.full_like(words, block_id), np.arange(len(words))
            yield partitioner.address([records], _word_partition_key)

    def look_up_ids(packets: pa.Table, vocab_shard: pa.Table) -> pa.Table:
        index = HashIndex(mix64(vocab_shard["word"].to_numpy()))
        ids = np.append(vocab_shard["id"].to_numpy(), UNKNOWN)
        replies = (
            (*request_keys, ids[index.find(mix64(words))])
            for words, *request_keys in iter_packet_chunks(packets)
        )
        return pa.Table.from_batches(
            [partitioner.address(replies, lambda blocks, *_: mix64(blocks))]
        )

    # Words are deduplicated within each block, so even the most frequent has one record per block.
    word_lists = local_blocks.select("block", "words")
    if vocabulary is None:
        vocabulary = _assign_word_ids(
            partitioner.deliver(word_lists.mapInArrow(emit_word_counts, PACKET_COLUMNS))
        )
    ids = vocabulary.ids.withColumn("home", partitioner.of_column("word"))
    replies = partitioner.visit(
        word_lists.mapInArrow(emit_id_requests, PACKET_COLUMNS),
        ids,
        look_up_ids,
        PACKET_COLUMNS,
    )
    blocks = local_blocks.withColumn("home", partitioner.of_column("block_hash")).drop(
        "words", "block_hash"
    )
    encoded = store_uncompressed(
        partitioner.visit(replies, blocks, _remap_token_ids, _BLOCK_SCHEMA)
    )
    release_materialized(local_blocks)
    return encoded, vocabulary


def _word_partition_key(words: np.ndarray, *_: np.ndarray) -> np.ndarray:
    return words


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block's tokens against its own `words` (hashes and training counts)."""
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        hashed_chunks = [
            hash_words(chunk["text"]) for chunk in split_batches_by_bytes([batch])
        ]
        hashes = np.concatenate(
            [
                np.insert(words, offsets[1:], _END_TOKEN_ID)
                for words, offsets in hashed_chunks
            ]
        )
        lengths = np.concatenate([np.diff(offsets) + 1 for _, offsets in hashed_chunks])
        words = pa.array((hashes >> 1).view(np.int64)).dictionary_encode()
        local_ids = words.indices.to_numpy()
        is_training = batch["training"].to_numpy(zero_copy_only=False).repeat(lengths)
        counts = np.bincount(local_ids[is_training], minlength=len(words.dictionary))
        yield pa.record_batch(
            {
                "block": batch["row"][:1],
                "doc_ids": _to_single_list_array(batch["doc_id"]),
                "training": _to_single_list_array(batch["training"]),
                "lengths": _to_single_list_array(lengths),
                "tokens": [pack_columns([local_ids])],
                "words": [pack_columns([words.dictionary.to_numpy(), counts])],
                "block_hash": mix64(batch["row"][:1].to_numpy()).view(np.int64),
            }
        )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _unpack_word_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block_id, packed in zip(batch["block"], batch["words"]):
            yield block_id.as_py(), *unpack_columns(packed.as_py())


def _sum_word_counts(packets: pa.Table) -> pa.Table:
    return pa.table(list(sum_packets_by_key(packets)), ["word", "n"])


def _assign_word_ids(partial_counts: DataFrame) -> Vocabulary:
    word_counts = store(
        partial_counts.groupBy("shard").applyInArrow(
            _sum_word_counts, "word long, n long"
        )
    )
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    counts, n_words = (np.append(0, column.to_numpy()) for column in histogram.columns)
    first_ids = np.append(UNKNOWN, FIRST_WORD + lengths_to_offsets(n_words[1:])[:-1])
    ranked = with_running_total(word_counts, [desc("n"), "word"], lit(1), "rank")
    ids = store(ranked.select("word", (col("rank") + FIRST_WORD).alias("id")))
    release_materialized(word_counts)
    return Vocabulary(ids, WordCounts(first_ids, counts, n_words))


def _remap_token_ids(replies: pa.Table, blocks: pa.Table) -> pa.Table:
    block_ids, local_ids, global_ids = unpack_all_packets(replies)
    tokens = []
    for block_id, packed in zip(blocks["block"], blocks["tokens"]):
        reply_indices = np.flatnonzero(block_ids == block_id.as_py())
        local_to_global = np.empty_like(reply_indices)
        local_to_global[local_ids[reply_indices]] = global_ids[reply_indices]
        tokens.append(
            pack_columns(local_to_global.take(unpack_columns(packed.as_py())))
        )
    return blocks.drop_columns(["tokens", "home"]).append_column("tokens", [tokens])
