"""Pack documents into training sequences, placing similar documents next to each other.

Each document's bag of tokens is reduced to a few dimensions with a hash-based random projection.
Documents are sorted along a Hilbert curve in that space, concatenated, and split into
fixed-length sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    substring,
    when,
)

from wheeltrack.llm.arrays import to_binary_column, bounded_slices, mix64
from wheeltrack.llm.hilbert import hilbert_keys
from wheeltrack.llm.tables import store, with_running_total
from wheeltrack.llm.texts import split_batches_by_bytes, sanitize_text
from wheeltrack.llm.tokenization import TOKEN_ID_BYTES, Encoder, TokenizerFile

SEQUENCE_LENGTH = 4096
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

# Larger slices contain a higher proportion of repeated words.
_SLICE_BYTES = 2**22
_IDS_PER_BATCH = 2**19


def curve_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the Hilbert key of each document's vector. Each document needs at least one token."""
    doc_prefixes = np.arange(len(offsets) - 1) << 32
    doc_token_keys, counts = np.unique(
        np.repeat(doc_prefixes, np.diff(offsets)) | token_ids, return_counts=True
    )
    starts = np.searchsorted(doc_token_keys, doc_prefixes)
    # Weight each token by sqrt(count), so a vector's norm is sqrt(document length).
    weights = np.sqrt(counts)
    signs = mix64(doc_token_keys & 0xFFFFFFFF).astype(np.uint8)
    projections = [
        np.add.reduceat(np.where(signs >> axis & 1, weights, -weights), starts)
        for axis in range(CURVE_DIMENSIONS)
    ]
    points = np.column_stack(projections) / np.sqrt(np.diff(offsets))[:, None]
    # The coordinates are roughly standard normal; this spreads them uniformly over the grid.
    uniform = 0.5 + 0.5 * np.tanh(0.85 * points)
    return hilbert_keys(
        np.minimum(uniform * 2**CURVE_BITS, 2**CURVE_BITS - 1), CURVE_BITS
    )


def _build_document_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "curve_key": curve_keys(token_ids, offsets),
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_column(token_ids, offsets),
        }
    )


def _encode(docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    # Workers reuse their copy of a broadcast across tasks, which preserves the encoder's word cache.
    encoder_cache = docs.sparkSession.sparkContext.broadcast([])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            if not encoder_cache.value:
                encoder_cache.value.append(Encoder(tokenizer))
            token_ids, offsets = encoder_cache.value[0](batch["text"])
            for rows in bounded_slices(np.diff(offsets) + 1, _IDS_PER_BATCH):
                bounds = offsets[rows.start : rows.stop + 1]
                yield _build_document_batch(
                    batch["doc_id"][rows],
                    token_ids[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                    end_id,
                )

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())
    return texts.mapInArrow(
        encode_batches, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is encoded as its token ids followed by `end_id`, `doc_tokens` tokens in total.
    A piece contains `length` of those tokens beginning at `start`, and is placed at `offset` in
    sequence `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers. Documents are
    sorted by `curve_key`, then `doc_id` (nulls first), then content. Only the last sequence can
    be partially filled.

    Null or empty text is encoded as just `end_id`, and long documents span multiple sequences.
    Duplicate rows are packed separately, other columns are ignored, and empty input produces an
    empty result.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tiebreakers = {"checksum": crc32("ids"), "row": monotonically_increasing_id()}
    encoded = store(_encode(docs, tokenizer, end_id).withColumns(tiebreakers))
    sort_keys = ["curve_key", "doc_id", "checksum", "row"]
    doc_positions = with_running_total(
        encoded.drop("ids"), sort_keys, col("doc_tokens"), "position"
    )

    position = col("position")
    sequence_start = col("sequence_id") * sequence_length
    first_sequence_id = expr(f"position div {sequence_length}")
    last_sequence_id = expr(f"(position + doc_tokens - 1) div {sequence_length}")
    start = greatest(sequence_start - position, lit(0))
    length = least(sequence_start + sequence_length - position, "doc_tokens") - start
    token_ids = substring(
        "ids",
        (start * TOKEN_ID_BYTES + 1).cast("int"),
        (length * TOKEN_ID_BYTES).cast("int"),
    )
    return (
        encoded.join(doc_positions.select("row", "position"), "row")
        .withColumn(
            "sequence_id", explode(sequence(first_sequence_id, last_sequence_id))
        )
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            token_ids.alias("ids"),
            "doc_tokens",
            "sequence_id",
            (position + start - sequence_start).alias("offset"),
            "curve_key",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `ids`, `n_tokens` and `piece_offsets`.

    `ids` is padded to `sequence_length`, unless `n_tokens` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("piece_offsets"),
    )
    padded = rpad(
        "ids",
        sequence_length * TOKEN_ID_BYTES,
        lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
    )
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )
