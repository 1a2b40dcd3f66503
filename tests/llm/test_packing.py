import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wheeltrack.llm.hilbert import hilbert_keys
from wheeltrack.llm.inputs import read_documents
from wheeltrack.llm.packing import assemble_sequences, pack_documents
from wheeltrack.llm.queries import PACKING_TOKENIZER, packed_pieces
from wheeltrack.llm.tokenization import TOKENIZER_DIR_ENV_VAR, Encoder, TokenizerFile

END_TOKEN_ID = 2
# Synthetic fragments that mix case, accents, punctuation and special tokens at their boundaries.
FRAGMENTS = [
    *"aBJéÉİΣßª÷.,!1中😀 \n\t\x00\x1c\x85\xa0́̌",
    *["'s", "'S", "<|endoftext|>", "<|ENDOFTEXT|>"],
]


@cache
def library(name: str = PACKING_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(TokenizerFile.read(name))


def expected_token_ids(text: str | None) -> list[int]:
    return [*library().encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID]


def pack_rows(spark, rows, sequence_length):
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER)
    return pack_documents(
        documents(spark, rows), tokenizer, END_TOKEN_ID, sequence_length
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_word_cache_does_not_change_token_ids(name, texts):
    ids, offsets = encoder(name)(pa.array(texts))
    expected = library(name).encode_batch(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


def test_ordered_sequences_reconstruct_every_document(spark):
    pieces = (
        pack_rows(spark, EDGE_CASE_ROWS, 1000)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    reconstructed, position = [], 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 1000)
        assert 0 < piece.length <= 1000 - piece.offset
        position += piece.length
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert_same_rows(
        reconstructed,
        [
            (doc_id, len(expected_token_ids(text)), expected_token_ids(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(pieces))


@pytest.mark.usefixtures("as_if_huge")
def test_duplicates_are_packed_in_doc_id_order(spark):
    rows = [(doc_id, "road") for doc_id in random.Random(0).sample(range(200), 200)]
    actual_df = pack_rows(spark, rows, 8).select("doc_id", "sequence_id", "offset")
    assert_same_rows(
        actual_df, [(doc_id, *divmod(2 * doc_id, 8)) for doc_id in range(200)]
    )


@pytest.mark.parametrize(("n_words", "padding"), [(10, [9] * 5), (11, [])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, padding):
    text = " ".join("abcdefghijk"[:n_words])
    sequences_df = assemble_sequences(
        pack_rows(spark, [(1, text)], 8), pad_id=9, sequence_length=8
    )
    token_bytes = b"".join(
        row.ids for row in sequences_df.orderBy("sequence_id").collect()
    )
    assert (
        np.frombuffer(token_bytes, "<u4").tolist() == expected_token_ids(text) + padding
    )


def test_empty_input_returns_no_sequences(spark):
    assert collect_rows(assemble_sequences(pack_rows(spark, [], 8))) == []


def test_query_has_correct_checksums_and_clusters_similar_documents(spark, small_dir):
    docs_by_id = {row.doc_id: row for row in read_documents(spark, small_dir).collect()}
    pieces = packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    for piece in pieces:
        ids = expected_token_ids(docs_by_id[piece.doc_id].text)[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    languages = [docs_by_id[piece.doc_id].lang for piece in pieces if piece.start == 0]
    random_baseline = sum(
        (n / len(docs_by_id)) ** 2 for n in Counter(languages).values()
    )
    assert (
        np.mean([prev == curr for prev, curr in pairwise(languages)])
        > random_baseline + 0.25
    )
