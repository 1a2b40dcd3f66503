import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wheeltrack.llm.queries import COUNTING_TOKENIZER, token_counts
from wheeltrack.llm.token_counts import TokenCountCache
from wheeltrack.llm.tokenization import TOKENIZER_DIR_ENV_VAR, TokenizerFile


def expected_token_counts(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], tokenizer_name)
    texts = [text or "" for _, text in rows]
    if tokenizer_name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path), TokenizerFile.read(COUNTING_TOKENIZER))


def test_cache_is_isolated_per_tokenizer_in_shared_directory(spark, tmp_path):
    for name in (COUNTING_TOKENIZER, "byte_bpe_50k.json"):
        cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.read(name))
        assert_same_rows(
            cache.count(documents(spark, EDGE_CASE_ROWS)),
            expected_token_counts(name, EDGE_CASE_ROWS),
        )
        assert cache.entries().count() == len(
            {text or "" for _, text in EDGE_CASE_ROWS}
        )


@pytest.mark.usefixtures("as_if_huge")
def test_only_distinct_cache_misses_are_encoded(spark, tmp_path, cache):
    cache.count(documents(spark, [(1, "old")]))
    # Seed the cache with duplicate entries holding a count the tokenizer would never produce.
    fake_entries = {
        "digest": [hashlib.sha256(b"cached").digest()] * 2,
        "n_tokens": [777] * 2,
    }
    pq.write_table(
        pa.table(fake_entries), next(tmp_path.iterdir()) / "part-planted.parquet"
    )
    rows = [(1, "old"), *((doc_id, "new words") for doc_id in range(2, 300))]
    actual_df = cache.count(documents(spark, [(0, "cached"), *rows]))
    assert_same_rows(
        actual_df, [(0, 6, 777), *expected_token_counts(COUNTING_TOKENIZER, rows)]
    )
    assert cache.entries().count() == 4


def test_texts_equal_after_normalisation_share_cache_entry(spark, cache):
    actual_df = cache.count(
        documents(spark, [(1, " word "), (2, "word")]), normalise=trim
    )
    assert_same_rows(
        actual_df, expected_token_counts(COUNTING_TOKENIZER, [(1, "word"), (2, "word")])
    )
    assert cache.entries().count() == 1


def test_empty_input_returns_no_counts(spark, cache):
    assert collect_rows(cache.count(documents(spark, []))) == []


def test_query_flags_documents_over_token_limit(spark, tiny_dir):
    rows = collect_rows(
        spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (*row, row[2] > 4096) for row in expected_token_counts(COUNTING_TOKENIZER, rows)
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(token_counts(spark, tiny_dir), expected)
