"""Token counting with a cache keyed by content digest, to avoid tokenizing a text twice."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex, xxhash64

from wheeltrack import storage
from wheeltrack.llm.tables import skew_aware_join, store
from wheeltrack.llm.texts import split_batches_by_bytes, sanitize_text
from wheeltrack.llm.tokenization import TokenizerFile

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Parquet cache of token counts in `cache_dir`, keyed by tokenizer version and content digest.

    The cache is partitioned by tokenizer version, so a run reads only its own version's counts.
    Writes are append-only. At worst, failed or concurrent runs leave duplicate entries.
    """

    def __init__(
        self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile
    ) -> None:
        self._spark = spark
        self._tokenizer = tokenizer
        self._partition = f"{cache_dir}/tokenizer={tokenizer.version_digest()}"

    def entries(self) -> DataFrame:
        """Return the cached `digest` and `n_tokens` rows for this tokenizer version."""
        paths = (
            [self._partition] if storage.exists(self._spark, self._partition) else []
        )
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(*paths)

    def count(
        self, docs: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return `doc_id`, `n_bytes` and `n_tokens` for every row, caching any new counts.

        The digest, byte length and token count are computed on the full text after applying
        `normalise`, if given. Null text is treated as empty. Null ids and duplicate rows are
        preserved, extra columns are ignored, and empty input produces empty output.
        """
        clean_text = sanitize_text(normalise(col("text")) if normalise else "text")
        digest = unhex(sha2("text", 256)).alias("digest")
        texts = docs.select("doc_id", clean_text).select("doc_id", digest, "text")
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        doc_digests = store(texts.select("doc_id", "digest", n_bytes))
        # Deduplicate by digest so that only one representative document per text is tokenized.
        id_hash = xxhash64("doc_id")
        unique_digests = store(
            doc_digests.groupBy("digest").agg(
                F.min(id_hash).alias("holder"), F.count("*").alias("n_rows")
            )
        )
        misses = store(
            unique_digests.join(self.entries(), "digest", "left_anti").drop("n_rows")
        )
        if not misses.isEmpty():
            self._append(
                texts.withColumn("holder", id_hash).join(misses, misses.columns, "semi")
            )
        token_counts = store(
            unique_digests.join(self.entries(), "digest")
            .groupBy("digest")
            .agg(F.min("n_rows").alias("n_rows"), F.min("n_tokens").alias("n_tokens"))
        )
        storage.release_materialized(unique_digests, misses)
        joined = skew_aware_join(doc_digests, token_counts, "digest", "n_rows")
        return joined.select("doc_id", "n_bytes", "n_tokens")

    def _append(self, texts: DataFrame) -> None:
        tokenizer = self._tokenizer

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = None
            for batch in split_batches_by_bytes(batches):
                encode = encode or tokenizer.load()
                text_by_digest = dict(
                    zip(batch["digest"].to_pylist(), batch["text"].to_pylist())
                )
                counts = [len(ids) for ids in encode(list(text_by_digest.values()))]
                yield pa.record_batch(
                    {"digest": list(text_by_digest), "n_tokens": counts}
                )

        new_entries = texts.select("digest", "text").mapInArrow(
            count_tokens, _CACHE_SCHEMA
        )
        new_entries.distinct().write.mode("append").parquet(self._partition)
