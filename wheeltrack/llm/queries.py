"""Queries that run each corpus operator on its full table. Each takes `(spark, data_dir)`.

Queries that train a model hold out one fold of the documents and flag it for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, transform

from wheeltrack.llm.boilerplate import (
    COPY_PERCENT,
    MAX_RATIO,
    MIN_PAGES,
    WORD,
    strip_boilerplate,
)
from wheeltrack.llm.decontamination import flag_contamination
from wheeltrack.llm.inputs import (
    in_fold,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from wheeltrack.llm.katz import score_documents
from wheeltrack.llm.language import identify_languages, train_language_profiles
from wheeltrack.llm.minhash import MinHashSimilarity
from wheeltrack.llm.near_duplicates import group_near_duplicates
from wheeltrack.llm.packing import SEQUENCE_LENGTH, pack_documents
from wheeltrack.llm.quality import train_quality_model, score_quality
from wheeltrack.llm.search import filter_finite_vectors, top_k
from wheeltrack.llm.token_counts import TokenCountCache
from wheeltrack.llm.tokenization import TokenizerFile
from wheeltrack.llm.toxicity import learn_lexicon, score_toxicity
from wheeltrack.storage import create_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
QUALITY_TEST_FOLD = (1, 3)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    return flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and token id checksum."""
    tokenizer = TokenizerFile.read(PACKING_TOKENIZER)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of them."""
    return score_documents(read_documents(spark, data_dir), ~in_fold(1, 5))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents that share at least 85% of three-word shingles."""
    similarity = MinHashSimilarity(shingle_words=3, min_percent=85)
    return group_near_duplicates(read_documents(spark, data_dir), similarity)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from 80% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    lexicon = learn_lexicon(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, lexicon), held_out, "n_matches")


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 5"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product of every 50th vector, quantized to 1/256 steps."""
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = filter_finite_vectors(read_embeddings(spark, data_dir)).withColumn(
        "embedding", quantized
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_TEST_FOLD)
    model = train_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with profiles trained on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
    WITH texts AS (
        SELECT *, dense_rank() OVER (ORDER BY source) AS site,
            dense_rank() OVER (ORDER BY source, md5(text)) AS page
        FROM documents
    ), pages AS (
        SELECT page, len(words) AS n_words, count(*) OVER (PARTITION BY site) AS site_pages,
            list_distinct(list_zip(words, words[2:])) AS pairs
        FROM (
            SELECT DISTINCT site, page, regexp_extract_all(lower(text), '{WORD}') AS words
            FROM texts
        )
    ), lines AS (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
        FROM (
            SELECT doc_id, site, page,
                unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT *, string_split(text, chr(10)) AS lines FROM texts)
        )
    ), held AS (
        SELECT *, sum(size) OVER (PARTITION BY page) AS n_chars,
            count(*) OVER (PARTITION BY site, trimmed) AS n_pages
        FROM (
            SELECT site, page, trimmed, length(trimmed) * count(DISTINCT line_no) AS size
            FROM lines WHERE trimmed != '' GROUP BY site, page, trimmed
        ) JOIN (SELECT page, n_words, site_pages FROM pages) USING (page)
        QUALIFY n_pages >= {MIN_PAGES} AND n_pages / site_pages > {MAX_RATIO}
    ), typical AS (
        SELECT site, trimmed, first(page ORDER BY n DESC, page) AS partner
        FROM (SELECT *, count(*) OVER (PARTITION BY site, trimmed, n_words) AS n FROM held)
        GROUP BY site, trimmed
    ), copies AS (
        SELECT page FROM held GROUP BY page HAVING 100 * sum(size) > {COPY_PERCENT} * max(n_chars)
        UNION
        SELECT unnest([a.page, b.page])
        FROM (SELECT DISTINCT page, partner FROM held JOIN typical USING (site, trimmed)) tried
        JOIN pages a ON a.page = tried.page JOIN pages b ON b.page = tried.partner
        WHERE tried.page != tried.partner
            AND 100 * least(a.n_words, b.n_words) > {COPY_PERCENT} * greatest(a.n_words, b.n_words)
            AND 100 * len(list_intersect(a.pairs, b.pairs))
                > {COPY_PERCENT} * greatest(len(a.pairs), len(b.pairs))
    ), boilerplate AS (
        SELECT site, trimmed,
            count(DISTINCT CASE WHEN page IN (FROM copies) THEN 0 ELSE page END) AS votes
        FROM held GROUP BY site, trimmed, site_pages
        HAVING votes >= {MIN_PAGES} AND votes / site_pages > {MAX_RATIO}
    ), judged AS (
        SELECT *, votes IS NOT NULL AS dropped
        FROM lines LEFT JOIN boilerplate USING (site, trimmed)
    )
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') AS text,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY doc_id
    UNION ALL SELECT doc_id, NULL, 0, 0 FROM documents WHERE text IS NULL"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    return strip_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "stripped.*"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty cache."""
    cache = TokenCountCache(
        spark, create_scratch_folder(spark), TokenizerFile.read(COUNTING_TOKENIZER)
    )
    counts = cache.count(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)
