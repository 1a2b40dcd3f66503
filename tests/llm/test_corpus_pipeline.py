import random

import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
)
from wheeltrack.llm.inputs import read_benchmark, read_documents, read_labels
from wheeltrack.storage import materialize

OTHER_COLUMNS = "lang string, source string, n_chars bigint"


def test_each_stage_drops_expected_documents(spark, tiny_dir):
    rng = random.Random(5)
    # Synthetic pages sharing a menu: spam, near-duplicate, contaminated, menu-only and two clean.
    articles = [
        ". ".join(random_text(rng, 12).capitalize() for _ in range(20)) + "."
        for _ in range(3)
    ]
    injected_texts = {
        1001: "BUY!! NOW!! " * 50,
        1002: f"{articles[0]} More.",
        1003: f"{articles[1]} {read_benchmark(spark, tiny_dir).first().text}",
        1004: "",
        1000: articles[0],
        1005: articles[2],
    }
    menu = "Home of the daily news, and all that is in it."
    rows = [
        (doc_id, f"{menu}\n{text}", "en", "planted", 0)
        for doc_id, text in injected_texts.items()
    ]
    rows += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs = documents(
        spark, rows + collect_rows(read_documents(spark, tiny_dir)), OTHER_COLUMNS
    )

    dropped_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, tiny_dir))
        assert_columns_preserved(output_df, docs)
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_per_stage.append(
            {doc_id for (doc_id,) in collect_rows(dropped_df)}
            & {*injected_texts, 901, 902, 903, 905}
        )
        docs = output_df
    assert dropped_per_stage == [{1001, 901, 902, 903}, {1004}, {1002, 905}, {1003}]
    retained_row = docs.filter("doc_id = 1000").first()
    assert (retained_row.text, retained_row.n_chars) == (articles[0], len(articles[0]))

    pieces = corpus_pipeline.pack_sequences(spark, docs, tiny_dir)
    assert pieces.filter("start = 0").count() == docs.count()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tiny_dir, name, stage):
    assert stage(spark, documents(spark, [], OTHER_COLUMNS), tiny_dir).count() == 0


def test_end_to_end_keeps_most_good_documents_and_few_bad_ones(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, str(tmp_path / "out")])
    sequences = spark.read.parquet(str(tmp_path / "out/sequences"))
    assert collect_rows(sequences.selectExpr("length(ids)").distinct()) == [(4 * 4096,)]
    packed_ids = {
        row.doc_id for row in spark.read.parquet(str(tmp_path / "out/pieces")).collect()
    }
    label_rows = collect_rows(read_labels(spark, small_dir, "quality"))
    good_packed, bad_packed = (
        [doc_id in packed_ids for doc_id, label in label_rows if label == target]
        for target in (1, 0)
    )
    assert sum(good_packed) > 0.8 * len(good_packed) and sum(bad_packed) < 0.05 * len(
        bad_packed
    )
