import random

import duckdb
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.execution import shuffles, spy_on_dataframes
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
)
from wheeltrack.llm import boilerplate
from wheeltrack.llm.boilerplate import drop_boilerplate, extract_host, strip_boilerplate
from wheeltrack.llm.near_duplicates import drop_near_duplicates
from wheeltrack.llm.queries import TEXTS_WITHOUT_BOILERPLATE_SQL
from wheeltrack.storage import materialize


def run_strip_boilerplate(docs, **options):
    return strip_boilerplate(docs, output="result", **options).select(
        "doc_id", "result.*"
    )


@pytest.mark.usefixtures("as_if_huge")
def test_strips_line_only_from_sources_where_it_exceeds_max_ratio(spark):
    rows = [
        (1, "menu\nhalf\n\none", "a"),
        (2, " menu\r\nhalf\n\ntwo\nmenu", "a"),
        (3, "menu", "a"),
        (4, "echo\necho\n\necho", "a"),
        (5, "menu\nfive", "b"),
        (6, "six", "b"),
        (7, "alone", "c"),
    ]
    actual = run_strip_boilerplate(
        documents(spark, rows, "source string"), max_ratio=0.5, min_pages=2
    )
    expected = [
        (1, "half\n\none", 4, 1),
        (2, "half\n\ntwo", 5, 2),
        (3, "", 1, 1),
        (4, "echo\necho\n\necho", 4, 0),
        (5, "menu\nfive", 2, 0),
        (6, "six", 1, 0),
        (7, "alone", 1, 0),
    ]
    assert_same_rows(actual, expected)


def test_edge_case_rows_are_unchanged(spark):
    docs = documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], "source string")
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(run_strip_boilerplate(docs), expected)


def test_drop_boilerplate_groups_null_hosts_and_drops_boilerplate_only_pages(spark):
    rows = [
        (None, "menu\nbody"),
        (None, "menu\nbody"),
        (2, f"{LONG_TEXT}\nmenu"),
        (3, "menu\n"),
    ]
    docs = documents(
        spark, [(*row, None) for row in [*rows, (4, None), (5, "")]], "source string"
    )
    cleaned_df = drop_boilerplate(docs)
    assert_columns_preserved(cleaned_df, docs)
    expected = [(None, "body"), (None, "body"), (2, LONG_TEXT), (4, None), (5, "")]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_duplicates_on_a_third_of_a_site_deduplicate_to_one_intact_document(spark):
    rng = random.Random(3)

    def make_article(*line_lengths):
        return "\n".join(random_text(rng, n_words) for n_words in line_lengths)

    def edit_part(text, separator, n):
        parts = text.split(separator)
        parts[n % len(parts)] += f"x{n}"
        return separator.join(parts)

    # Synthetic articles. Each site has one group of duplicates and a menu on every page.
    groups = {
        "exact": (make_article(30, 30), lambda text, n: text),
        "short lines": (
            make_article(*[12] * 20),
            lambda text, n: edit_part(text, "\n", n),
        ),
        "long lines": (
            make_article(90, 60),
            lambda text, n: edit_part(text, " ", 7 * n),
        ),
        "title and body": (
            make_article(4, 150),
            lambda text, n: edit_part(text, " ", 9 + n),
        ),
        "added line": (
            make_article(50, 50),
            lambda text, n: f"{text}\nviewed {n} times",
        ),
    }
    pages, expected_deduplicated = [], []
    for site, (original, edit) in groups.items():
        distinct = [*(make_article(20, 20) for _ in range(40)), original]
        expected_deduplicated += enumerate(distinct, len(pages))
        pages += [
            (text, site)
            for text in distinct + [edit(original, n) for n in range(1, 20)]
        ]
    rows = [(n, f"menu\n{text}", site) for n, (text, site) in enumerate(pages)]
    docs = documents(spark, rows, "source string").select("doc_id", "text", "source")

    expected_cleaned = [(n, text) for n, (text, _) in enumerate(pages)]
    cleaned_df = materialize(drop_boilerplate(docs).select("doc_id", "text"))
    assert_same_rows(cleaned_df, expected_cleaned)
    assert_same_rows(drop_near_duplicates(cleaned_df), expected_deduplicated)
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        sql_rows = connection.sql(TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert sorted(row[:2] for row in sql_rows) == expected_cleaned


def test_shuffles_text_only_for_duplicate_candidates(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic pages: five near-duplicates among many unrelated pages.
    shared_line, edited_line = (
        " ".join(f"{prefix}{n}" for n in range(40)) for prefix in "ab"
    )
    texts = [
        f"{shared_line}\n{edited_line} {n}" if n < 5 else f"page {n}"
        for n in range(200)
    ]
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(texts)], "source string"
    )

    def get_bigram_shuffles(df):
        return shuffles(df) if "own" in df.columns else []

    shuffle_metrics = spy_on_dataframes(
        monkeypatch, boilerplate, "store", get_bigram_shuffles
    )
    assert_same_rows(
        run_strip_boilerplate(docs).select("doc_id", "text"), list(enumerate(texts))
    )
    assert [n_rows for columns, n_rows in shuffle_metrics if columns > {"page"}] == [5]


def test_groups_by_host_extracted_from_url(spark):
    urls = ["https://WWW.Example.org/a", "http://example.org:80/b?c", "not a url"]
    docs = documents(
        spark, [(n, f"menu\n{n}", url) for n, url in enumerate(urls)], "url string"
    )
    actual = run_strip_boilerplate(docs, host=extract_host("url"), min_pages=2).select(
        "text"
    )
    assert_same_rows(actual, [("0",), ("1",), ("menu\n2",)])


def test_handles_empty_input(spark):
    assert (
        collect_rows(run_strip_boilerplate(documents(spark, [], "source string"))) == []
    )
