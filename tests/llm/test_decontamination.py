"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
)
from wheeltrack.llm.decontamination import drop_contaminated, flag_contamination
from wheeltrack.llm.inputs import read_benchmark, read_documents
from wheeltrack.llm.queries import benchmark_contamination
from wheeltrack.llm.templates import tokenize

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market with {} and then {} {} back along the river. "
    "How many {} has {} walked when {} finally gets home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 4, "miles", "miles", "Tom", "Ann"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (5, ORIGINAL_QUESTION),
    (2, "what do penguins eat in winter"),
    (3, "Yes or no?"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (None, "an item without an id is still one that must be found"),
    (6, None),
    (7, ""),
]
CONTAMINATED_CASES = {
    "verbatim": (f"Homework: {ORIGINAL_QUESTION} Good luck.", 1, False),
    "upper case": (ORIGINAL_QUESTION.upper().replace(" ", "\n"), 1, False),
    "at the end of a long text": (f"{LONG_TEXT} {ORIGINAL_QUESTION}", 1, False),
    "new parameters": (
        QUESTION_TEMPLATE.format(
            "Maria", "1,200.5", "km", "Li", "twelve", "km", "km", "Maria", "Li"
        ),
        1,
        True,
    ),
    "a long passage of it": (" ".join(ORIGINAL_QUESTION.split()[:14]), 1, False),
    "a short item": ("So, what do penguins eat in winter, then?", 2, False),
    "an item without id": (
        "an item without an id is still one that must be found",
        None,
        False,
    ),
}
CLEAN_CASES = {
    "slots that split": QUESTION_TEMPLATE.format(
        "Max", 3, "km", "Eva", 4, "hours", "kg", "Bob", "Sue"
    ),
    "slots that merge": QUESTION_TEMPLATE.format(
        "Max", 3, "km", "Max", 3, "km", "km", "Max", "Max"
    ),
    "a common phrase": "She went to the market with Joe and then 2 dogs.",
    "an item too short to tell": "Yes or no?",
    "nothing but numbers": "21 22 23 24 25 26 27 28 29 30 31 32",
    "half of a short item": "what do penguins",
    "and its other half": "eat in winter",
}


@pytest.fixture
def items(spark):
    return make_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_template_replaces_slot_values_with_slot_types():
    def to_template(text):
        return tokenize([text]).template()

    assert np.array_equal(
        to_template("Tom pays $3.50 for 2kg"), to_template("Zoë pays € six for 10 l")
    )
    assert not np.array_equal(to_template("it costs 3"), to_template("it costs Tom"))
    assert not np.array_equal(to_template("plan m works"), to_template("plan km works"))


@pytest.mark.parametrize("shuffled", [False, True])
def test_flags_contaminated_documents_without_false_positives(
    spark, items, configure, shuffled
):
    if shuffled:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = {name: case[0] for name, case in CONTAMINATED_CASES.items()} | CLEAN_CASES
    docs = documents(spark, enumerate(texts.values())).coalesce(1)
    flagged = flag_contamination(docs, items).filter("contaminated").collect()
    actual = {
        list(texts)[row.doc_id]: (row.item_id, row.reparameterised) for row in flagged
    }
    assert actual == {name: case[1:] for name, case in CONTAMINATED_CASES.items()}
    assert [(row.n_items, row.coverage) for row in flagged if row.doc_id == 0] == [
        (2, 1.0)
    ]


def test_flags_verbatim_passages_regardless_of_slots(spark):
    arithmetic_question = "What is 12 + 35 * 7 - 4?"
    mean_question = (
        "Find the mean of 12, 15, 18, 22, 31, 45, 52, 60, 71, 83, 90, 104 and 117."
    )
    hens_template = "if {} hens sit on the old fence behind the barn, how many legs are there in all?"
    questions = enumerate(
        [arithmetic_question, mean_question, ORIGINAL_QUESTION, hens_template.format(5)]
    )
    texts = [
        f"Try this. {arithmetic_question} Then rest.",
        mean_question.upper(),
        QUESTION_TEMPLATE.format(
            "Tom", 3, "miles", "Ann", 4, "miles", "km", "Tom", "Ann"
        ),
        hens_template.format(8),
        "What is 13 + 36 * 8 - 5?",
    ]
    benchmark = make_df(spark, questions, "item_id bigint, text string")
    actual = flag_contamination(documents(spark, enumerate(texts)), benchmark)
    expected = [
        (0, 0, 1.0, False),
        (1, 1, 1.0, False),
        (2, 2, 27 / 28, False),
        (3, 3, 1.0, True),
        (4, None, 0.0, False),
    ]
    assert_same_rows(
        actual.select("doc_id", "item_id", "coverage", "reparameterised"), expected
    )


def test_handles_edge_case_rows(spark, items):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, ORIGINAL_QUESTION),
            (905, ORIGINAL_QUESTION),
            (905, ORIGINAL_QUESTION),
        ],
    )
    actual = flag_contamination(docs, items).select("doc_id", "n_items")
    assert_same_rows(
        actual,
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [(None, 2), (905, 2), (905, 2)],
    )
    decontaminated_df = drop_contaminated(docs, items)
    assert_columns_preserved(decontaminated_df, docs)
    assert_same_rows(decontaminated_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_handles_empty_inputs(spark, items):
    assert collect_rows(flag_contamination(documents(spark, []), items)) == []
    actual = flag_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), items.limit(0)
    )
    assert collect_rows(actual) == [(1, False, 0, None, 0.0, False)]


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    item_texts = [
        row.text.upper() for row in read_benchmark(spark, small_dir).collect()
    ]
    expected = [
        (row.doc_id, any(item in row.text.upper() for item in item_texts))
        for row in read_documents(spark, small_dir).collect()
    ]
    assert_same_rows(
        benchmark_contamination(spark, small_dir)["doc_id", "contaminated"], expected
    )
