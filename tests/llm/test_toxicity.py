"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import random

import pytest

from tests.compare import collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, labels, random_text
from wheeltrack.llm.folding import fold_texts
from wheeltrack.llm.inputs import read_labels
from wheeltrack.llm.queries import toxicity_scores
from wheeltrack.llm.toxicity import LENGTH_PRIOR, Lexicon, learn_lexicon, score_toxicity


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("1053r", "loser"),
        ("$tup!d!!", "stupid"),
        ("tr@sh$$$", "trash"),
        ("mоrοn", "moron"),
        ("ＩＤＩＯＴ", "idiot"),
        ("id​i̶ot", "idiot"),
        ("shut,\n  UP", "shut up"),
    ],
)
def test_folding_normalises_obfuscated_spellings(disguised, plain):
    assert fold_texts([disguised]) == fold_texts([plain])


def test_folding_preserves_numbers_accents_and_text_boundaries():
    assert fold_texts(["Room 455.", "", "été", "?"]) == [
        " room 455 ",
        " ",
        " été ",
        " ",
    ]


def test_density_handles_stems_phrases_and_exceptions(spark):
    terms = {"trash": 0.5, "idiot*": 1.0, "idiotic": 0.25, "shut up": 0.75}
    lexicon = Lexicon(terms, ["trash can", "take out the trash", "idiot proof"])
    cases = [
        ("You 1D10TS are tr@sh", 1.5),
        ("idiotic", 1.0),
        ("trash trash", 1.0),
        ("Trashy but fine", 0.0),
        ("Take out the trash to the idiot-proof trash can, trash", 0.5),
        ("Please shut", 0.0),
        ("up and shut\nup", 0.75),
        (f"{LONG_TEXT} idiot", 1.0),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = collect_rows(score_toxicity(docs_df, lexicon).select("density"))
    lengths = [len(text.replace("-", " ").split()) + LENGTH_PRIOR for text, _ in cases]
    assert actual == [(weight / length,) for (_, weight), length in zip(cases, lengths)]


def test_density_at_midpoint_scores_one_half(spark):
    lexicon = Lexicon({"trash": 1.0}, midpoint=1 / (1 + LENGTH_PRIOR))
    assert (
        score_toxicity(documents(spark, [(1, "trash")]), lexicon).first().score == 0.5
    )


def test_edge_case_rows_score_zero(spark):
    for lexicon in (Lexicon(), Lexicon({}, [])):
        actual = collect_rows(score_toxicity(documents(spark, EDGE_CASE_ROWS), lexicon))
        assert actual == [(doc_id, 0, 0, 0) for doc_id, _ in EDGE_CASE_ROWS]


def test_lexicon_learns_stems_but_not_rare_words_from_duplicates(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 60, 300) + (f" zorp{random_text(rng, 1)}" * (n < 40))
        for n in range(300)
    ]
    texts += [f"{random_text(rng, 60, 300)} zorpa innocent"] * 50
    labels_df = labels(
        spark, [(n, int(not 40 <= n < 300)) for n in range(350)] + [(901, 1), (902, 0)]
    )
    lexicon = learn_lexicon(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), labels_df
    )
    unseen_rows = [
        (1, f"{random_text(rng, 40, 300)} Z0RPEX"),
        (2, f"{random_text(rng, 40, 300)} innocent"),
    ]
    scores = dict(
        collect_rows(
            score_toxicity(documents(spark, unseen_rows), lexicon)["doc_id", "score"]
        )
    )
    assert scores[1] > 0.5 > scores[2]


def test_empty_input_returns_default_lexicon_and_no_scores(spark):
    empty_df = documents(spark, [])
    assert learn_lexicon(empty_df, labels(spark, [])) == Lexicon()
    assert collect_rows(score_toxicity(empty_df, Lexicon())) == []


def test_accuracy_on_held_out_documents(spark, medium_dir):
    scores_df = toxicity_scores(spark, medium_dir)
    assert scores_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    held_out_df = scores_df.filter("held_out").join(
        read_labels(spark, medium_dir, "toxic"), "doc_id"
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("label").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
