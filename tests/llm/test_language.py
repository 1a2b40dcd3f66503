import re
from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wheeltrack.llm.inputs import read_documents
from wheeltrack.llm.language import (
    DOCUMENT_PROFILE_SIZE,
    identify_languages,
    train_language_profiles,
)
from wheeltrack.llm.queries import document_languages

TRAINING_ROWS = [
    (1, "The children were playing in the garden while their mother watched.", "en"),
    (2, "There is nothing that they would rather do than this.", "en"),
    (3, "Die Kinder spielten im Garten, während ihre Mutter zuschaute.", "de"),
    (4, "Es gibt nichts, was sie lieber tun würden als das.", "de"),
    (5, "Zzz zzz zzz", None),
    (6, None, "fr"),
    (None, "12345", "es"),
]


def ranked_ngrams(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def closest_language(
    text: str | None, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    doc_profile = ranked_ngrams(text or "", DOCUMENT_PROFILE_SIZE)
    if not doc_profile:
        return "und", 0.0

    def distance(profile: list[str]) -> int:
        rank_diffs = (
            abs(profile.index(g) - rank) if g in profile else size
            for rank, g in enumerate(doc_profile)
        )
        return sum(min(diff, size) for diff in rank_diffs)

    min_distance, language = min(
        (distance(profile), name) for name, profile in profiles.items()
    )
    return language, 1 - min_distance / (size * len(doc_profile))


@pytest.mark.parametrize("size", [40, 1000])
def test_out_of_place_distances_match_reference_implementation(spark, size):
    profiles = {
        name: ranked_ngrams(
            " ".join(text for _, text, lang in TRAINING_ROWS if lang == name), size
        )
        for name in ("en", "de")
    }
    rows = [
        (10, "What they think"),
        (11, "Sie spielen nicht"),
        (12, "1 + 2 = 3!"),
        *EDGE_CASE_ROWS,
    ]
    model = train_language_profiles(
        documents(spark, TRAINING_ROWS, "lang string"), size
    )
    actual = collect_rows(identify_languages(documents(spark, rows), model))
    assert_same_rows(
        actual,
        [(doc_id, *closest_language(text, profiles, size)) for doc_id, text in rows],
    )
    assert {(10, "en"), (11, "de"), (12, "und"), (901, "und")} <= {
        row[:2] for row in actual
    }


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], "lang string"
    )
    assert collect_rows(identify_languages(docs, train_language_profiles(docs))) == [
        (1, "xx", 1),
        (2, "xx", 1),
    ]


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [], "lang string")
    model = train_language_profiles(empty_df)
    assert collect_rows(identify_languages(empty_df, model)) == []
    assert collect_rows(
        identify_languages(documents(spark, [(1, "words")]), model)
    ) == [(1, "und", 0)]


def test_accuracy_on_held_out_documents(spark, small_dir):
    predictions_df = document_languages(spark, small_dir)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out_df = predictions_df.filter("held_out").join(
        read_documents(spark, small_dir), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
