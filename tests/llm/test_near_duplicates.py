import math
import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    split_words,
)
from wheeltrack.llm import near_duplicates
from wheeltrack.llm.inputs import read_documents
from wheeltrack.llm.minhash import MinHashSimilarity
from wheeltrack.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wheeltrack.llm.queries import near_duplicate_groups


def brute_force_groups(
    rows: list[tuple], shingle_size: int, min_percent: int
) -> list[tuple]:
    def make_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [make_shingles(split_words(text)) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and 100 * n_common >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id, len(group))
        for (doc_id, _), shingles, min_id, group in zip(
            rows, shingle_sets, min_ids, groups
        )
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.usefixtures("as_if_huge")
def test_near_threshold_cluster_and_transitive_chain_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "FIRST_QUOTA", 1)
    monkeypatch.setattr(near_duplicates, "QUOTA_GROWTH", 3)
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    chain_words = random_text(rng, 200).split()
    texts = [
        apply_random_edits(rng, base_text, rng.choice([1, 2, 2, 2, 3, 3, 4]))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 3)]
    texts += [texts[0].upper()] * 60 + [random_text(rng, 50) for _ in range(20)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_groups(rows, 3, 85)
    assert 30 < len({row[2] for row in expected}) < 150
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), MinHashSimilarity(3, 85), 20),
        expected,
    )


def test_handles_edge_case_rows_short_texts_and_exact_threshold(spark):
    words = random_text(random.Random(2), 24).split()
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, " ".join(words[:20])),
        (3, " ".join(words[5:])),
    ]
    rows += [
        (4, "two words"),
        (5, "TWO\twords"),
        (6, "two"),
        (7, ""),
        (8, f"{LONG_TEXT} more"),
    ]
    rows += [(9, "nobody gave this text an id."), (9, "the same id with another text")]
    expected = brute_force_groups(rows, 5, 80)
    assert {(2, 16, 1, False, 2), (3, 15, 3, True, 1), (None, 2, 9, False, 2)} <= set(
        expected
    )
    assert_same_rows(group_near_duplicates(documents(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(random.Random(3), 100)
    rows = [(3, text), (3, text), (4, f"{text} more"), (None, text)]
    rows += [(4, "other"), (5, None), (6, "")]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated_df, docs)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (4, "other"), (5, None), (6, "")],
    )


def test_handles_empty_input(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


def test_minhash_collision_rate_estimates_jaccard_similarity():
    similarity = MinHashSimilarity(shingle_words=1, n_coordinates=1000)
    texts = pa.array(
        [" ".join(map(str, range(start, start + 300))) for start in (0, 100)]
    )
    signature_a, signature_b = similarity.signatures(similarity.shingle_sets(texts))
    assert (signature_a == signature_b).mean() == pytest.approx(
        0.5, abs=3 * math.sqrt(0.25 / 1000)
    )


def test_min_collisions_is_derived_from_similarity_threshold():
    assert MinHashSimilarity(min_percent=100).min_collisions == 128
    assert (
        70
        < MinHashSimilarity(min_percent=80).min_collisions
        < MinHashSimilarity(3, 85).min_collisions
        < 95
    )
    with pytest.raises(ValueError, match="cannot tell"):
        MinHashSimilarity(min_percent=5)


def test_query_matches_brute_force(spark, tiny_dir):
    rows = collect_rows(read_documents(spark, tiny_dir).select("doc_id", "text"))
    assert_same_rows(
        near_duplicate_groups(spark, tiny_dir), brute_force_groups(rows, 3, 85)
    )
