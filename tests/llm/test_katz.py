import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from wheeltrack.llm.inputs import read_documents
from wheeltrack.llm.katz import ShardLayout, score_documents, train_katz
from wheeltrack.llm.ngram_tables import Discounts, Unigrams
from wheeltrack.llm.queries import language_model_scores
from wheeltrack.llm.vocabulary import FIRST_WORD, START, UNKNOWN

# Force the large-scale code paths on a small corpus: a head, multiple parts and relayed packets.
LARGE_SCALE_LAYOUT = ShardLayout(
    shard_tokens=300, shards_per_part=8, max_parts=2, fan_out=4
)


class ReferenceKatzModel:
    """Dict-based Katz backoff model. Boundary tokens contain a space, so no word can match them."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.ngrams(text):
                for offset in range(order):
                    self.followers[tuple(context[offset:])][word] += 1
        self.n_with_count = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.seen_after, self.backoff = cache(self._seen_after), cache(self._backoff)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [" start"] * (self.order - 1) + split_words(text) + [" end"]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def discounted(self, n_context_words: int, r: int) -> float:
        if r > 5:
            return r
        n = [self.n_with_count[n_context_words, count] for count in range(7)]
        if n[1] and n[r] and 6 * n[6] != n[1]:
            ratio = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
                1 - 6 * n[6] / n[1]
            )
            if 0 < ratio < 1:
                return ratio * r
        return r - 0.5

    def _seen_after(self, context: tuple) -> dict[str, float]:
        counts = self.followers[context]
        total = counts.total() + all(n > 5 for n in counts.values())
        return {
            word: self.discounted(len(context), n) / total for word, n in counts.items()
        }

    def _backoff(self, context: tuple) -> float:
        seen_probs = self.seen_after(context)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen_after(context):
            return self.seen_after(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def measures(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        unigram_counts = self.followers[()]
        counts = [unigram_counts[ngram[-1]] for ngram in ngrams]
        total = unigram_counts.total()
        unigram_log_prob = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
            for n in counts
        )
        log_prob = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return (
            len(ngrams),
            np.count_nonzero(counts).item(),
            total,
            unigram_log_prob,
            log_prob,
        )


def expected_scores(rows: list[tuple], is_training, order: int) -> list[tuple]:
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if is_training(doc_id)], order
    )
    return [
        (doc_id, not is_training(doc_id), *model.measures(text))
        for doc_id, text in rows
    ]


def skewed_rows() -> list[tuple]:
    """Build a corpus where a third of the tokens come from one phrase with a fixed continuation."""
    rng = random.Random(7)
    weights = [1 / rank for rank in range(1, 800)]
    texts = [
        " ".join(map(str, rng.choices(range(799), weights, k=30))) for _ in range(80)
    ]
    return list(enumerate(texts + ["buy it now"] * 300))


@pytest.fixture(scope="module")
def model(spark):
    return train_katz(documents(spark, skewed_rows()), layout=LARGE_SCALE_LAYOUT)


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = np.array([1000, 300, 150, 90, 60, 42])
    counts = np.arange(1, 7)
    discounts = counts - Discounts.good_turing(count_of_counts).kept(counts)
    assert discounts @ count_of_counts == pytest.approx(1000)
    assert Discounts.good_turing([0] * 6).kept(counts) == pytest.approx(
        [*counts[:5] - 0.5, 6]
    )


def test_stored_probabilities_sum_to_one_for_each_context(model):
    tables = {order: table.toArrow() for order, table in model.tables.items()}
    assert (
        len(model.top.head.grams)
        and model.n_parts == 2
        and model.shards.first_range > 1
    )

    def compute_probabilities(level, ngrams):
        if isinstance(level, Unigrams):
            return level.probabilities(ngrams[0])
        result = compute_probabilities(level.lower, ngrams[1:])
        table = tables[level.order]
        shard_ids = model.shards.of(level.route(ngrams, ngrams[-1]))
        for shard_id in np.unique(shard_ids):
            shard = level.open_shard(table.filter(table["home"].to_numpy() == shard_id))
            factors, backoff_mask = level.factors(
                ngrams[:, shard_ids == shard_id], shard
            )
            result[shard_ids == shard_id] = factors * np.where(
                backoff_mask, result[shard_ids == shard_id], 1
            )
        return result

    word_ids = np.append(UNKNOWN, FIRST_WORD + np.arange(model.vocabulary.ids.count()))
    for first in [UNKNOWN, START, *word_ids[1:8]]:
        for second in [START, *word_ids[:8], word_ids[-1]]:
            ngrams = np.array(np.broadcast_arrays(first, second, word_ids))
            probs = compute_probabilities(model.top, ngrams)
            assert probs.min() > 0 and probs.sum() == pytest.approx(1, abs=1e-12)


def test_trained_model_scores_new_documents(spark, model):
    rows = [
        *skewed_rows()[:20],
        (1, "buy it now"),
        (2, "BUY it 0 0 1 unheard now"),
        (3, None),
    ]
    reference = ReferenceKatzModel([text for _, text in skewed_rows()], 3)
    expected = [(doc_id, True, *reference.measures(text)) for doc_id, text in rows]
    assert_same_rows(model.score(documents(spark, rows)), expected)


@pytest.mark.parametrize("order", [2, 4])
def test_handles_edge_case_rows_at_other_ngram_orders(spark, order):
    rows = skewed_rows() + EDGE_CASE_ROWS
    actual = score_documents(documents(spark, rows), col("doc_id") % 3 != 0, order)
    assert_same_rows(
        actual, expected_scores(rows, lambda doc_id: doc_id and doc_id % 3, order)
    )


def test_handles_empty_inputs(spark):
    assert collect_rows(score_documents(documents(spark, []), lit(True))) == []
    actual = score_documents(documents(spark, [(1, "two words")]), lit(False))
    assert collect_rows(actual) == [(1, True, 3, 0, 0, 0, 0)]


def test_query_matches_reference_model(spark, tiny_dir):
    rows = collect_rows(read_documents(spark, tiny_dir).select("doc_id", "text"))
    expected = expected_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1, 3
    )
    assert_same_rows(language_model_scores(spark, tiny_dir), expected)
