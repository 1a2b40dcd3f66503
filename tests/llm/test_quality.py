import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    labels,
    random_text,
)
from wheeltrack.llm.crf import LinearChainCRF
from wheeltrack.llm.inputs import read_labels
from wheeltrack.llm.quality import drop_low_quality, train_quality_model, score_quality
from wheeltrack.llm.queries import quality_scores

OFFSETS = np.array([0, 4, 4, 5, 11])


def make_random_crf() -> tuple[LinearChainCRF, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    return crf, rng.normal(size=(11, 3)), rng.integers(0, 2, 11)


def test_marginals_and_likelihood_match_brute_force_enumeration():
    crf, features, true_labels = make_random_crf()
    marginals, loss = [], 0
    for start, end in pairwise(np.unique(OFFSETS)):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        probabilities = np.exp(
            paths @ features[start:end] @ crf.weights + transition_scores
        )
        probabilities /= probabilities.sum()
        marginals.extend(probabilities @ paths)
        loss -= np.log(
            probabilities[(paths == true_labels[start:end]).all(axis=1)].item()
        )
    assert crf.marginals(features, OFFSETS) == pytest.approx(marginals)
    assert crf.loss(features, OFFSETS, true_labels)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences():
    crf, features, true_labels = make_random_crf()
    loss, gradient = crf.loss(features, OFFSETS, true_labels)
    for derivative, step in zip(gradient, np.eye(7) * 1e-6):
        perturbed_crf = LinearChainCRF(
            crf.weights + step[:3], crf.transitions + step[3:].reshape(2, 2)
        )
        loss_delta = perturbed_crf.loss(features, OFFSETS, true_labels)[0] - loss
        assert loss_delta / 1e-6 == pytest.approx(derivative, abs=1e-4)


def good_line(rng: random.Random) -> str:
    return f"{random_text(rng, rng.randrange(5, 45)).capitalize()}."


def bad_line(rng: random.Random) -> str:
    """Generate a synthetic line of navigation text or spam."""
    return rng.choice([" | ", "!!! ", " $$$ "]).join(
        random_text(rng, rng.randrange(5, 45)).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        "\n".join((bad_line, good_line)[n % 2](rng) for _ in range(5))
        for n in range(200)
    ]
    docs_df = documents(spark, [*enumerate(texts), (901, None), (902, "")])
    return train_quality_model(
        docs_df, labels(spark, [(n, n % 2) for n in [*range(200), 901, 902]])
    )


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    rng = random.Random(3)
    lines = [
        good_line(rng),
        good_line(rng),
        "",
        bad_line(rng),
        bad_line(rng),
        good_line(rng),
    ]
    docs_df = documents(spark, [(1, "\n".join(lines))])
    [(line_labels, score)] = collect_rows(
        docs_df.select(model.line_labels(), model.score())
    )
    assert [line["line_no"] for line in line_labels] == [1, 2, 4, 5, 6]
    assert [line["p_good"] > 0.5 for line in line_labels] == [
        True,
        True,
        False,
        False,
        True,
    ]
    lengths = [len(line.replace(" ", "")) for line in lines if line]
    assert score == pytest.approx(
        np.average([line["p_good"] for line in line_labels], weights=lengths)
    )


def test_scores_edge_case_rows(spark, model):
    scores = collect_rows(score_quality(documents(spark, EDGE_CASE_ROWS), model))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    assert dict(scores)[904] > 0.9
    assert scores[4] == scores[5]


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    rng = random.Random(4)
    docs_df = documents(spark, [(1, good_line(rng)), (2, bad_line(rng)), (3, None)])
    filtered_df = drop_low_quality(docs_df, model)
    assert_columns_preserved(filtered_df, docs_df)
    assert collect_rows(filtered_df.select("doc_id")) == [(1,)]


def test_untrained_model_scores_at_threshold_and_keeps_rows(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "Some words.")])
    untrained_model = train_quality_model(empty_df, labels(spark, []))
    assert collect_rows(score_quality(empty_df, untrained_model)) == []
    assert collect_rows(score_quality(single_row_df, untrained_model)) == [(1, 0.5)]
    assert drop_low_quality(single_row_df, untrained_model).count() == 1


def test_accuracy_on_held_out_documents(spark, small_dir):
    scores_df = quality_scores(spark, small_dir)
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    held_out_df = scores_df.filter("held_out").join(
        read_labels(spark, small_dir, "quality"), "doc_id"
    )
    assert held_out_df.selectExpr("avg(int(label = predicted))").first()[0] > 0.97
