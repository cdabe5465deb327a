from itertools import product

import numpy as np
import pytest

from kinscore.llm.crf import LinearChainCRF
from kinscore.llm.quality import QualityModel
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_frame, generate_text, tokenize
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"

# Transformations that deliberately corrupt synthetic text.
CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in tokenize(text)[:4] for _ in range(20)),
]


def generate_labelled_documents(seeds):
    for seed in seeds:
        text = generate_text(seed, 20 + seed % 100)
        yield (seed, text, 1) if seed % 4 else (seed, CORRUPTIONS[seed % 3](text), 0)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_labelled_documents(range(300)))
    docs = make_frame(spark, [*(row[:2] for row in rows), *EDGE_CASE_DOCUMENTS])
    edge_case_labels = [
        (None, 1),
        (-1, 1),
        (-4, None),
        (-5, 7),
        (-9, 0),
        (-9, 1),
        (2**62, 1),
        (10**6, 0),
        (1, 1),
    ]
    return QualityModel.fit(
        docs,
        make_frame(
            spark, [*(row[::2] for row in rows), *edge_case_labels], LABEL_SCHEMA
        ),
    )


def test_crf_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    bounds = np.array([0, 5, 5, 6, 9])

    def compute_potential(chain, labelling):
        return np.exp(
            chain @ crf.weights @ labelling
            + crf.transitions[labelling[:-1], labelling[1:]].sum()
        )

    marginals, expected_loss = [], 0
    for chain, true_labels in zip(np.split(features, [5, 6]), np.split(labels, [5, 6])):
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        potentials = np.array(
            [compute_potential(chain, labelling) for labelling in labellings]
        )
        marginals.extend(potentials @ labellings / potentials.sum())
        expected_loss -= np.log(
            compute_potential(chain, true_labels) / potentials.sum()
        )
    np.testing.assert_allclose(crf.marginals(features, bounds), marginals)
    actual_loss, gradient = crf.loss(features, labels, bounds)
    assert actual_loss == pytest.approx(expected_loss)
    for derivative, delta in zip(gradient, np.eye(7) * 1e-6):
        perturbed_crf = LinearChainCRF(
            crf.weights + delta[4:], crf.transitions + delta[:4].reshape(2, 2)
        )
        assert (
            perturbed_crf.loss(features, labels, bounds)[0] - expected_loss
        ) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_classifies_unseen_documents(spark, model):
    held_out = make_frame(
        spark,
        generate_labelled_documents(range(1_000, 1_200)),
        "doc_id long, text string, quality int",
    )
    assert all(
        (score >= 0.3) == quality
        for quality, score in collect_sorted_rows(
            model.score(held_out), "quality", "score"
        )
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        *generate_text(1, 120).split("\n"),
        "",
        *CORRUPTIONS[0](generate_text(2, 120)).split("\n"),
    ]
    scored = model.score(make_frame(spark, [(1, "\n".join(lines))])).first()
    line_scores = dict(scored.line_scores)
    assert list(line_scores) == [0, 1, 2, 3, 5, 6, 7, 8]
    assert [probability > 0.5 for probability in line_scores.values()] == [True] * 4 + [
        False
    ] * 4
    assert scored.score == pytest.approx(
        np.average(
            list(line_scores.values()),
            weights=[len(lines[index]) for index in line_scores],
        )
    )


def test_edge_case_documents_are_scored_and_blank_documents_score_zero(spark, model):
    scored = collect_sorted_rows(
        model.score(make_frame(spark, EDGE_CASE_DOCUMENTS)), "text", "score"
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 < score <= 1 if tokenize(text) else score == 0 for text, score in scored
    )
    assert collect_sorted_rows(
        model.score(make_frame(spark, [(1, None)])), "score", "line_scores"
    ) == [(0, [])]


def test_model_fit_without_labels_scores_one_half(spark):
    docs = make_frame(spark, [(1, "some words")])
    untrained_model = QualityModel.fit(docs, make_frame(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(untrained_model.score(docs), "score") == [(0.5,)]
    assert collect_sorted_rows(untrained_model.score(make_frame(spark, []))) == []
