from itertools import product

import numpy as np
import pytest

from kinfold.llm import crf
from kinfold.llm.pii import viterbi

FOREST = crf.Forest(
    np.array([-1, 0, 1, 1, 0, -1, -1, 6]), np.array([0, 1, 2, 2, 1, 0, 0, 1])
)


def score(
    labels: tuple[int, ...],
    scores: np.ndarray,
    transitions: np.ndarray,
    parents: np.ndarray,
) -> float:
    return (
        scores[np.arange(len(labels)), labels].sum()
        + transitions[np.append(labels, -1)[parents], labels].sum()
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    model = crf.CrfModel(rng.normal(size=(5, 3)), rng.normal(size=(4, 3)))
    features = rng.integers(5, size=(8, 2))
    labellings = np.array(list(product(range(3), repeat=8)))
    weights = np.exp(
        [
            score(labels, model.scores(features), model.transitions, FOREST.parents)
            for labels in labellings
        ]
    )
    marginals, _, log_partition = model.sum_product(FOREST, model.scores(features))
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(
        np.average(np.eye(3)[labellings], axis=0, weights=weights)
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(2)
    lengths = np.array([7, 5, 5, 2, 1])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = 2 * rng.normal(size=(4, 3))
    expected = []
    for chain in np.split(scores, np.cumsum(lengths)[:-1]):
        parents = np.arange(len(chain)) - 1
        expected += max(
            product(range(3), repeat=len(chain)),
            key=lambda labels: score(labels, chain, transitions, parents),
        )
    assert viterbi(scores, lengths, transitions).tolist() == expected


def test_fit_learns_labels_that_depend_on_transitions():
    features = np.array([[1], [0], [0], [0], [0], [2], [2], [0]])
    labels = np.array([1, 1, 1, 1, 1, 0, 0, 0])
    model = crf.fit(FOREST, features, 4, labels, np.ones((3, 2), bool), penalty=0.01)
    assert (
        model.sum_product(FOREST, model.scores(features))[0][np.arange(8), labels] > 0.9
    ).all()
    assert not model.weights[3].any()


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 0.5])

    def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        return 1 + np.sum(curvature * (point - target) ** 2), 2 * curvature * (
            point - target
        )

    assert crf.minimize(loss, np.zeros(3)) == pytest.approx(target, abs=1e-3)
