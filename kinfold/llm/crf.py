"""Tree-structured conditional random fields (CRFs): exact marginals by sum-product message passing, and training.

A linear chain is a tree with at most one child per node, so the same code trains CRFs over pages and over lines.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_FORBIDDEN_LOG_POTENTIAL = -30.0


@dataclass(frozen=True)
class Forest:
    """Trees stored consecutively, with nodes in depth-first order. A root has depth 0 and parent -1."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, so one numpy operation can process a level across all trees."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)

    def only(self, mask: np.ndarray) -> tuple[Forest, np.ndarray]:
        """Return the forest filtered by `mask`, and the new index of each node's nearest retained ancestor or self.

        `mask` must include all roots.
        """
        nearest = np.cumsum(mask) - 1
        for level in self.levels[1:]:
            nearest[level] = np.where(
                mask[level], nearest[level], nearest[self.parents[level]]
            )
        parents = np.append(nearest, -1)[self.parents[mask]]
        return Forest(parents, self.path_sums(mask)[mask].astype(np.int64) - 1), nearest

    def add_to_parents(
        self, totals: np.ndarray, level: np.ndarray, values: np.ndarray
    ) -> None:
        parents = self.parents[level]
        first_children = np.flatnonzero(np.diff(parents, prepend=-2))
        totals[parents[first_children]] += np.add.reduceat(values, first_children)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(np.float64)
        for level in reversed(self.levels[1:]):
            self.add_to_parents(totals, level, totals[level])
        return totals

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Return each node's value plus the values of its ancestors."""
        totals = values.astype(np.float64)
        for level in self.levels[1:]:
            totals[level] += totals[self.parents[level]]
        return totals


@dataclass(frozen=True, eq=False)
class CrfModel:
    """Log potentials: weights[feature, label] and transitions[parent label, label], whose last row is for roots."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the unary scores[node, label], given a row of feature indices for each node."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def sum_product(
        self, forest: Forest, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return marginals[node, label], the expected transition counts and the log partition function."""
        n_nodes = len(scores)
        potentials = np.exp(self.transitions)
        # Append a virtual node with its own label to act as the parent of all roots.
        inside = np.zeros((n_nodes + 1, len(potentials)))
        inside[:-1, :-1] = scores
        upward = []
        for level in reversed(forest.levels):
            scale = inside[level, :-1].max(axis=1, keepdims=True)
            belief = np.exp(inside[level, :-1] - scale)
            message = belief @ potentials.T
            forest.add_to_parents(inside, level, np.log(message) + scale)
            upward.append((level, belief, message))

        marginals = np.zeros_like(inside)
        expected = np.zeros_like(potentials)
        marginals[-1, -1] = 1
        for level, belief, message in reversed(upward):
            # Divide this child's upward message out of the parent's belief.
            downward = marginals[forest.parents[level]] / message
            marginals[level, :-1] = belief * (downward @ potentials)
            expected += downward.T @ belief
        return marginals[:-1, :-1], expected * potentials, inside[-1, -1]


def index_features(*groups: tuple[np.ndarray, int]) -> tuple[np.ndarray, int]:
    """Offset (codes, cardinality) groups into disjoint ranges. Return one column per group and the feature count."""
    offsets = np.cumsum([0, *(size for _, size in groups)])
    return np.column_stack(
        [codes + offset for (codes, _), offset in zip(groups, offsets)]
    ), int(offsets[-1])


def fit(
    forest: Forest,
    features: np.ndarray,
    n_features: int,
    labels: np.ndarray,
    allowed: np.ndarray,
    penalty: float,
) -> CrfModel:
    """Fit a CRF by maximum likelihood with L2 regularization (`penalty` / 2 times the sum of squared weights).

    `allowed` is a mask of valid transitions. Features absent from the training data get weight 0.
    """
    if not len(labels):
        raise ValueError("there are no labelled examples to learn from")
    n_labels = allowed.shape[1]
    log_mask = np.where(allowed, 0, _FORBIDDEN_LOG_POTENTIAL)
    # Many nodes share the same feature row, so deduplicate the rows and score each once.
    row_keys = (
        np.ascontiguousarray(features)
        .view(f"V{features.shape[1] * features.itemsize}")
        .ravel()
    )
    _, unique_indices, node_to_row = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    active_features, rows = np.unique(features[unique_indices], return_inverse=True)
    transition_counts = np.zeros(allowed.shape)
    np.add.at(
        transition_counts, (np.append(labels, n_labels)[forest.parents], labels), 1
    )

    def build_model(parameters: np.ndarray) -> CrfModel:
        return CrfModel(
            parameters[: len(active_features)],
            parameters[len(active_features) :] + log_mask,
        )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        row_totals = (
            np.repeat(np.bincount(node_to_row, column), rows.shape[1])
            for column in values.T
        )
        return np.column_stack(
            [np.bincount(rows.ravel(), column) for column in row_totals]
        )

    observed = np.vstack([sum_by_feature(np.eye(n_labels)[labels]), transition_counts])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(parameters)
        marginals, expected, log_partition = model.sum_product(
            forest, model.scores(rows)[node_to_row]
        )
        value = (
            log_partition
            - np.sum(parameters * observed)
            + penalty / 2 * np.sum(parameters**2)
        )
        return (
            value,
            np.vstack([sum_by_feature(marginals), expected])
            - observed
            + penalty * parameters,
        )

    fitted = build_model(minimize(loss, np.zeros_like(observed)))
    weights = np.zeros((n_features, n_labels), np.float32)
    weights[active_features] = fitted.weights
    return CrfModel(weights, fitted.transitions)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a strictly convex, positive loss with L-BFGS.

    Stops when the relative improvement over five steps falls below `tolerance`, or the gradient is near zero.
    """
    value, gradient = loss(x)
    history = deque(maxlen=10)
    recent_losses = deque([np.inf] * 5, maxlen=5)
    while (
        recent_losses[0] - value > tolerance * max(value, 1e-6)
        and np.abs(gradient).max() > 1e-8
    ):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(np.sum(step * direction) / np.sum(step * grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * np.sum(step * grad_diff) / np.sum(grad_diff**2)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - np.sum(grad_diff * direction) / np.sum(step * grad_diff))
                * step
            )
        while (trial := loss(x + direction))[0] > value + 1e-4 * np.sum(
            gradient * direction
        ):
            direction = direction / 2
        if np.sum(direction * (trial[1] - gradient)) > 0:
            history.append((direction, trial[1] - gradient))
        recent_losses.append(value)
        x, (value, gradient) = x + direction, trial
    return x
