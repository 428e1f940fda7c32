"""Boosted trees and lasso logistic regression, trained on bounded samples and applied as Spark SQL expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LEAF_ROWS = 3
LEAF_L2_PENALTY = 1.0


class Condition(NamedTuple):
    """A comparison of one feature against a threshold."""

    feature: str
    threshold: float
    above: bool

    def sql(self, prefix: str = "") -> str:
        """Return the condition as a SQL predicate on the column or field ``prefix + feature``."""
        return (
            f"{prefix}{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"
        )


@dataclass(frozen=True)
class TrainingSample:
    """A feature matrix with named columns and a binary label (0 or 1) for each row."""

    names: Sequence[str]
    features: np.ndarray
    labels: np.ndarray

    def holds(self, condition: Condition) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the condition."""
        return (
            self.features[:, self.names.index(condition.feature)] > condition.threshold
        ) == condition.above

    def rows(self, indexer: np.ndarray) -> TrainingSample:
        """Return the rows selected by a boolean mask or an index array."""
        return TrainingSample(self.names, self.features[indexer], self.labels[indexer])


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf with a ``value``, or a split on ``test`` into ``met`` and ``unmet`` subtrees."""

    value: float = 0.0
    test: Condition | None = None
    met: Tree | None = None
    unmet: Tree | None = None

    def predict(self, sample: TrainingSample) -> np.ndarray:
        """Return the leaf value for each row."""
        if self.test is None:
            return np.full(len(sample.labels), self.value)
        return np.where(
            sample.holds(self.test),
            self.met.predict(sample),
            self.unmet.predict(sample),
        )

    def sql(self, prefix: str = "") -> str:
        """Return the SQL expression equivalent to ``predict``."""
        if self.test is None:
            return f"{self.value!r}D"
        return f"if({self.test.sql(prefix)}, {self.met.sql(prefix)}, {self.unmet.sql(prefix)})"

    def column(self, features: Column) -> Column:
        """Return the prediction for a feature struct. Unlike deeply nested SQL, this does not grow the parser's cache."""
        if self.test is None:
            return F.lit(self.value)
        compare = operator.gt if self.test.above else operator.le
        is_met = compare(features[self.test.feature], self.test.threshold)
        return F.call_function(
            "if", is_met, self.met.column(features), self.unmet.column(features)
        )

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the sequence of conditions leading to each non-root node."""
        if self.test is not None:
            for condition, subtree in (
                (self.test, self.met),
                (self.test._replace(above=not self.test.above), self.unmet),
            ):
                yield (condition,)
                yield from ((condition, *subpath) for subpath in subtree.paths())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_margin(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, with add-one smoothing to keep it finite for any sample."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_boosted_trees(
    sample: TrainingSample,
    n_trees: int,
    depth: int,
    rate: float,
    rows_per_tree: int,
    features_per_tree: int,
    seed: int = 0,
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss. Their outputs sum to log-odds; the first is the constant prior."""
    rng = np.random.default_rng(seed)
    trees = [Tree(prior_margin(sample.labels))]
    margins = trees[0].predict(sample)

    def grow_tree(rows: np.ndarray, depth: int) -> Tree:
        split = (
            _find_best_split(
                sample.rows(rows), columns, gradients[rows], hessians[rows]
            )
            if depth
            else None
        )
        if split is None:
            return Tree(
                float(
                    rate
                    * gradients[rows].sum()
                    / (hessians[rows].sum() + LEAF_L2_PENALTY)
                )
            )
        is_met = sample.holds(split)[rows]
        return Tree(
            test=split,
            met=grow_tree(rows[is_met], depth - 1),
            unmet=grow_tree(rows[~is_met], depth - 1),
        )

    for _ in range(n_trees):
        probs = sigmoid(margins)
        gradients, hessians = sample.labels - probs, probs * (1 - probs)
        columns = rng.permutation(len(sample.names))[:features_per_tree]
        trees.append(grow_tree(rng.permutation(len(margins))[:rows_per_tree], depth))
        margins += trees[-1].predict(sample)
    return trees


def _find_best_split(
    sample: TrainingSample,
    columns: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the split with the highest second-order gain, midway between adjacent values, or None if there is no gain."""
    if len(gradients) < 2 * MIN_LEAF_ROWS:
        return None
    order = np.argsort(sample.features[:, columns], axis=0, kind="stable")
    values = np.take_along_axis(sample.features[:, columns], order, axis=0)
    cum_grad = gradients[order].cumsum(axis=0)
    cum_hess = hessians[order].cumsum(axis=0)
    gains = cum_grad**2 / (cum_hess + LEAF_L2_PENALTY) + (
        cum_grad[-1] - cum_grad
    ) ** 2 / (cum_hess[-1] - cum_hess + LEAF_L2_PENALTY)
    gains = np.where(values[:-1] < values[1:], gains[:-1] - gains[-1], 0)
    gains[: MIN_LEAF_ROWS - 1] = gains[len(values) - MIN_LEAF_ROWS :] = 0
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] <= 1e-9:
        return None
    return Condition(
        sample.names[columns[column]],
        float(values[row : row + 2, column].mean()),
        above=True,
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean logistic loss plus ``penalty`` times the weights' L1 norm.

    Each Newton step is solved by coordinate descent, followed by a backtracking line search. If all labels belong to one
    class, the prior is returned.
    """
    improving = 0 < labels.sum() < len(labels)
    prior = prior_margin(labels)
    design, labels, sample_weights = _deduplicate_rows(design, labels)
    penalties = np.array([0.0, *[penalty] * (design.shape[1] - 1)])
    weights = np.array([prior, *[0.0] * (design.shape[1] - 1)])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return sample_weights @ (
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(weights)

    while improving:
        probs = sigmoid(design @ weights)
        previous_loss = loss(weights)
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + 1e-9 * np.eye(len(weights))
        step = (
            _descend(
                hessian,
                (sample_weights * (probs - labels)) @ design,
                weights,
                penalties,
            )
            - weights
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        improving = previous_loss - loss(weights) > 1e-6
    return float(weights[0]), weights[1:]


def _deduplicate_rows(
    design: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rows with an intercept column prepended, their labels and their relative frequencies."""
    table = np.ascontiguousarray(np.column_stack([labels.astype(design.dtype), design]))
    _, first_indices, counts = np.unique(
        table.view(f"V{table.shape[1] * table.itemsize}"), True, return_counts=True
    )
    return (
        np.column_stack([np.ones(len(first_indices)), design[first_indices]]),
        labels[first_indices],
        counts / max(len(labels), 1),
    )


def _descend(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic approximation around ``initial_weights`` by greedy coordinate descent."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    diagonal = hessian.diagonal()
    for _ in range(20 * len(weights) + 200):
        unpenalised = weights - gradient / diagonal
        updates = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalties / diagonal, 0)
            - weights
        )
        best = (diagonal * updates**2).argmax()
        if diagonal[best] * updates[best] ** 2 < 1e-12:
            break
        weights[best] += updates[best]
        gradient += hessian[best] * updates[best]
    return weights
