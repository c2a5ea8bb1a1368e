"""Fit a sparse rule ensemble (Friedman and Popescu, 2008) to a bounded sample of feature rows.

Shallow boosted trees generate candidate rules, one per root-to-node path. Lasso logistic regression then selects a
small subset.
"""

from typing import NamedTuple

import numpy as np

_MAX_THRESHOLDS = 64
_SHRINKAGE = 0.5
_MIN_LEAF_SHARE = 0.005
_TOLERANCE = 1e-7


class Condition(NamedTuple):
    """A split condition on the column at index `feature`: `> threshold` if `is_above`, otherwise `<= threshold`."""

    feature: int
    is_above: bool
    threshold: float


type Path = tuple[Condition, ...]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _evaluate_path(path: Path, features: np.ndarray) -> np.ndarray:
    return np.all(
        [
            (features[:, cond.feature] > cond.threshold) == cond.is_above
            for cond in path
        ],
        axis=0,
    )


def _candidate_thresholds(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent distinct values at each class's quantiles, including its min and max."""
    distinct = np.unique(values)
    probs = np.linspace(0, 1, _MAX_THRESHOLDS // 4)
    quantiles = np.concatenate(
        [
            np.quantile(values[labels == label], probs, method="lower")
            for label in (0, 1)
        ]
    )
    indices = np.searchsorted(distinct, quantiles)
    indices = np.intersect1d(
        np.concatenate([indices - 1, indices]), np.arange(len(distinct) - 1)
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, min_leaf: int
) -> tuple[float, int]:
    """Return the largest reduction in squared error from a single split, and the last bin left of that split."""
    n_left = np.bincount(bins).cumsum()
    left_sums = np.bincount(bins, residuals - residuals.mean()).cumsum()
    n_right = len(bins) - n_left
    gains = np.where(
        np.minimum(n_left, n_right) >= min_leaf,
        left_sums**2 * len(bins) / np.maximum(n_left * n_right, 1),
        0.0,
    )
    return gains.max(), gains.argmax()


def fit_tree_paths(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Path]:
    """Fit boosted trees and return their distinct paths, shortest first. Each tree samples half of the features."""
    rng = np.random.default_rng(seed)
    min_leaf = max(int(_MIN_LEAF_SHARE * len(labels)), 1)
    thresholds = [_candidate_thresholds(values, labels) for values in features.T]
    bins = np.array(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(thresholds, features.T)
        ]
    )
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    paths = set()
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        sampled_features = rng.permutation(len(thresholds))[
            : (len(thresholds) + 1) // 2
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            residuals = labels[rows] - probs[rows]
            splits = [
                (*_find_best_split(bins[f, rows], residuals, min_leaf), f)
                for f in sampled_features
                if len(path) < max_depth
            ]
            gain, split_bin, feature = max(
                splits, default=(0, 0, 0), key=lambda split: split[0]
            )
            if gain <= _TOLERANCE:
                margins[rows] += (
                    _SHRINKAGE * residuals.sum() / (probs[rows] @ (1 - probs[rows]) + 1)
                )
                continue
            for is_above in (False, True):
                child_path = (
                    *path,
                    Condition(feature, is_above, float(thresholds[feature][split_bin])),
                )
                paths.add(
                    tuple(sorted({cond[:2]: cond for cond in child_path}.values()))
                )
                nodes.append(
                    (child_path, rows[(bins[feature, rows] > split_bin) == is_above])
                )
    return sorted(paths, key=lambda path: (len(path), path))


def _lasso_step(
    hessian: np.ndarray, gradient: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise a quadratic approximation around `weights` plus the L1 penalty by greedy coordinate descent."""
    weights = weights.copy()
    gradient = gradient.copy()
    diagonal = np.diag(hessian) + 1e-12
    for _ in range(20 * len(weights)):
        unpenalised = weights - gradient / diagonal
        deltas = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalty / diagonal, 0)
            - weights
        )
        best = np.argmax(diagonal * deltas**2)
        if diagonal[best] * deltas[best] ** 2 < _TOLERANCE / 100:
            break
        weights[best] += deltas[best]
        gradient += hessian[best] * deltas[best]
    return weights


def fit_lasso_logistic(
    inputs: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus `penalty` times the L1 norm of the weights.

    Uses proximal Newton steps with a backtracking line search. The intercept is not penalised.
    """

    def objective(intercept: float, weights: np.ndarray) -> float:
        margins = intercept + inputs[:, weights != 0] @ weights[weights != 0]
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalty * np.abs(weights).sum()
        )

    intercept, weights = np.log(labels.mean() / (1 - labels.mean())), np.zeros(
        inputs.shape[1]
    )
    while True:
        probs = _sigmoid(intercept + inputs[:, weights != 0] @ weights[weights != 0])
        irls_weights = np.maximum(probs * (1 - probs), 1e-6) / len(labels)
        errors = (probs - labels) / len(labels)
        weighted_mean = (irls_weights / irls_weights.sum()).astype(
            inputs.dtype
        ) @ inputs
        centred = inputs - weighted_mean
        gradient = (errors.astype(inputs.dtype) @ centred).astype(float)
        centred *= np.sqrt(irls_weights).astype(inputs.dtype)[:, None]
        weight_delta = (
            _lasso_step((centred.T @ centred).astype(float), gradient, weights, penalty)
            - weights
        )
        intercept_delta = (
            -errors.sum() / irls_weights.sum() - weighted_mean @ weight_delta
        )
        target_loss = objective(intercept, weights) - _TOLERANCE
        candidates = (
            (intercept + step * intercept_delta, weights + step * weight_delta)
            for step in 0.5 ** np.arange(10)
        )
        accepted = next(
            (
                candidate
                for candidate in candidates
                if objective(*candidate) < target_loss
            ),
            None,
        )
        if accepted is None:
            return float(intercept), weights
        intercept, weights = accepted


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    penalty: float,
    seed: int,
) -> tuple[float, list[tuple[Path, float]]]:
    """Fit the ensemble and return the intercept and the lasso-selected rules with their weights.

    Equivalent rules are deduplicated, keeping the shortest. If either class is missing or there is no usable split, no
    rules are returned and the intercept is the smoothed log-odds of label 1.
    """
    paths = (
        fit_tree_paths(features, labels, n_trees, max_depth, seed)
        if 0 < labels.sum() < len(labels)
        else []
    )
    if not paths:
        return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    unique_paths: dict[bytes, Path] = {}
    for path in paths:
        mask = _evaluate_path(path, features)
        unique_paths.setdefault(np.packbits(mask == mask[0]).tobytes(), path)
    inputs = np.column_stack(
        [_evaluate_path(path, features) for path in unique_paths.values()]
    ).astype(np.float32)
    intercept, weights = fit_lasso_logistic(inputs, labels, penalty)
    return intercept, [
        (path, float(weight))
        for path, weight in zip(unique_paths.values(), weights)
        if weight
    ]
