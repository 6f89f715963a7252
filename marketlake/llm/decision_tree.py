"""A binary decision tree that is small enough to travel with a task, and is applied there to whole arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``threshold`` go ``low``. A branch is another split, or the answer."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def _gini_impurity(positives: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return positives * (rows - positives) / rows


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    split_price: float = 0.0,
) -> Tree:
    """The tree that greedily minimises Gini impurity. Ties go to the first feature and the lowest threshold.

    A branch is pruned unless it sets more than ``split_price`` rows right for each split that it takes.
    """
    rows, positives = len(labels), labels.sum()
    answer = bool(2 * positives >= rows)
    if max_depth == 0 or positives in (0, rows):
        return answer

    offers = []
    for feature, column in enumerate(features.T):
        values, which, counts = np.unique(
            column, return_inverse=True, return_counts=True
        )
        low_rows = counts.cumsum()[:-1]
        low_positives = np.bincount(which, labels).cumsum()[:-1]
        impurity = _gini_impurity(low_positives, low_rows) + _gini_impurity(
            positives - low_positives, rows - low_rows
        )
        allowed = np.flatnonzero((low_rows >= min_leaf) & (rows - low_rows >= min_leaf))
        if len(allowed):
            best = allowed[impurity[allowed].argmin()]
            offers.append(
                (impurity[best], feature, float(values[best : best + 2].mean()))
            )
    if not offers:
        return answer

    _, feature, threshold = min(offers)
    goes_low = features[:, feature] <= threshold
    sides = (
        fit_tree(features[side], labels[side], max_depth - 1, min_leaf, split_price)
        for side in (goes_low, ~goes_low)
    )
    split = Split(feature, threshold, *sides)
    gain = (predict(split, features) == labels).sum() - (labels == answer).sum()
    return split if gain > split_price * _count_splits(split) else answer


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The tree's answer for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    answers = np.empty(len(features), bool)
    goes_low = features[:, tree.feature] <= tree.threshold
    answers[goes_low], answers[~goes_low] = predict(
        tree.low, features[goes_low]
    ), predict(tree.high, features[~goes_low])
    return answers
