"""Brute-force reference implementations used to verify the Spark models and metrics."""

import numpy as np
import pandas as pd

from caretrail.models.features import NO_SHOW_FEATURE_SPEC

NUMERIC = list(NO_SHOW_FEATURE_SPEC.numeric)
CATEGORICAL = list(NO_SHOW_FEATURE_SPEC.categorical)


def class_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def one_hot_encode(df: pd.DataFrame) -> pd.DataFrame:
    return pd.get_dummies(df[CATEGORICAL].fillna("Unknown"), dtype=float)


class DenseLogistic:
    """L2-regularised logistic regression, fitted with undamped Newton steps on a dense matrix."""

    def __init__(self, df: pd.DataFrame, balanced: bool = True):
        self.means = df[NUMERIC].mean()
        self.deviations = df[NUMERIC].std(ddof=0).replace(0, 1)
        self.names = ["intercept", *NUMERIC, *one_hot_encode(df).columns]
        x, y = self.design(df), df["no_show"].to_numpy()
        weight = class_weights(y) if balanced else np.ones(len(y))
        ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
        self.beta = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ self.beta))
            gradient = x.T @ (weight * (p - y)) + ridge @ self.beta
            self.beta -= np.linalg.solve(
                (x.T * (weight * p * (1 - p))) @ x + ridge, gradient
            )
        assert np.abs(gradient).max() < 1e-6

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.names, self.beta))

    def design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = (df[NUMERIC].astype(float) - self.means) / self.deviations
        features = pd.concat([scaled, one_hot_encode(df)], axis=1).assign(intercept=1.0)
        return features.reindex(columns=self.names, fill_value=0.0).to_numpy()

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.design(df) @ self.beta))


def reference_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def weighted_gini_impurity(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the Gini impurity multiplied by the total weight."""
    positive_rate = np.average(labels, weights=weights)
    return 2 * positive_rate * (1 - positive_rate) * weights.sum()


def greedy_tree_impurity(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int = 4
) -> float:
    """Return a greedy tree's total leaf impurity, trying every split with 20+ rows per leaf."""
    splits = (
        [column <= value for column in x.T for value in np.unique(column)]
        if depth
        else []
    )
    splits = [split for split in splits if 20 <= split.sum() <= len(y) - 20]
    if not splits:
        return weighted_gini_impurity(y, w)
    best_split = min(
        splits,
        key=lambda s: weighted_gini_impurity(y[s], w[s])
        + weighted_gini_impurity(y[~s], w[~s]),
    )
    return sum(
        greedy_tree_impurity(x[s], y[s], w[s], depth - 1)
        for s in (best_split, ~best_split)
    )
