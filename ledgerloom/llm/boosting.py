"""Gradient-boosted decision trees for two classes, on small numeric tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees: per inner node a feature and a threshold, per leaf a value; scores are log odds."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        inner = self.features.shape[1]
        index = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def _best_split(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray, cuts: list[np.ndarray],
                ridge: float) -> tuple[int, float]:
    best, choice = 1e-9, (0, np.inf)
    whole = slope.sum() ** 2 / (weight.sum() + ridge)
    for feature, values in enumerate(cuts):
        if not len(values):
            continue
        place = np.searchsorted(values, rows[:, feature])
        left = np.cumsum(np.bincount(place, slope, len(values) + 1))[:-1]
        mass = np.cumsum(np.bincount(place, weight, len(values) + 1))[:-1]
        gain = left ** 2 / (mass + ridge) + (slope.sum() - left) ** 2 / (weight.sum() - mass + ridge) - whole
        at = int(gain.argmax())
        if gain[at] > best:
            best, choice = gain[at], (feature, float(values[at]))
    return choice


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 24, ridge: float = 1.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins), method="lower"))[:-1] for column in rows.T]
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, inner = np.full(len(rows), base), (1 << depth) - 1
    model = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            if len(own):
                feature, cut = _best_split(rows[own], slope[own], weight[own], cuts, ridge)
                model.features[tree, at], model.thresholds[tree, at] = feature, cut
                node[own] = 2 * at + 1 + (rows[own, feature] > cut)
        leaf = node - inner
        model.leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        score += model.leaves[tree][leaf]
    return model
