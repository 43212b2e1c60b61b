"""Recursive feature elimination."""

import math

import numpy as np

from caseloom.models.linear import LinearProblem, LinearSettings
from caseloom.models.training_set import TrainingSet

N_SELECTED = 10


def eliminate_features(training: TrainingSet, keep: int = N_SELECTED) -> dict[str, int]:
    """Rank features by repeatedly dropping the least important one from a linear model.

    Importance is the sum of a feature's squared standardised weights. On a tie, the feature whose
    name sorts last is dropped. The ``keep`` selected features get rank 1, the last feature dropped
    gets rank 2, the one before it rank 3, and so on.
    """
    if keep < 1:
        raise ValueError("At least one feature must be kept")
    problem = LinearProblem(training)
    ranking = dict.fromkeys(training.features, 1)
    remaining = list(training.features)
    while len(remaining) > keep:
        dropped = max(_find_least_important(problem, remaining))
        ranking[dropped] = len(remaining) - keep + 1
        remaining.remove(dropped)
    return ranking


def _find_least_important(problem: LinearProblem, features: list[str]) -> list[str]:
    """Return the least important features, skipping the fit if any must have zero weights."""
    if zero_weight_features := [name for name in features if problem.cannot_use(name)]:
        return zero_weight_features
    model, _ = problem.fit(features, LinearSettings())
    importances = np.square(model.weights).sum(axis=0)
    return [
        name
        for name, imp in zip(features, importances)
        if math.isclose(imp, importances.min())
    ]
