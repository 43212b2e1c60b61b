"""Confusion matrix aggregation and the classification metrics derived from it.

The matrix is a flat array of nine counts, indexed by ``3 * actual + predicted``. It is computed
with partial aggregation, so any number of predictions reduces to one small row per group.
"""

from collections.abc import Iterable
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    signum,
    try_divide,
    when,
)

from caseloom.functions.predictions import predicted_class
from caseloom.vocabulary import N_CLASSES

_CLASSES = range(N_CLASSES)


def confusion_index() -> Column:
    """Return a row's flat matrix index, computed from its label and class probabilities."""
    return col("label") * N_CLASSES + predicted_class()


def build_confusion_matrix(index: Column, weight: Column | int = 1) -> Column:
    """Aggregate ``confusion_index`` values into a confusion matrix."""
    cells = range(N_CLASSES**2)
    return array(*(F.sum(when(index == cell, weight).otherwise(0)) for cell in cells))


class ConfusionMetrics:
    """Classification metrics computed from a confusion matrix column.

    Per-class metrics are lists with one column per class. Undefined metrics evaluate to 0.
    """

    def __init__(self, matrix_col: str = "confusion"):
        cells = [expr(f"{matrix_col}[{cell}]") for cell in range(N_CLASSES**2)]
        self.hits = [cells[k * N_CLASSES + k] for k in _CLASSES]
        self.support = [
            _sum(cells[k * N_CLASSES : (k + 1) * N_CLASSES]) for k in _CLASSES
        ]
        self.predicted = [_sum(cells[k::N_CLASSES]) for k in _CLASSES]
        self.total = _sum(self.support)
        self._mentions = [self.support[k] + self.predicted[k] for k in _CLASSES]

    @cached_property
    def precision(self) -> list[Column]:
        return [_safe_divide(self.hits[k], self.predicted[k]) for k in _CLASSES]

    @cached_property
    def recall(self) -> list[Column]:
        return [_safe_divide(self.hits[k], self.support[k]) for k in _CLASSES]

    @cached_property
    def f1(self) -> list[Column]:
        return [_safe_divide(self.hits[k] * 2, self._mentions[k]) for k in _CLASSES]

    @cached_property
    def accuracy(self) -> Column:
        return _safe_divide(_sum(self.hits), self.total)

    @cached_property
    def f1_macro(self) -> Column:
        return self.macro(self.f1)

    def macro(self, per_class: list[Column]) -> Column:
        """Return the unweighted mean over the classes present in the labels or predictions."""
        return _safe_divide(_sum(per_class), _sum(map(signum, self._mentions)))

    def weighted(self, per_class: list[Column]) -> Column:
        """Return the mean weighted by class support."""
        return _safe_divide(
            _sum(per_class[k] * self.support[k] for k in _CLASSES), self.total
        )


def _sum(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
