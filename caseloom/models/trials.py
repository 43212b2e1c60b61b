"""A single fit in a hyperparameter search or cross-validation, evaluated on its holdout fold."""

from collections.abc import Callable
from time import perf_counter
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from caseloom.operators import metrics


class Scorer(Protocol):
    def with_probabilities(self, rows: DataFrame) -> DataFrame: ...


class Trial(NamedTuple):
    confusion: list[int]
    fit_seconds: float
    score_seconds: float

    @classmethod
    def run(cls, fit: Callable[[], Scorer], holdout_df: DataFrame) -> "Trial":
        fit_start = perf_counter()
        model = fit()
        fit_end = perf_counter()
        counts = metrics.confusion(model.with_probabilities(holdout_df), []).first()[0]
        return cls(
            [count or 0 for count in counts],
            fit_end - fit_start,
            perf_counter() - fit_end,
        )

    def shared_by(self, n_candidates: int) -> "Trial":
        """Return a copy with the timings divided evenly among ``n_candidates``."""
        timings = self.fit_seconds / n_candidates, self.score_seconds / n_candidates
        return Trial(self.confusion, *timings)
