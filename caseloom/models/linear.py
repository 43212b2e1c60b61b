"""Multinomial logistic regression, trained with Spark ML and scored with column expressions."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from caseloom.functions.codes import index_of
from caseloom.functions.literals import sql_double
from caseloom.models.training_set import TrainingSet
from caseloom.models.trials import Trial
from caseloom.operators.features import (
    Scaling,
    count_classes,
    model_input_sql,
    get_class_weight,
)
from caseloom.operators.splits import N_FOLDS
from caseloom.session import run_concurrently
from caseloom.sources.stored import read_json, write_json
from caseloom.vocabulary import MILD, N_CLASSES, PROBABILITY_COLUMNS

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearSettings:
    """Logistic regression hyperparameters.

    The objective is the summed cross-entropy plus an L2 penalty of ``sum(weights**2) / (2 * C)``.
    """

    C: float = 1.0
    max_iter: int = 1000


@dataclass(frozen=True)
class LinearModel:
    """A fitted multinomial logistic regression model.

    Each class's logit is its intercept plus the sum of ``weight * (value - center) / spread`` over
    the features. ``weights[k]`` holds the coefficients of class ``k``. A class whose intercept is
    None is never predicted, and a spread of 0 is treated as 1.
    """

    features: list[str]
    centers: list[float]
    spreads: list[float]
    weights: list[list[float]]
    intercepts: list[float | None]

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add class probability columns, computed as the softmax of the logits."""
        logits = (expr(self._score_sql(k)) for k in range(N_CLASSES))
        max_sql = f"greatest({', '.join(PROBABILITY_COLUMNS)})"
        sum_sql = " + ".join(PROBABILITY_COLUMNS)
        return (
            df.withColumns(dict(zip(PROBABILITY_COLUMNS, logits)))
            .withColumns(
                {name: expr(f"exp({name} - {max_sql})") for name in PROBABILITY_COLUMNS}
            )
            .withColumns(
                {name: expr(f"{name} / ({sum_sql})") for name in PROBABILITY_COLUMNS}
            )
        )

    def _score_sql(self, k: int) -> str:
        terms = [
            sql_double(-math.inf if self.intercepts[k] is None else self.intercepts[k])
        ]
        for i, name in enumerate(self.features):
            slope = sql_double(self.weights[k][i] / (self.spreads[i] or 1))
            terms.append(
                f"{slope} * ({model_input_sql(name)} - {sql_double(self.centers[i])})"
            )
        return " + ".join(terms)

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        return cls(**read_json(spark, f"{folder}/weights.json"))


class LinearProblem:
    """Training data, standardised once with its own unweighted statistics and reused across fits."""

    def __init__(self, training: TrainingSet, condition: str = "true"):
        df = training.rows.filter(condition)
        class_counts = count_classes(df, "label")
        self._classes = [k for k, count in enumerate(class_counts) if count] or [MILD]
        self._total_weight = float(np.dot(class_counts, training.class_weights))
        self._scaling = Scaling.fit(df, training.features)
        self._rows = self._scaling.apply(df).withColumns(
            {
                "weight": get_class_weight(col("label"), training.class_weights),
                "target": index_of(col("label"), self._classes),
            }
        )

    def cannot_use(self, feature: str) -> bool:
        """Return whether the feature's weights must be 0 because it or the label is constant."""
        return feature in self._scaling.constant or len(self._classes) == 1

    def fit(
        self, features: Sequence[str], settings: LinearSettings
    ) -> tuple[LinearModel, int]:
        """Fit a model on ``features`` and return it with its iteration count."""
        weights = np.zeros((N_CLASSES, len(features)))
        intercepts = dict.fromkeys(self._classes, 0.0)
        n_iterations = 0
        if len(self._classes) > 1:
            spark_model = LogisticRegression(
                family="multinomial",
                labelCol="target",
                weightCol="weight",
                # Spark averages the loss over the total sample weight; C assumes a summed loss.
                regParam=1 / (settings.C * self._total_weight),
                standardization=False,
                maxIter=settings.max_iter,
                tol=_TOLERANCE,
            ).fit(self._examples(features))
            weights[self._classes] = spark_model.coefficientMatrix.toArray()
            intercepts = dict(
                zip(self._classes, spark_model.interceptVector.toArray().tolist())
            )
            n_iterations = spark_model.summary.totalIterations
        model = LinearModel(
            features=list(features),
            centers=[self._scaling.centers[name] or 0.0 for name in features],
            spreads=[self._scaling.spreads[name] or 1.0 for name in features],
            weights=weights.tolist(),
            intercepts=[intercepts.get(k) for k in range(N_CLASSES)],
        )
        return model, n_iterations

    def _examples(self, features: Sequence[str]) -> DataFrame:
        """Deduplicate rows, summing their weights, and assemble the feature vectors.

        Every iteration rescans the data, so fewer rows make the fit cheaper.
        """
        deduped_df = self._rows.groupBy(*features, "target").agg(
            F.sum("weight").alias("weight")
        )
        return deduped_df.withColumn("features", array_to_vector(array(*features)))


def fit(training: TrainingSet, settings: LinearSettings) -> LinearModel:
    return LinearProblem(training).fit(training.features, settings)[0]


def validate(
    training: TrainingSet, candidates: Sequence[LinearSettings], folds: str
) -> list[list[Trial]]:
    """Cross-validate on the ``folds`` column and return trials indexed by candidate and fold."""
    spark = training.rows.sparkSession

    def sweep_max_iter(problem: LinearProblem, fold: int, c_value: float) -> dict:
        """Run the trials for one fold and value of ``C``, from the highest ``max_iter`` down.

        A fit that converges before reaching a lower ``max_iter`` is reused for that candidate.
        """
        matching = {candidate for candidate in candidates if candidate.C == c_value}
        pending = sorted(matching, key=lambda settings: settings.max_iter)
        trials = {}

        def fit_next_group(group: list[LinearSettings]) -> LinearModel:
            group.append(pending.pop())
            model, n_iterations = problem.fit(training.features, group[0])
            while pending and pending[-1].max_iter > n_iterations:
                group.append(pending.pop())
            return model

        while pending:
            group: list[LinearSettings] = []
            trial = Trial.run(
                partial(fit_next_group, group),
                training.rows.filter(f"{folds} = {fold}"),
            )
            trials |= {
                (candidate, fold): trial.shared_by(len(group)) for candidate in group
            }
        return trials

    fold_numbers = range(N_FOLDS[folds])
    problems = run_concurrently(
        spark,
        [
            partial(LinearProblem, training, f"{folds} != {fold}")
            for fold in fold_numbers
        ],
    )
    tasks = [
        partial(sweep_max_iter, problems[fold], fold, c_value)
        for c_value in {candidate.C for candidate in candidates}
        for fold in fold_numbers
    ]
    all_trials = {
        key: trial
        for result in run_concurrently(spark, tasks)
        for key, trial in result.items()
    }
    return [
        [all_trials[candidate, fold] for fold in fold_numbers]
        for candidate in candidates
    ]
