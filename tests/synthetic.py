"""Small random training sets whose label depends on a few known features."""

import numpy as np
import pyarrow as pa

from caseloom.models.training_set import TrainingSet
from caseloom.session import materialize

USED_FEATURES = (
    "age",
    "symptom_count",
    "gender_encoded",
    "has_comorbidity",
    "has_prior_reaction",
)


def generate_cases(n_cases: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate a ``USED_FEATURES`` matrix and a label per case. The last feature is constant."""
    rng = np.random.default_rng(seed)
    inputs = rng.integers(0, [25, 6, 3, 2, 1], (n_cases, len(USED_FEATURES))) * [
        4.0,
        1,
        1,
        1,
        1,
    ]
    risk = (
        inputs[:, 0] / 40
        + inputs[:, 1] / 3
        + inputs[:, 3]
        + rng.normal(0, 0.6, n_cases)
    )
    return inputs, np.digitize(risk, [2.4, 3.1])


def assign_tuning_folds(n_cases: int) -> np.ndarray:
    return np.arange(n_cases) % 3


def build_training_set(spark, inputs: np.ndarray, labels: np.ndarray) -> TrainingSet:
    columns = dict(
        zip(USED_FEATURES, inputs.T),
        label=np.int32(labels),
        tuning_fold=assign_tuning_folds(len(labels)),
    )
    df = materialize(spark.createDataFrame(pa.table(columns)).coalesce(2))
    return TrainingSet(
        df, tuple(np.bincount(labels, minlength=3).tolist()), USED_FEATURES
    )


def confusion(labels: np.ndarray, probabilities: np.ndarray) -> list[int]:
    return np.bincount(labels * 3 + probabilities.argmax(axis=1), minlength=9).tolist()
