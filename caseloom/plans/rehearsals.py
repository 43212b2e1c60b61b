"""Smoke runs of the ``training`` grid search jobs, using one of the 216 boosting candidates.

The logistic regression and random forest grids are searched in full, for a total of 85 of the 300
candidates. A smoke run executes every step on the full dataset and writes the same outputs, but
avoids the hours spent tuning boosting. Run one on new data or a new cluster before starting the
full search.
"""

from pyspark.sql import DataFrame, SparkSession

from caseloom.models.families import FULL_GRIDS
from caseloom.plans import training

SUBGRIDS = FULL_GRIDS | {
    "tree_boosting": {
        "n_estimators": (300,),
        "max_depth": (4,),
        "learning_rate": (0.05,),
        "min_child_weight": (5,),
        "gamma": (0.0,),
        "subsample": (0.8,),
    },
}


def tune_and_log_fits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the model families on ``SUBGRIDS`` and log every fit with its timing."""
    return training.tune_and_log_fits(spark, data_dir, output_dir, SUBGRIDS)


def train_and_promote(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Tune on ``SUBGRIDS``, compare the model families on the holdout set, and promote the best."""
    return training.train_and_promote(spark, data_dir, model_dir, SUBGRIDS)


def train_end_to_end(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and promote a model from the quarterly report tables, using ``SUBGRIDS``."""
    return training.train_end_to_end(spark, data_dir, model_dir, SUBGRIDS)


def train_from_files(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and promote a model from a directory of raw extract files, using ``SUBGRIDS``."""
    return training.train_from_files(spark, input_dir, model_dir, SUBGRIDS)


def train_then_score_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train end to end on ``SUBGRIDS``, then triage the clinical notes with the promoted model."""
    return training.train_then_score_notes(
        spark, data_dir, output_dir, model_dir, SUBGRIDS
    )
