"""Training data preparation."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from caseloom.operators.features import (
    compute_class_weights,
    count_classes,
    model_input_sql,
)
from caseloom.operators.splits import N_FOLDS, stratified_folds
from caseloom.session import materialize
from caseloom.vocabulary import FEATURES, N_CLASSES

# A fit scans the data hundreds of times, so tasks need enough rows to offset scheduling overhead.
MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data: features as doubles (nulls as 0), ``label`` and optional folds."""

    rows: DataFrame
    class_counts: tuple[int, ...]
    features: tuple[str, ...] = FEATURES
    class_weights: tuple[float, ...] = (1.0,) * N_CLASSES

    @classmethod
    def of(cls, features_df: DataFrame, with_folds: bool = False) -> "TrainingSet":
        """Build a training set from a feature table, excluding test and unlabelled rows.

        Spark ML samples by row position, so the data is partitioned and sorted by ``report_id``
        to make training deterministic regardless of input order.
        """
        train_df = features_df.filter("NOT is_test AND severity_encoded IS NOT NULL")
        class_counts = tuple(count_classes(train_df, "severity_encoded"))
        if not any(class_counts):
            raise ValueError("There are no labelled training cases")
        if with_folds:
            train_df = stratified_folds(train_df, "severity_encoded")
        max_partitions = int(
            train_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(1 + sum(class_counts) // MIN_ROWS_PER_TASK, max_partitions)
        sorted_df = train_df.repartition(
            n_partitions, "report_id"
        ).sortWithinPartitions("report_id")
        input_df = sorted_df.selectExpr(
            *(f"{model_input_sql(name)} AS {name}" for name in FEATURES),
            "severity_encoded AS label",
            *(N_FOLDS if with_folds else ()),
        )
        return cls(materialize(input_df), class_counts)

    def balanced(self) -> "TrainingSet":
        """Return a copy with balanced class weights, giving every class the same total weight."""
        return replace(
            self, class_weights=tuple(compute_class_weights(self.class_counts))
        )

    def using(self, features: Sequence[str]) -> "TrainingSet":
        return replace(self, features=tuple(features))
