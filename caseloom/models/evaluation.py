"""Model evaluation on held-out cases."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseloom.functions.codes import severity_code
from caseloom.models.registry import SeverityModel
from caseloom.models.trees import TreeModel
from caseloom.operators import metrics, roc
from caseloom.session import materialize, run_concurrently, create_small_df
from caseloom.sources.stored import publish_table
from caseloom.vocabulary import PROBABILITY_COLUMNS, SEVERITIES


def score_labelled(model: SeverityModel, cases: DataFrame) -> DataFrame:
    """Score the cases with a known severity, adding the encoded severity as ``label``."""
    labelled_df = cases.filter(col("severity").isin(*SEVERITIES))
    return model.score(labelled_df.withColumn("label", severity_code(col("severity"))))


def evaluate(
    model: SeverityModel, test_cases: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Score the test cases once, then compute each evaluation table and publish it to ``folder``."""
    scores_df = materialize(
        score_labelled(model, test_cases).select("label", *PROBABILITY_COLUMNS)
    )
    confusion_df = metrics.confusion(scores_df, []).filter("confusion[0] IS NOT NULL")

    def build_class_report() -> DataFrame:
        auc_df = roc.compute_auc_per_class(scores_df, [])
        brier_df = metrics.brier_scores(scores_df, [])
        per_class_df = auc_df.join(brier_df, "class_name").selectExpr(
            "class_name AS item", "auc", "brier"
        )
        return metrics.class_report(confusion_df, []).join(per_class_df, "item", "left")

    builders = {
        "class_report": build_class_report,
        "confusion_matrix": lambda: metrics.explode_confusion_matrices(
            confusion_df, []
        ),
        "roc_points": lambda: roc.roc_points(scores_df, []),
        "calibration": lambda: metrics.compute_calibration_bins(scores_df, []),
        "abstain_sweep": lambda: metrics.abstain_sweep(scores_df, []),
    }

    def publish(name: str) -> DataFrame:
        return publish_table(builders[name](), f"{folder}/{name}")

    tables = run_concurrently(
        scores_df.sparkSession, [partial(publish, name) for name in builders]
    )
    return dict(zip(builders, tables))


def build_importance_table(
    spark: SparkSession, models: Iterable[SeverityModel]
) -> DataFrame:
    """Rank each tree model's features by normalised split gain, breaking ties by name."""
    rows = []
    for model in models:
        if isinstance(model.classifier, TreeModel):
            importances = model.classifier.importances()
            ranked = sorted(importances, key=lambda name: (-importances[name], name))
            rows += [
                (model.name, name, importances[name], rank)
                for rank, name in enumerate(ranked, 1)
            ]
    return create_small_df(
        spark, rows, "model_name string, feature string, importance double, rank int"
    )
