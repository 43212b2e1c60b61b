"""Jobs that evaluate models using the predicted probabilities in ``score_log``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, date_format, to_date, trunc

from caseloom.functions import predictions
from caseloom.operators import metrics, roc
from caseloom.operators.joins import look_up
from caseloom.session import materialize, resolve_output_dir, scratch_scope
from caseloom.sources.stored import KeyedTable, publish_table, publish_values
from caseloom.sources.tables import read_table
from caseloom.vocabulary import PROBABILITY_COLUMNS, REVIEW_THRESHOLD

BY_MODEL = ["model_name"]


def _deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate scores. Rows with the same ID are identical, so a hash aggregate is enough."""
    return scores.select(
        "score_id", "model_name", *columns, *PROBABILITY_COLUMNS
    ).distinct()


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the deduplicated scores that have valid probabilities and a valid label."""
    scores = read_table(spark, data_dir, "score_log")
    valid_scores = scores.filter(
        predictions.has_valid_probabilities() & predictions.has_valid_label()
    )
    return _deduplicate_scores(valid_scores, "label", *columns).drop("score_id")


def prediction_confidence(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return the predicted severity, confidence and review flag for each valid score."""
    valid_scores = read_table(spark, data_dir, "score_log").filter(
        predictions.has_valid_probabilities()
    )
    prediction_columns = predictions.prediction_columns(threshold)
    return _deduplicate_scores(valid_scores, "report_id").select(
        "score_id", "model_name", "report_id", *prediction_columns
    )


def review_rate(
    spark: SparkSession, data_dir: str, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute each model's manual review rate and number of failed scores."""
    return metrics.compute_review_load(
        _deduplicate_scores(read_table(spark, data_dir, "score_log")),
        BY_MODEL,
        threshold,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 3x3 confusion matrix, one row per cell, including zero counts."""
    return metrics.explode_confusion_matrices(
        metrics.confusion(_load_labelled_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, their averages, and accuracy."""
    return metrics.class_report(
        metrics.confusion(_load_labelled_scores(spark, data_dir), BY_MODEL), BY_MODEL
    )


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest AUC per model and severity, plus each model's macro AUC."""
    aucs = roc.compute_auc_per_class(_load_labelled_scores(spark, data_dir), BY_MODEL)
    return aucs.withColumn(
        "macro_auc", roc.macro_auc(over=Window.partitionBy(BY_MODEL))
    )


def approx_auc(
    spark: SparkSession, data_dir: str, tolerance: float = roc.AUC_TOLERANCE
) -> DataFrame:
    """Estimate the AUC per model and severity to within ``tolerance``, without sorting the log."""
    estimates = roc.approximate_auc(
        _load_labelled_scores(spark, data_dir), BY_MODEL, tolerance
    )
    return estimates.withColumnRenamed("auc", "approx_auc")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model and severity, one point per distinct probability."""
    return roc.roc_points(_load_labelled_scores(spark, data_dir), BY_MODEL)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed frequency in ten bins per model and severity."""
    return metrics.compute_calibration_bins(
        _load_labelled_scores(spark, data_dir), BY_MODEL
    )


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score (mean squared error of the probability) per model and severity."""
    return metrics.brier_scores(_load_labelled_scores(spark, data_dir), BY_MODEL)


def abstain_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between coverage and macro F1 for review thresholds from 0.4 to 0.9."""
    return metrics.abstain_sweep(_load_labelled_scores(spark, data_dir), BY_MODEL)


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models on eight metrics, then write a CSV table and the best model's name."""
    output_path = resolve_output_dir(spark, output_dir)
    model_metrics = metrics.compute_headline_metrics(
        materialize(_load_labelled_scores(spark, data_dir)), BY_MODEL
    )
    comparison = metrics.with_best_flag(model_metrics.drop("confusion"))
    publish_table(comparison, f"{output_path}/comparison", "csv")
    if best_model := comparison.filter("is_best").first():
        publish_values(
            spark, f"{output_path}/best_model", {"model_name": best_model.model_name}
        )
    return comparison


def track_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Upsert metrics into a persistent table, one run per model and month, and return the table.

    Processes ``months`` (e.g. 2026-01), or all months by default. A stored run is recomputed only
    if its score count has changed, as happens while a month is in progress, so a rerun on the same
    scores writes nothing. Undefined metrics are omitted from the result.
    """
    run_keys = ["model_name", "run_month"]
    table = KeyedTable(spark, resolve_output_dir(spark, output_dir), run_keys)
    month = trunc(to_date("scored_at"), "month")
    scores = (
        _load_labelled_scores(spark, data_dir, "scored_at")
        .withColumn("run_month", month)
        .drop("scored_at")
    )
    if months:
        scores = scores.filter(date_format("run_month", "yyyy-MM").isin(*months))
    changed_runs = scores.groupBy(run_keys).agg(count("*").alias("n_scores"))
    if table.versions():
        changed_runs = changed_runs.join(
            table.read(), [*run_keys, "n_scores"], "left_anti"
        )

    with scratch_scope(spark):
        changed_runs = materialize(changed_runs)
        if not (table.versions() and changed_runs.isEmpty()):
            changed_run_scores = materialize(
                look_up(scores, changed_runs, run_keys, PROBABILITY_COLUMNS[0], "inner")
            )
            table.upsert(
                metrics.compute_headline_metrics(
                    changed_run_scores, [*run_keys, "n_scores"]
                ),
                "runs",
            )
    unpivoted_metrics = table.read().unpivot(
        run_keys, metrics.HEADLINE_METRICS, "metric", "value"
    )
    return unpivoted_metrics.filter("value IS NOT NULL")
