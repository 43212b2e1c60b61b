"""Model monitoring jobs over the stream of prediction scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, to_date, window

from caseloom.functions import predictions
from caseloom.functions.confusion import (
    ConfusionMetrics,
    confusion_index,
    build_confusion_matrix,
)
from caseloom.operators.metrics import compute_review_load
from caseloom.streaming.job import StreamJob, deduplicate_stream, create_upsert_job
from caseloom.vocabulary import PROBABILITY_COLUMNS, QUALITY_GATE, REVIEW_THRESHOLD


def monitor_daily_review_load(
    scores: DataFrame, folder: str, threshold: float = REVIEW_THRESHOLD
) -> StreamJob:
    """Track the total score count and the count routed to human review, per model and day."""
    valid_scores = scores.filter(predictions.has_valid_probabilities()).select(
        "score_id",
        "model_name",
        to_date("scored_at").alias("scored_on"),
        *PROBABILITY_COLUMNS
    )
    group_keys = ["model_name", "scored_on"]
    review_load = compute_review_load(
        deduplicate_stream(valid_scores, "score_id"), group_keys, threshold
    )
    return create_upsert_job(review_load.drop("n_failed"), folder, group_keys)


def monitor_weekly_quality(
    scores: DataFrame, folder: str, min_f1: float = QUALITY_GATE
) -> StreamJob:
    """Track per-model accuracy and macro F1 in 7-day sliding windows; flag F1 below ``min_f1``."""
    labelled_scores = scores.filter(
        predictions.has_valid_probabilities() & predictions.has_valid_label()
    ).select("score_id", "model_name", "scored_at", confusion_index().alias("cell"))
    metrics = ConfusionMetrics()
    weekly_metrics = (
        deduplicate_stream(labelled_scores, "score_id")
        .groupBy("model_name", window("scored_at", "7 days", "1 day"))
        .agg(build_confusion_matrix(col("cell")).alias("confusion"))
        .select(
            "model_name",
            to_date("window.start").alias("window_start"),
            metrics.total.alias("n"),
            metrics.accuracy.alias("accuracy"),
            metrics.f1_macro.alias("f1_macro"),
        )
        .withColumn("below_gate", bround("f1_macro", 4) < min_f1)
    )
    return create_upsert_job(weekly_metrics, folder, ["model_name", "window_start"])
