"""Classification metrics, computed for any number of models at once.

``scores`` must have the probability columns and, except in ``compute_review_load``, a valid
``label``. ``group_cols`` lists the grouping columns. Every metric uses partial aggregation into a
bounded number of rows per group, so it scales to groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    stack,
    try_divide,
)

from caseloom.functions import predictions
from caseloom.functions.codes import severity_name
from caseloom.functions.confusion import (
    ConfusionMetrics,
    confusion_index,
    build_confusion_matrix,
)
from caseloom.operators.roc import compute_auc_per_class, macro_auc, explode_one_vs_rest
from caseloom.session import materialize
from caseloom.vocabulary import (
    N_CLASSES,
    PROBABILITY_COLUMNS,
    REVIEW_THRESHOLD,
    SEVERE,
    SEVERITIES,
)

ABSTAIN_THRESHOLDS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
CALIBRATION_BINS = 10

HEADLINE_METRICS = (
    "f1_macro",
    "f1_weighted",
    "precision_macro",
    "recall_macro",
    "f1_mild",
    "f1_moderate",
    "f1_severe",
    "auc_roc",
)


def confusion(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group, with its confusion matrix in the ``confusion`` column."""
    indexed = scores.withColumn("cell", confusion_index())
    return indexed.groupBy(*group_cols).agg(
        build_confusion_matrix(col("cell")).alias("confusion")
    )


def explode_confusion_matrices(
    matrices: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Explode each matrix into nine rows of counts by ``actual`` and ``predicted`` severity."""
    cell = col("cell")
    return matrices.select(
        *group_cols, posexplode("confusion").alias("cell", "n")
    ).select(
        *group_cols,
        severity_name((cell / N_CLASSES).cast("int")).alias("actual"),
        severity_name(cell % N_CLASSES).alias("predicted"),
        "n",
    )


def class_report(matrices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    metrics = ConfusionMetrics()
    measures = (metrics.precision, metrics.recall, metrics.f1)
    per_class = zip(*measures, metrics.support)
    report_rows = {
        **dict(zip(SEVERITIES, per_class)),
        "macro avg": [*map(metrics.macro, measures), metrics.total],
        "weighted avg": [*map(metrics.weighted, measures), metrics.total],
        "accuracy": [*(metrics.accuracy for _ in measures), metrics.total],
    }
    cells = (
        cell for item, values in report_rows.items() for cell in (lit(item), *values)
    )
    report = stack(lit(len(report_rows)), *cells)
    return matrices.select(
        *group_cols, report.alias("item", "precision", "recall", "f1", "support")
    )


def compute_headline_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``confusion`` and HEADLINE_METRICS per group, rounded half to even to 4 decimals."""
    metrics = ConfusionMetrics()
    values = [
        metrics.f1_macro,
        metrics.weighted(metrics.f1),
        metrics.macro(metrics.precision),
        metrics.macro(metrics.recall),
        *metrics.f1,
        col("macro_auc"),
    ]
    aucs = (
        compute_auc_per_class(scores, group_cols)
        .groupBy(*group_cols)
        .agg(macro_auc().alias("macro_auc"))
    )
    return (
        confusion(scores, group_cols)
        .join(aucs, list(group_cols))
        .select(
            *group_cols,
            "confusion",
            *(
                bround(value, 4).alias(name)
                for name, value in zip(HEADLINE_METRICS, values)
            ),
        )
    )


def with_best_flag(model_metrics: DataFrame) -> DataFrame:
    """Given one row per model, flag the highest ``f1_macro``, breaking ties by model name."""
    materialized = materialize(model_metrics)
    best = materialized.orderBy(desc("f1_macro"), "model_name").first()
    return materialized.withColumn(
        "is_best", col("model_name") == (best.model_name if best else None)
    )


def brier_scores(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each class's Brier score: the mean squared error of its predicted probability."""
    return (
        explode_one_vs_rest(scores, group_cols)
        .groupBy(*group_cols, "class_name")
        .agg(
            count("*").alias("n"), expr("avg(pow(probability - positive, 2)) AS brier")
        )
    )


def compute_calibration_bins(
    scores: DataFrame, group_cols: Sequence[str], n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted probability with observed frequency in equal-width, right-closed bins."""
    bin_index_sql = " + ".join(
        f"int(probability > {k / n_bins!r}D)" for k in range(1, n_bins)
    )
    return (
        explode_one_vs_rest(scores, group_cols)
        .groupBy(*group_cols, "class_name", expr(bin_index_sql).alias("bin"))
        .agg(
            count("*").alias("n"),
            avg("probability").alias("mean_predicted"),
            avg("positive").alias("fraction_positive"),
        )
    )


def abstain_sweep(
    scores: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float] = ABSTAIN_THRESHOLDS,
) -> DataFrame:
    """Compute coverage and macro F1 when the model abstains below each confidence threshold.

    Scores are aggregated once by the number of thresholds they meet; only the resulting counts
    are exploded per threshold.
    """
    sorted_thresholds = sorted(map(float, thresholds))
    confidence = predictions.confidence()
    n_reached = sum(
        (confidence >= threshold).cast("int") for threshold in sorted_thresholds
    )
    n_predicted = expr("if(step < n_reached, count, 0)")
    metrics = ConfusionMetrics()
    return (
        scores.groupBy(
            *group_cols, confusion_index().alias("cell"), n_reached.alias("n_reached")
        )
        .count()
        .select("*", posexplode(lit(sorted_thresholds)).alias("step", "threshold"))
        .groupBy(*group_cols, "threshold")
        .agg(
            build_confusion_matrix(col("cell"), n_predicted).alias("confusion"),
            F.sum("count").alias("n"),
        )
        .select(
            *group_cols,
            "threshold",
            metrics.total.alias("n_predicted"),
            (col("n") - metrics.total).alias("n_abstained"),
            bround(metrics.total * 100 / col("n"), 1).alias("coverage_pct"),
            bround(metrics.f1_macro, 4).alias("f1_macro"),
        )
    )


def compute_review_load(
    scores: DataFrame,
    group_cols: Sequence[Column | str],
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Count the scores that are valid, failed and flagged for human review. Supports streaming."""
    is_valid = predictions.has_valid_probabilities()
    return (
        scores.groupBy(*group_cols)
        .agg(
            count_if(is_valid).alias("n_scored"),
            (count("*") - count_if(is_valid)).alias("n_failed"),
            count_if(is_valid & predictions.needs_review(threshold)).alias("n_review"),
        )
        .withColumn("review_pct", expr("try_divide(100 * n_review, n_scored)"))
    )


def compute_subgroup_metrics(scores: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute metrics and review load for each value (``code``) of each ``dimensions`` column."""
    metrics = ConfusionMetrics()
    return (
        scores.select(*dimensions, "label", *PROBABILITY_COLUMNS)
        .withColumns({"cell": confusion_index(), "review": predictions.needs_review()})
        .unpivot(["cell", "review"], list(dimensions), "dimension", "code")
        .groupBy("dimension", "code")
        .agg(
            build_confusion_matrix(col("cell")).alias("confusion"),
            count_if("review").alias("n_review"),
        )
        .select(
            "dimension",
            "code",
            metrics.total.alias("n_cases"),
            "n_review",
            metrics.accuracy.alias("accuracy"),
            metrics.f1_macro.alias("f1_macro"),
            try_divide(metrics.hits[SEVERE], metrics.support[SEVERE]).alias(
                "severe_recall"
            ),
        )
    )
