"""One-vs-rest ROC curves and AUC for each severity class.

``scores`` must contain a valid ``label`` and the probability columns. ``group_cols`` lists the
non-null columns that identify each model's scores. No curve is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, floor, when

from caseloom.operators.running import with_quantile_slices, with_running_totals
from caseloom.session import materialize
from caseloom.vocabulary import N_CLASSES, PROBABILITY_COLUMNS, SEVERITIES

AUC_TOLERANCE = 0.005

# Histogram resolution. Odds are bounded to [1e-17, 1e17], so a curve has about 20,000 bins.
_BINS_PER_LOG_ODDS = 256


def explode_one_vs_rest(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode each score into three rows of ``class_name``, ``probability``, ``positive`` (0/1)."""
    class_structs = ", ".join(
        f"struct('{name}' AS class_name, {column} AS probability, int(label = {k}) AS positive)"
        for k, (name, column) in enumerate(zip(SEVERITIES, PROBABILITY_COLUMNS))
    )
    return scores.selectExpr(*group_cols, f"inline(array({class_structs}))")


def _count_outcomes() -> list[Column]:
    return [expr("sum(positive) AS positives"), expr("sum(1 - positive) AS negatives")]


def _count_by_threshold(
    binary_scores: DataFrame, curve_keys: Sequence[str]
) -> DataFrame:
    """Count outcomes at each distinct probability, and cumulatively at or above it."""
    counts = materialize(
        binary_scores.groupBy(*curve_keys, "probability").agg(*_count_outcomes())
    )
    return with_running_totals(
        with_quantile_slices(counts, "probability"),
        curve_keys,
        [desc("probability")],
        {"true_positives": col("positives"), "false_positives": col("negatives")},
        -col("slice_no").cast("int"),
    ).drop("slice_no")


def _compute_auc(
    counts: DataFrame, curve_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    concordant = "sum(negatives * (true_positives - positives / 2D))"
    return counts.groupBy(*curve_keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        expr(
            f"try_divide({concordant}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
        *extra_aggs,
    )


def roc_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all points of each ROC curve, including the origin with a null ``threshold``."""
    curve_keys = [*group_cols, "class_name"]
    point = (
        "struct(probability AS threshold, true_positives AS tp, false_positives AS fp)"
    )
    origin = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    is_first = "true_positives = positives AND false_positives = negatives"
    return (
        _count_by_threshold(explode_one_vs_rest(scores, group_cols), curve_keys)
        .selectExpr(
            "*", f"inline(if({is_first}, array({origin}, {point}), array({point})))"
        )
        .selectExpr(
            *curve_keys,
            "threshold",
            "tp AS true_positives",
            "fp AS false_positives",
            "try_divide(tp, true_positives_total) AS tpr",
            "try_divide(fp, false_positives_total) AS fpr",
        )
    )


def compute_auc_per_class(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` per class; null if the class has no positives or no negatives."""
    keys = [*group_cols, "class_name"]
    return _compute_auc(
        _count_by_threshold(explode_one_vs_rest(scores, group_cols), keys), keys
    )


def macro_auc(over: WindowSpec | None = None) -> Column:
    """Return a model's mean ``auc`` as an aggregate or window expression; null if any is null."""
    n_non_null, mean = (
        fn("auc").over(over) if over else fn("auc") for fn in (count, avg)
    )
    return when(n_non_null == N_CLASSES, mean)


def approximate_auc(
    scores: DataFrame, group_cols: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate ``compute_auc_per_class`` within ``tolerance``, using a histogram to skip a sort.

    Only pairs in the same bin can be misranked, which gives each curve a guaranteed error bound.
    Curves whose scores cluster so tightly that the bound exceeds ``tolerance`` fall back to the
    exact computation.
    """
    keys = [*group_cols, "class_name"]
    binary_scores = explode_one_vs_rest(scores, group_cols)
    log_odds = expr("ln((probability + 1E-17) / (1 - probability + 1E-17))")
    histogram = binary_scores.groupBy(
        *keys, floor(log_odds * _BINS_PER_LOG_ODDS).alias("cell")
    )
    cumulative_window = Window.partitionBy(keys).orderBy(desc("cell"))
    bin_counts = histogram.agg(
        *_count_outcomes(), expr("min(probability) < max(probability) AS is_mixed")
    ).withColumn("true_positives", F.sum("positives").over(cumulative_window))

    error_bound = expr(
        "sum(if(is_mixed, double(positives) * negatives / 2, 0D)) AS doubt"
    )
    estimates = materialize(_compute_auc(bin_counts, keys, error_bound))
    in_tolerance = col("doubt") <= col("n_positive") * tolerance * col("n_negative")
    accepted = estimates.filter(in_tolerance).drop("doubt")
    rejected = estimates.filter(~in_tolerance)
    if rejected.isEmpty():
        return accepted
    exact_counts = _count_by_threshold(binary_scores.join(rejected, keys, "semi"), keys)
    return accepted.unionByName(_compute_auc(exact_counts, keys))
