"""Measure feature drift from a baseline with the population stability index (PSI)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, ln, try_divide

from caseloom.operators.information import build_decile_bin_exprs
from caseloom.operators.joins import look_up
from caseloom.session import materialize
from caseloom.vocabulary import FEATURES, MEASURES

# Lower bound on a bin's proportion, to avoid log(0) for empty bins.
MIN_SHARE = 0.0001

# Round measures so that floating-point error from unit conversion cannot change a value's bin.
_DECIMALS = 9


def _round_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.round(name, _DECIMALS) for name in MEASURES})


def compute_psi(
    baseline_df: DataFrame, current_df: DataFrame, period: str
) -> DataFrame:
    """Return ``n_baseline``, ``n_later`` and ``psi`` per feature and ``period`` of ``current_df``.

    Measures are binned at the baseline's deciles. Other features get one bin per value, including
    null. Both inputs are aggregated to bin counts map-side. An empty baseline returns no rows.
    """
    baseline_df = materialize(_round_measures(baseline_df).select(*FEATURES))
    n_baseline = baseline_df.count()
    bin_exprs = {name: name for name in FEATURES} | build_decile_bin_exprs(
        baseline_df, FEATURES, n_baseline
    )

    def count_bins(df: DataFrame, *group_columns: str) -> DataFrame:
        exprs = (
            f"coalesce(double({bin_exprs[name]}), double('NaN')) AS {name}"
            for name in FEATURES
        )
        long_df = df.selectExpr(*group_columns, *exprs).unpivot(
            list(group_columns), None, "feature", "bin"
        )
        return materialize(long_df.groupBy(*group_columns, "feature", "bin").count())

    expected_df = count_bins(baseline_df).withColumnRenamed("count", "n_expected")
    actual_df = count_bins(_round_measures(current_df), period)
    totals_df = materialize(
        actual_df.groupBy(period, "feature").agg(F.sum("count").alias("n_later"))
    )
    group_keys = [period, "feature", "n_later"]
    with_totals_df = look_up(actual_df, totals_df, [period, "feature"], "bin")
    joined_df = with_totals_df.join(
        totals_df.join(expected_df, "feature"), [*group_keys, "bin"], "full"
    )

    expected_share = greatest(try_divide("n_expected", lit(n_baseline)), lit(MIN_SHARE))
    actual_share = greatest(col("count") / col("n_later"), lit(MIN_SHARE))
    return (
        joined_df.groupBy(group_keys)
        .agg(
            F.sum(
                (actual_share - expected_share) * ln(actual_share / expected_share)
            ).alias("psi")
        )
        .selectExpr(period, "feature", f"{n_baseline}L AS n_baseline", "n_later", "psi")
        .filter("n_baseline > 0")
    )
