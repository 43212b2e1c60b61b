"""Per-product aggregates: severity profiles, top reactions and disproportionality signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    least,
    lit,
    row_number,
    sqrt,
    when,
)

from caseloom.functions.codes import SEVERE_OUTCOMES
from caseloom.operators.joins import look_up
from caseloom.operators.pairs import (
    WIDE_REPORT_THRESHOLD,
    ReportMentions,
    select_distinct_names,
)
from caseloom.session import materialize, materialize_with_cleanup
from caseloom.vocabulary import SEVERITIES

# The conventional minimum report count for a signal, and the z-score of a 95% confidence interval.
MIN_SIGNAL_REPORTS = 3
_Z_SCORE_95 = 1.96


def count_severities() -> list[Column]:
    """Return the ``n_mild``, ``n_moderate`` and ``n_severe`` aggregates over ``severity_rank``."""
    return [
        expr(f"count_if(severity_rank = {rank}) AS n_{name.lower()}")
        for rank, name in enumerate(SEVERITIES)
    ]


def build_severity_profiles(severities: DataFrame, drug: DataFrame) -> DataFrame:
    """Count each product's cases by severity. A case counts once per distinct product."""
    products = select_distinct_names(drug, "drugname", "drug_name")
    return (
        look_up(products, materialize(severities), "report_id", "drug_name", "inner")
        .groupBy("drug_name")
        .agg(count("*").alias("n_cases"), *count_severities())
        .withColumn("severe_share", expr("n_severe / n_cases"))
    )


def _rank_within_group(group_col: str) -> Column:
    """Rank reactions by report count within each group.

    Spark applies a top-N filter on this rank within each task before the shuffle.
    """
    frequency_window = Window.partitionBy(group_col).orderBy(
        desc("n_reports"), "adverse_event"
    )
    return row_number().over(frequency_window).alias("rank")


def get_top_reactions(
    drug: DataFrame,
    reac: DataFrame,
    outc: DataFrame,
    top: int = 5,
    wide_report: int = WIDE_REPORT_THRESHOLD,
) -> DataFrame:
    """Return each product's exact ``top`` reactions by report count, breaking ties by name."""

    def filter_top_pairs(pairs: DataFrame, group_col: str) -> DataFrame:
        return (
            pairs.select("*", _rank_within_group(group_col))
            .filter(col("rank") <= top)
            .drop("rank")
        )

    def rank_reactions() -> DataFrame:
        severe_outcomes = outc.filter(col("outc_cod").isin(*SEVERE_OUTCOMES))
        mentions = ReportMentions(
            drug,
            reac,
            severe_outcomes.selectExpr("primaryid AS report_id"),
            wide_report,
        )
        return mentions.count_pairs(filter_top_pairs).select(
            "drug_name",
            _rank_within_group("drug_name"),
            "adverse_event",
            "n_reports",
            "n_severe",
        )

    return materialize_with_cleanup(drug.sparkSession, rank_reactions)


def compute_disproportionality(
    drug: DataFrame,
    reac: DataFrame,
    min_reports: int = MIN_SIGNAL_REPORTS,
    wide_report: int = WIDE_REPORT_THRESHOLD,
) -> DataFrame:
    """Compute the 2x2 contingency table, PRR and ROR of each pair with at least ``min_reports``.

    ``prr`` is the proportional reporting ratio and ``ror`` the reporting odds ratio, each null
    where undefined. A pair is a signal if the ROR's 95% confidence interval lies above 1.
    """

    def filter_frequent_pairs(pairs: DataFrame, group_col: str) -> DataFrame:
        return pairs.filter(col("n_reports") >= min_reports)

    def build_contingency_tables() -> DataFrame:
        mentions = ReportMentions(drug, reac, wide_report=wide_report)
        pairs = materialize(mentions.count_pairs(filter_frequent_pairs))
        mentions_by_key = {
            "drug_name": mentions.products,
            "adverse_event": mentions.reactions,
        }
        for (join_key, df), salt_col in zip(
            mentions_by_key.items(), reversed(mentions_by_key)
        ):
            totals = df.groupBy(join_key).agg(count("*").alias(f"n_{join_key}"))
            pairs = look_up(pairs, materialize(totals), join_key, salt_col)
        return pairs.selectExpr(
            *mentions_by_key,
            "n_reports AS n_both",
            "n_drug_name - n_reports AS n_drug_only",
            "n_adverse_event - n_reports AS n_event_only",
            f"{mentions.n_reports} - n_drug_name - n_adverse_event + n_reports AS n_neither",
        )

    counts = materialize_with_cleanup(drug.sparkSession, build_contingency_tables)
    a, b, c, d = (col(name).cast("double") for name in counts.columns[2:])
    is_ror_defined = least(b, c, d) > 0
    ror = when(is_ror_defined, a * d / (b * c))
    ci_factor = when(
        is_ror_defined, exp(_Z_SCORE_95 * sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    )
    return counts.withColumns(
        {
            "prr": when(c > 0, (a / (a + b)) / (c / (c + d))),
            "ror": ror,
            "ror_low": ror / ci_factor,
            "ror_high": ror * ci_factor,
            "is_signal": coalesce(ror / ci_factor > 1, lit(False)),
        }
    )
