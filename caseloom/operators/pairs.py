"""Count product-reaction co-occurrences across reports without enumerating every pair.

Cross-joining a report's products and reactions is quadratic in the report's size. Instead, a
product's counts are the sum of three partial counts, each computed at the coarsest possible grain:

- *Narrow* reports have few reactions and are exploded into pairs for each product.
- Products that appear in exactly the same *wide* reports form a *cohort* and are counted once.
- A cohort's widest report, its *anchor*, is only looked up and never exploded into pairs.

The caller supplies a pair filter. A pair that is absent at the finer grains takes its count from
the coarser ones, so it can pass the filter only if it passes there. This keeps the result exact.

Nearly all reports are small enough to collect into one row with two arrays in a single shuffle.
Only the remaining *large* reports keep one row per name and use salted joins to mitigate skew.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    xxhash64,
)

from caseloom.functions.text import comparable_name, has_text
from caseloom.operators.joins import look_up, salted_join
from caseloom.session import materialize

# A report with more distinct reactions than this is considered wide.
WIDE_REPORT_THRESHOLD = 100

_REACTIONS_PER_SLICE = 1000
_PRODUCTS_PER_LIST = 1000
# Collecting into arrays sorts each task's rows; this many rows fit in memory.
_NAMES_PER_TASK = 1_000_000

# A pair filter: takes a DataFrame with ``adverse_event`` and ``n_reports`` plus the name of its
# grouping column, and returns the selected pairs. Increasing the counts of other pairs in a group
# must never cause a rejected pair to be selected.
Selection = Callable[[DataFrame, str], DataFrame]


def _select_names(df: DataFrame, name_col: str, alias: str) -> DataFrame:
    valid_rows = df.filter(isnotnull("primaryid") & has_text(name_col))
    normalized_name = comparable_name(col(name_col)).alias(alias)
    return valid_rows.select(col("primaryid").alias("report_id"), normalized_name)


def select_distinct_names(df: DataFrame, name_col: str, alias: str) -> DataFrame:
    """Return distinct names per report. Grouping by both columns avoids skew from large reports."""
    return _select_names(df, name_col, alias).distinct()


class ReportMentions:
    """The ``products`` and ``reactions`` of reports that have both, deduplicated per report.

    ``n_reports`` is the number of such reports. A report is severe if it is in ``severe_ids``.
    """

    def __init__(
        self,
        drug: DataFrame,
        reac: DataFrame,
        severe_ids: DataFrame | None = None,
        wide_report: int = WIDE_REPORT_THRESHOLD,
    ):
        facts = _union_products_and_reactions(
            _select_names(drug, "drugname", "name"), _select_names(reac, "pt", "name")
        )
        if severe_ids is not None:
            facts = facts.unionByName(severe_ids.distinct(), allowMissingColumns=True)
        raw_mentions = _union_products_and_reactions(
            *(df.selectExpr("primaryid AS report_id") for df in (drug, reac))
        )
        facts = look_up(
            facts,
            materialize(_find_large_reports(raw_mentions, wide_report)),
            "report_id",
            "name",
        )

        n_cores = drug.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(n_cores, math.ceil(raw_mentions.count() / _NAMES_PER_TASK))
        self._small = materialize(
            _collect_names_per_report(facts.filter("is_large IS NULL"), n_partitions)
        )

        large_facts = materialize(facts.filter("is_large").drop("is_large").distinct())
        report_widths = materialize(_compute_report_widths(large_facts))
        enriched = look_up(large_facts, report_widths, "report_id", "name", "inner")
        self._large_products, self._large_reactions = (
            enriched.filter(condition)
            .withColumnRenamed("name", name_col)
            .drop("is_product")
            for condition, name_col in (
                ("is_product", "drug_name"),
                ("NOT is_product", "adverse_event"),
            )
        )
        self.products, self.reactions = (
            large_mentions.select(name_col).union(
                self._small.select(explode(array_col))
            )
            for large_mentions, name_col, array_col in (
                (self._large_products, "drug_name", "drugs"),
                (self._large_reactions, "adverse_event", "events"),
            )
        )
        n_large, self._greatest_width = report_widths.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).first()
        self.n_reports = self._small.count() + n_large
        self._wide_report = wide_report

    def count_pairs(self, filter_pairs: Selection) -> DataFrame:
        """Count ``n_reports`` and ``n_severe`` per selected (``drug_name``, ``adverse_event``)."""
        products = self._large_products
        reactions = self._large_reactions
        is_wide = col("width") > self._wide_report
        by_report = reactions.filter(~is_wide).groupBy("report_id")
        event_lists = by_report.agg(collect_list("adverse_event").alias("events"))
        large_rows = salted_join(
            products.filter(~is_wide), event_lists, "report_id", "drug_name", "inner"
        )
        small_rows = self._small.withColumn("drug_name", explode("drugs"))
        narrow_pairs = _explode_events(small_rows, "drug_name").union(
            _explode_events(large_rows, "drug_name")
        )
        if self._greatest_width <= self._wide_report:
            return filter_pairs(
                _sum_pair_counts(narrow_pairs, "drug_name"), "drug_name"
            )

        wide_products = products.filter(is_wide)
        wide_reactions = reactions.filter(is_wide)
        cohort_members = materialize(_assign_cohorts(wide_products))
        cohorts = cohort_members.groupBy("cohort", "anchor").agg(
            F.min("drug_name").alias("drug_name")
        )
        anchor_counts = wide_reactions.selectExpr(
            "report_id AS anchor", "adverse_event", "1L AS n_reports", "n_severe"
        )
        cohort_counts = materialize(
            _count_non_anchor_pairs(cohorts, wide_products, wide_reactions)
        )

        candidates = salted_join(
            cohorts, filter_pairs(anchor_counts, "anchor"), "anchor", "cohort", "inner"
        )
        cohort_pairs = _sum_pairs_with_candidates(
            cohort_counts, candidates, "cohort", "anchor"
        )
        selected_pairs = filter_pairs(
            _add(cohort_pairs, anchor_counts, "anchor", "cohort"), "cohort"
        ).drop("anchor")

        candidates = salted_join(
            cohort_members, selected_pairs, "cohort", "drug_name", "inner"
        )
        product_counts = materialize(
            _sum_pairs_with_candidates(narrow_pairs, candidates, "drug_name")
        )
        counts = look_up(product_counts, cohort_members, "drug_name", "adverse_event")
        for shared_counts, join_key in (
            (cohort_counts.drop("anchor"), "cohort"),
            (anchor_counts, "anchor"),
        ):
            counts = _add(counts, shared_counts, join_key, "drug_name")
        return filter_pairs(counts.drop("cohort", "anchor"), "drug_name")


def _union_products_and_reactions(
    products: DataFrame, reactions: DataFrame
) -> DataFrame:
    flagged_products = products.withColumn("is_product", lit(True))
    return flagged_products.union(reactions.withColumn("is_product", lit(False)))


def _find_large_reports(raw_mentions: DataFrame, wide_report: int) -> DataFrame:
    """Find reports with enough reaction rows to be wide, or too many products for one array."""
    is_large = expr(
        f"count_if(NOT is_product) > {wide_report} OR count_if(is_product) > {_PRODUCTS_PER_LIST}"
    )
    by_report = raw_mentions.filter("report_id IS NOT NULL").groupBy("report_id")
    return by_report.agg(is_large.alias("is_large")).filter("is_large")


def _severe_flag_agg() -> Column:
    """Aggregate to 1 if the report has a severe marker row (null ``is_product``), else 0."""
    return expr("bigint(bool_or(is_product IS NULL)) AS n_severe")


def _collect_names_per_report(facts: DataFrame, n_partitions: int) -> DataFrame:
    """Collect distinct ``drugs`` and ``events``, plus ``n_severe``, for each report with both."""
    return (
        facts.repartition(n_partitions, "report_id")
        .groupBy("report_id")
        .agg(
            expr("collect_set(if(is_product, name, NULL)) AS drugs"),
            expr("collect_set(if(NOT is_product, name, NULL)) AS events"),
            _severe_flag_agg(),
        )
        .filter("size(drugs) > 0 AND size(events) > 0")
        .drop("report_id")
    )


def _compute_report_widths(facts: DataFrame) -> DataFrame:
    """Compute ``width`` (reaction count) and ``n_severe`` per report with products and reactions."""
    return (
        facts.groupBy("report_id")
        .agg(
            expr("count_if(NOT is_product) AS width"),
            _severe_flag_agg(),
            bool_or("is_product").alias("has_product"),
        )
        .filter("width > 0 AND has_product")
        .drop("has_product")
    )


def _explode_events(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.selectExpr(
        *group_cols, "explode(events) AS adverse_event", "1L AS n_reports", "n_severe"
    )


def _sum_pair_counts(pairs: DataFrame, *group_cols: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_reports", "n_severe"))
    return pairs.groupBy(*group_cols, "adverse_event").agg(*sums)


def _assign_cohorts(wide_products: DataFrame) -> DataFrame:
    """Assign each product a ``cohort`` (128-bit hash of its wide report IDs) and an ``anchor``."""
    hashes = (bit_xor(xxhash64(lit(seed), "report_id")).alias(seed) for seed in "ab")
    widest_report_id = max_by("report_id", struct("width", "report_id"))
    return wide_products.groupBy("drug_name").agg(
        struct(*hashes).alias("cohort"), widest_report_id.alias("anchor")
    )


def _count_non_anchor_pairs(
    cohorts: DataFrame, wide_products: DataFrame, wide_reactions: DataFrame
) -> DataFrame:
    """Count each cohort's pairs over its non-anchor wide reports.

    Each report's reactions are hash-bucketed into a number of slices proportional to its width.
    """
    slice_id = expr(f"pmod(hash(adverse_event), ceil(width / {_REACTIONS_PER_SLICE}))")
    slices = wide_reactions.groupBy("report_id", slice_id.alias("slice")).agg(
        collect_list("adverse_event").alias("events")
    )
    cohort_reports = salted_join(
        wide_products, cohorts, "drug_name", "report_id", "inner"
    )
    per_slice = cohort_reports.filter("report_id != anchor").withColumn(
        "slice", expr(f"explode(sequence(0, ceil(width / {_REACTIONS_PER_SLICE}) - 1))")
    )
    joined = salted_join(per_slice, slices, ["report_id", "slice"], "cohort", "inner")
    return _sum_pair_counts(
        _explode_events(joined, "cohort", "anchor"), "cohort", "anchor"
    )


def _sum_pairs_with_candidates(
    pairs: DataFrame, candidates: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum the counts in ``pairs``, including any missing ``candidates`` with counts of 0."""
    zero_counts = candidates.selectExpr(
        *group_cols, "adverse_event", "0L AS n_reports", "0L AS n_severe"
    )
    return _sum_pair_counts(pairs.unionByName(zero_counts), *group_cols)


def _add(
    counts: DataFrame, shared_counts: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Add cohort or anchor counts to each pair, joining on ``join_key`` and ``adverse_event``."""
    increments = shared_counts.withColumnsRenamed(
        {"n_reports": "more_reports", "n_severe": "more_severe"}
    )
    sums = {
        f"n_{suffix}": expr(f"n_{suffix} + coalesce(more_{suffix}, 0)")
        for suffix in ("reports", "severe")
    }
    joined = salted_join(counts, increments, [join_key, "adverse_event"], salt_col)
    return joined.withColumns(sums).drop("more_reports", "more_severe")
