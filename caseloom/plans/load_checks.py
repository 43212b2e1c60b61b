"""Data quality jobs that audit how loading affects the report tables' rows and values."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import load_checks
from caseloom.sources.tables import REPORT_FAMILIES, read_tables


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per table family: null IDs, collapsed, orphaned, unlabelled, cases."""
    return load_checks.reconcile_load_counts(
        read_tables(spark, data_dir, *REPORT_FAMILIES)
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw codes and numbers that are silently defaulted, ignored or nulled on load."""
    return load_checks.count_unrecognised_values(
        read_tables(spark, data_dir, "demo", "drug", "outc")
    )


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarterly and cumulative distinct report counts for each table family."""
    return load_checks.estimate_distinct_reports(
        read_tables(spark, data_dir, *REPORT_FAMILIES)
    )
