"""Jobs that build the case table from the quarterly report tables (demo, drug, reac, outc)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from caseloom.functions.codes import severity_name
from caseloom.operators import histories, reports
from caseloom.plans.case_store import (
    QuarterlyCaseStore,
    build_cases_with_quarters,
    store_cases,
)
from caseloom.plans.inputs import load_report_summaries
from caseloom.plans.reporting import log_job_counts
from caseloom.session import resolve_output_dir
from caseloom.sources.stored import publish_table
from caseloom.sources.tables import (
    REPORT_COLUMNS,
    REPORT_FAMILIES,
    read_table,
    read_tables,
)


def normalize_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all demographics rows with age in years, weight in kilograms and normalized gender."""
    demo = read_table(spark, data_dir, "demo")
    patient_cols = reports.normalize_patient_columns(struct(*REPORT_COLUMNS["demo"]))
    return demo.select(
        "quarter", "line_no", col("primaryid").alias("report_id"), *patient_cols
    )


def first_demo_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's earliest raw demographics row and the number of duplicates removed."""
    return load_report_summaries(spark, data_dir, "demo").selectExpr(
        "report_id AS primaryid",
        *(f"patient.{name}" for name in REPORT_COLUMNS["demo"][1:]),
        "patient.part AS quarter",
        "patient.line_no",
        "n_demo_rows - 1 AS n_removed",
    )


def drug_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's first non-null drug, dose and route, possibly from different rows."""
    raw_cols = (col(f"{name}.text").alias(name) for name in ("dose_amt", "dose_unit"))
    return reports.select_case_columns(
        load_report_summaries(spark, data_dir, "drug"), *raw_cols
    ).select("report_id", "drug_name", "dose_amt", "dose_unit", "dosage_mg", "route")


def reaction_per_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's primary adverse event, defined as its first filed reaction."""
    reactions = load_report_summaries(spark, data_dir, "reac")
    return reports.select_case_columns(reactions).select("report_id", "adverse_event")


def worst_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's severity, determined by its worst outcome."""
    severity = severity_name(col("severity_rank")).alias("severity")
    return load_report_summaries(spark, data_dir, "outc").select(
        "report_id", severity, "severity_rank"
    )


def case_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one labelled row, in standard units, per report with demographics and an outcome.

    The output table is partitioned by quarter and also includes each case's ``clinical_note``.
    """
    summaries = load_report_summaries(spark, data_dir, *REPORT_FAMILIES)
    cases, counts = store_cases(
        summaries, resolve_output_dir(spark, output_dir), by_quarter=True
    )
    log_job_counts("case_table", counts)
    return cases.drop("clinical_note")


def rebuild_clinical_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a one-line clinical note per case from its age, gender and primary adverse event."""
    cases = reports.build_cases(read_tables(spark, data_dir, "demo", "reac", "outc"))
    return reports.with_clinical_note(cases).select("report_id", "clinical_note")


def enrich_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's actual concomitant drug and symptom counts from all its rows."""
    return reports.compute_case_counts(read_tables(spark, data_dir, *REPORT_FAMILIES))


def enriched_case_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the case table with actual drug and symptom counts instead of constant placeholders."""
    tables = read_tables(spark, data_dir, *REPORT_FAMILIES)
    cases = reports.build_cases(tables)
    counts = reports.compute_case_counts(tables)
    without_placeholders = cases.drop("num_concomitant_drugs", "symptom_count")
    enriched = without_placeholders.join(counts, "report_id").select(cases.columns)
    return publish_table(
        enriched, resolve_output_dir(spark, output_dir), partition_by=["quarter"]
    )


def merge_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate follow-up reports to the latest record per case, so a patient is counted once."""
    return histories.merge_follow_ups(
        load_report_summaries(spark, data_dir, "demo", "outc")
    )


def case_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``quarters`` (default: all not yet loaded) into the case table and return the table.

    Each load reads only its own quarter's rows. ``labelled_in`` is the first quarter by which a
    report had both demographics and an outcome.
    """
    tables = read_tables(spark, data_dir, *REPORT_FAMILIES)
    store = QuarterlyCaseStore(spark, resolve_output_dir(spark, output_dir))
    for quarter in sorted(quarters) or reports.list_filed_quarters(tables):
        store.load(quarter, tables)
    if not store.loaded_quarters():
        return build_cases_with_quarters(reports.summarise_reports(tables))
    return store.cases()
