"""Shared job inputs, derived from the tables in an input directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators import cleaning, notes, reports, splits
from caseloom.sources import filesystem
from caseloom.sources.stored import KeyedTable
from caseloom.sources.tables import read_table, read_tables, table_path


def load_report_summaries(
    spark: SparkSession, data_dir: str, *families: str
) -> DataFrame:
    """Load one summary row per report found in any of the given table families."""
    return reports.summarise_reports(read_tables(spark, data_dir, *families))


def load_first_case_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first ``trial_cases`` entry for each report, including unlabelled ones."""
    return cleaning.deduplicate_entries(read_table(spark, data_dir, "trial_cases"))


def load_split_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned cases, with ``is_test`` set for those in ``holdout_ids``."""
    cases = cleaning.clean(load_first_case_entries(spark, data_dir))
    return splits.split_by_ids(cases, read_table(spark, data_dir, "holdout_ids"))


def load_distinct_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated, non-empty clinical notes."""
    return notes.deduplicate_notes(read_table(spark, data_dir, "clinical_notes"))


def load_extracted_notes(
    spark: SparkSession, data_dir: str, replies_dir: str | None = None
) -> DataFrame:
    """Load each note with its ``source`` and extracted fields, before defaults are applied.

    Uses the union of the ``llm_replies`` table and the replies fetched into ``replies_dir``.
    The ``llm_replies`` table is optional when ``replies_dir`` is given.
    """
    reply_dfs = []
    if replies_dir:
        reply_dfs.append(
            KeyedTable(spark, replies_dir, ["note_id"]).read().drop("failure")
        )
    if not replies_dir or filesystem.exists(spark, table_path(data_dir, "llm_replies")):
        reply_dfs.append(read_table(spark, data_dir, "llm_replies"))
    reply_records = notes.parse_first_valid_replies(
        reduce(DataFrame.unionByName, reply_dfs)
    )
    return notes.extract_note_fields(
        load_distinct_notes(spark, data_dir), reply_records
    )
