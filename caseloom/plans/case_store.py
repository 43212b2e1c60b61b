"""Write the case table, either as a full refresh or incrementally by quarter."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from caseloom.operators import reports
from caseloom.plans.reporting import CASES_PER_SEVERITY, observe_metrics
from caseloom.session import materialize, scratch_scope
from caseloom.sources.stored import KeyedTable, publish_table


def store_cases(
    summaries: DataFrame, path: str, by_quarter: bool
) -> tuple[DataFrame, dict]:
    """Publish the labelled cases with their clinical notes, and return the table and its counts."""
    quarter_cols = [reports.filing_quarter()] if by_quarter else []
    cases, counts = observe_metrics(
        reports.select_case_columns(
            reports.filter_labelled(summaries), *quarter_cols, "n_demo_rows"
        ),
        n_cases="count(*)",
        n_duplicates_removed="coalesce(sum(n_demo_rows - 1), 0)",
        **CASES_PER_SEVERITY,
    )
    output = reports.with_clinical_note(cases.drop("n_demo_rows"))
    return (
        publish_table(output, path, partition_by=["quarter"] if by_quarter else []),
        counts.get,
    )


def build_cases_with_quarters(summaries: DataFrame) -> DataFrame:
    """Build cases from report summaries, adding the first filing quarter and ``labelled_in``."""
    labelled_in = greatest("patient.part", "first_outcome_in").alias("labelled_in")
    return reports.select_case_columns(
        reports.filter_labelled(summaries), reports.filing_quarter(), labelled_in
    )


class QuarterlyCaseStore:
    """Case table that is loaded incrementally, one quarter at a time.

    Also maintains one merged summary per report, including reports that do not yet qualify as
    cases. Each load shuffles and writes only the summaries of reports that appear in its quarter.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._summaries = KeyedTable(
            spark, f"{base_dir}/report_summaries", ["report_id"]
        )
        self._cases = KeyedTable(spark, f"{base_dir}/cases", ["report_id"])

    def loaded_quarters(self) -> list[str]:
        return self._cases.labels()

    def load(self, quarter: str, tables: Mapping[str, DataFrame]) -> None:
        """Upsert the rows for ``quarter``. Skips a completed load, resumes an interrupted one."""
        if quarter in self.loaded_quarters():
            return
        batch = {
            name: df.filter(col("quarter") == quarter) for name, df in tables.items()
        }
        with scratch_scope(self._spark):
            updates = materialize(reports.summarise_reports(batch))
            merged_quarters = self._summaries.labels()
            if quarter not in merged_quarters:
                existing = (
                    self._summaries.read(updates)
                    if merged_quarters
                    else updates.limit(0)
                )
                self._summaries.upsert(
                    reports.summarise_facts(existing.unionByName(updates)), quarter
                )
            self._cases.upsert(
                build_cases_with_quarters(self._summaries.read_since(quarter)), quarter
            )

    def cases(self) -> DataFrame:
        return self._cases.read()
