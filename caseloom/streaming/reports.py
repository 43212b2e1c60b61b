"""Streaming jobs for report data: raw file ingestion, case table upserts and severity alerts."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from caseloom.functions.codes import SEVERE_OUTCOMES
from caseloom.operators import reports
from caseloom.session import run_concurrently, scratch_scope
from caseloom.sources.extract_files import FILE_COLUMNS, FILE_NAME_EXPR, Delivery
from caseloom.sources.stored import AppendTable
from caseloom.sources.tables import create_file_stream_reader
from caseloom.streaming.job import (
    StreamJob,
    create_append_job,
    deduplicate_stream,
    create_upsert_job,
)

# Columns shared by the tables of all four file families.
_LINE_SCHEMA = "file_name string, line_no bigint, primaryid bigint"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_files(spark: SparkSession, landing_dir: str, output_dir: str) -> StreamJob:
    """Ingest each new file in ``landing_dir`` into its family's table exactly once.

    Files must be complete when they land. If a file is missing a required column, its batch fails
    before anything is written. The job's table unions all four families, with a ``family`` column.
    """
    tables = {
        family: AppendTable(spark, f"{output_dir}/{family}") for family in FILE_COLUMNS
    }

    def append_family(delivery: Delivery, family: str, batch_id: int) -> None:
        if delivery.file_names(family):
            tables[family].append(
                delivery.records(family, FILE_COLUMNS[family]), str(batch_id)
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Safe to collect: a batch has at most MAX_FILES_PER_BATCH file names.
            delivery = Delivery(
                spark, landing_dir, [row.file_name for row in batch_df.collect()]
            )
            delivery.require_columns(FILE_COLUMNS)
            run_concurrently(
                spark,
                [
                    partial(append_family, delivery, family, batch_id)
                    for family in FILE_COLUMNS
                ],
            )

    def read_all_families() -> DataFrame:
        family_dfs = (
            table.read_or_empty(_LINE_SCHEMA).withColumn("family", lit(family))
            for family, table in tables.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), family_dfs
        )

    reader = (
        create_file_stream_reader(spark).format("binaryFile").schema(_LISTING_SCHEMA)
    )
    files_df = reader.load(
        landing_dir, pathGlobFilter=f"{{{','.join(FILE_COLUMNS)}}}*.txt"
    )
    # Select only the file names; with the content column pruned, Spark does not open the files.
    writer = files_df.selectExpr(FILE_NAME_EXPR).writeStream.foreachBatch(process_batch)
    return StreamJob(spark, writer, output_dir, read_all_families)


def maintain_case_table(
    family_streams: Mapping[str, DataFrame], output_dir: str
) -> StreamJob:
    """Upsert into the case table as each family's rows arrive, independently and in any order.

    State holds one aggregate per report, so a late-arriving row that was filed earlier still
    replaces a stored value.
    """
    return create_upsert_job(
        reports.build_cases(family_streams), output_dir, ["report_id"]
    )


def alert_on_severe(outcomes_df: DataFrame, output_dir: str) -> StreamJob:
    """Write one alert per report, using the first severe outcome to arrive."""
    severe_df = outcomes_df.filter(
        isnotnull("primaryid") & col("outc_cod").isin(*SEVERE_OUTCOMES)
    )
    alerts_df = severe_df.selectExpr(
        "primaryid AS report_id", "outc_cod", "quarter", "line_no"
    )
    return create_append_job(deduplicate_stream(alerts_df, "report_id"), output_dir)
