"""Structured Streaming jobs.

Each job processes the available input, stops, and returns its output table. A rerun with the same
``output_dir`` processes only new files. To run continuously, call ``start`` on the objects
returned by the functions in ``caseloom.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from caseloom.models.registry import load_production_model
from caseloom.session import resolve_output_dir
from caseloom.sources.tables import REPORT_FAMILIES, read_table, stream_table
from caseloom.streaming import monitors, notes, reports


def stream_land_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new raw extract file into its family's table and return per-file counts."""
    ingested_df = reports.ingest_files(
        spark, input_dir, resolve_output_dir(spark, output_dir)
    ).catch_up()
    return ingested_df.groupBy("file_name", "family").agg(
        count("*").alias("n_rows"),
        count_if(isnull("primaryid")).alias("n_null_id"),
        count_distinct("primaryid").alias("n_reports"),
    )


def stream_case_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the case table from the four report tables, in any arrival order."""
    streams = {name: stream_table(spark, data_dir, name) for name in REPORT_FAMILIES}
    return reports.maintain_case_table(
        streams, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_severe_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per report when its first Severe outcome arrives."""
    outcomes = stream_table(spark, data_dir, "outc")
    return reports.alert_on_severe(
        outcomes, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_score_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming clinical note exactly once with the production model."""
    model = load_production_model(spark, data_dir, model_dir)
    return notes.score_note_stream(
        stream_table(spark, data_dir, "clinical_notes"),
        read_table(spark, data_dir, "llm_replies"),
        model,
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def stream_reply_timeout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each note to an LLM reply within 30 seconds, or mark it for rule-based extraction."""
    return notes.match_replies(
        stream_table(spark, data_dir, "clinical_notes"),
        stream_table(spark, data_dir, "llm_replies"),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def stream_daily_review_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's daily manual review rate, with no cutoff for late-arriving scores."""
    scores = stream_table(spark, data_dir, "score_log")
    return monitors.monitor_daily_review_load(
        scores, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update per-model metrics over sliding 7-day windows and flag those below the quality gate."""
    scores = stream_table(spark, data_dir, "score_log")
    return monitors.monitor_weekly_quality(
        scores, resolve_output_dir(spark, output_dir)
    ).catch_up()
