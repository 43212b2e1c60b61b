"""Format and prioritise scored notes for clinician review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lit,
    regexp_replace,
    substring,
    to_date,
    when,
)

from caseloom.functions.numbers import decimal_text
from caseloom.operators.running import with_running_totals
from caseloom.vocabulary import SEVERITIES

PREVIEW_LENGTH = 120
MAX_DISPLAYED_INDICATORS = 8


def build_probability_bars(scored_notes: DataFrame) -> DataFrame:
    """Return one row per note and severity, most severe first, with its percentage and caption."""
    bars_sql = ", ".join(
        f"struct('{name}' AS class_name, {bar_no} AS bar_no, prob_{name.lower()} AS percent)"
        for bar_no, name in enumerate(reversed(SEVERITIES), start=1)
    )
    return scored_notes.selectExpr(
        "note_id", "prediction", f"inline(array({bars_sql}))"
    ).selectExpr(
        "note_id",
        "class_name",
        "bar_no",
        "percent",
        "concat(CAST(percent AS DECIMAL(4, 1)), '%') AS caption",
        "class_name = prediction AS is_predicted",
    )


def build_review_cards(records: DataFrame) -> DataFrame:
    """Format default-filled notes for display: a preview, amounts with units and Yes/No flags."""

    def format_amount(col_name: str, unit: str) -> Column:
        number_text = regexp_replace(decimal_text(col(col_name)), r"\.0\z", "")
        return concat(number_text, lit(f" {unit}"))

    def format_yes_no(col_name: str) -> Column:
        return when(col(col_name) == 0, "No").otherwise("Yes")

    return records.select(
        "note_id",
        concat(substring("note", 1, PREVIEW_LENGTH), lit("...")).alias("preview"),
        format_amount("age", "yrs").alias("age_text"),
        "gender",
        format_amount("dosage_mg", "mg").alias("dosage_text"),
        "route",
        format_amount("time_to_onset_days", "days").alias("onset_text"),
        col("num_concomitant_drugs").cast("string").alias("concomitant_text"),
        format_yes_no("has_comorbidity").alias("comorbidity"),
        format_yes_no("has_prior_reaction").alias("prior_reaction"),
        F.slice("severity_indicators", 1, MAX_DISPLAYED_INDICATORS).alias("indicators"),
    )


def build_daily_review_queue(scored_notes: DataFrame) -> DataFrame:
    """Rank all notes that need review within each day, by descending ``prob_severe``."""
    pending_notes = scored_notes.filter("needs_review").select(
        "note_id",
        "received_at",
        to_date("received_at").alias("received_on"),
        "prediction",
        "confidence",
        "prob_severe",
        "severity_indicators",
    )
    priority_order = [desc("prob_severe"), "received_at", "note_id"]
    return with_running_totals(
        pending_notes, ["received_on"], priority_order, {"queue_no": lit(1)}
    ).select(
        "note_id",
        "received_on",
        "queue_no",
        "prediction",
        "confidence",
        "prob_severe",
        "severity_indicators",
    )
