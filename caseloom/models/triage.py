"""Score cases and notes, and flag predictions that need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from caseloom.functions.predictions import (
    percent_prediction_columns,
    prediction_columns,
)
from caseloom.models.registry import SeverityModel
from caseloom.operators.notes import fill_defaults
from caseloom.vocabulary import NOTE_FIELDS, REVIEW_THRESHOLD


def triage_cases(
    model: SeverityModel,
    cases: DataFrame,
    *extra_columns: str,
    threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return ``report_id``, ``extra_columns`` and the prediction for each case."""
    return model.score(cases).select(
        "report_id", *extra_columns, *prediction_columns(threshold)
    )


def triage_notes(
    model: SeverityModel, extracted_df: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each note's prediction, in percent, and its extracted fields with defaults filled.

    The severity stated in the note is one of those fields but is never a model input: it would leak
    the target, and the model would learn to repeat it instead of assessing the case.
    """
    records = fill_defaults(extracted_df).withColumn(
        "extracted_fields", struct(*NOTE_FIELDS)
    )
    return model.score(records).select(
        "note_id",
        "received_at",
        "source",
        lit(model.name).alias("model_name"),
        *percent_prediction_columns(threshold),
        "extracted_fields",
    )
