"""Scoring and evaluation jobs for the production model.

Jobs use the model promoted in ``model_dir``, or the ``production_model`` table if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caseloom.models import evaluation
from caseloom.models.registry import load_production_model
from caseloom.models.triage import triage_cases, triage_notes
from caseloom.operators import metrics, notes, reports, review
from caseloom.plans.call_log import NOTES_PER_COMMIT, CallLog, get_configured_service
from caseloom.plans.inputs import (
    load_first_case_entries,
    load_extracted_notes,
    load_distinct_notes,
    load_report_summaries,
)
from caseloom.plans.reporting import log_job_counts, observe_metrics
from caseloom.session import materialize, resolve_output_dir
from caseloom.sources.chat_service import (
    NOT_CONFIGURED,
    TIMEOUT,
    ReplayChatService,
    Service,
)
from caseloom.sources.stored import publish_table
from caseloom.sources.tables import read_table
from caseloom.vocabulary import REVIEW_THRESHOLD

SUBGROUPS = ("age_group", "gender_encoded", "route_encoded")


def _store_predictions(
    job: str, predictions: DataFrame, output_dir: str | None
) -> DataFrame:
    observed_df, observation = observe_metrics(
        predictions,
        n_scored="count(*)",
        n_review="count_if(needs_review)",
        review_share="avg(int(needs_review))",
    )
    published_df = publish_table(
        observed_df, resolve_output_dir(predictions.sparkSession, output_dir)
    )
    log_job_counts(job, observation.get)
    return published_df


def _load_holdout_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    test_ids = read_table(spark, data_dir, "holdout_ids").distinct()
    return load_first_case_entries(spark, data_dir).join(test_ids, "report_id", "semi")


def align_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build the model's feature vector for each structured case, imputing with its saved medians."""
    model = load_production_model(spark, data_dir, model_dir)
    return model.with_inputs(load_first_case_entries(spark, data_dir)).select(
        "report_id", "feature_values"
    )


def score_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Write the predicted severity, confidence and review flag for every structured case."""
    model = load_production_model(spark, data_dir, model_dir)
    predictions = triage_cases(
        model, load_first_case_entries(spark, data_dir), threshold=threshold
    )
    return _store_predictions("score_cases", predictions, output_dir)


def triage_unlabelled_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Write severity predictions for reports with no outcome, which the case table excludes."""
    model = load_production_model(spark, data_dir, model_dir)
    unlabelled_reports = reports.filter_unlabelled(
        load_report_summaries(spark, data_dir, "demo", "drug", "outc")
    )
    cases = reports.select_case_columns(unlabelled_reports, reports.filing_quarter())
    predictions = triage_cases(model, cases, "quarter", threshold=threshold)
    return _store_predictions("triage_unlabelled_reports", predictions, output_dir)


def score_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
    replies_dir: str | None = None,
) -> DataFrame:
    """Write each clinical note's predicted severity, probabilities (%) and extracted fields."""
    model = load_production_model(spark, data_dir, model_dir)
    predictions = triage_notes(
        model, load_extracted_notes(spark, data_dir, replies_dir), threshold
    )
    return _store_predictions("score_notes", predictions, output_dir)


def fetch_then_score_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    answers_from: str | Service = "recorded",
    per_commit: int = NOTES_PER_COMMIT,
) -> DataFrame:
    """Fetch and store an LLM reply for each note, then score the notes using those replies.

    ``answers_from`` is ``recorded`` (replay ``llm_replies``), ``service`` (use the service in the
    session config) or a ``Service`` instance. If a call fails, the note falls back to rule-based
    extraction and is not retried, even on a rerun with the same ``output_dir``.
    """
    model = load_production_model(spark, data_dir, model_dir)
    output_path = resolve_output_dir(spark, output_dir)
    notes_df = load_distinct_notes(spark, data_dir)
    call_log = CallLog(spark, f"{output_path}/calls")
    sent_condition = f"failure IS DISTINCT FROM '{NOT_CONFIGURED}'"
    call_log.fetch(
        notes_df,
        _resolve_chat_service(spark, data_dir, answers_from),
        sent_condition,
        per_commit,
    )

    status = when(col("failure") == TIMEOUT, TIMEOUT).otherwise(col("status"))
    statuses = notes.with_reply_status(call_log.read()).select(
        "note_id", status.alias("status")
    )
    extracted_df = notes.extract_note_fields(
        notes_df, notes.parse_first_valid_replies(call_log.read())
    )
    predictions = statuses.join(triage_notes(model, extracted_df), "note_id")
    flattened_df = predictions.select("*", "extracted_fields.*")
    output_df = flattened_df.drop("received_at", "model_name", "extracted_fields")
    return _store_predictions(
        "fetch_then_score_notes", output_df, f"{output_path}/scored_notes"
    )


def _resolve_chat_service(
    spark: SparkSession, data_dir: str, answers_from: str | Service
) -> Service:
    if answers_from == "recorded":
        return ReplayChatService(read_table(spark, data_dir, "llm_replies"))
    if answers_from == "service":
        return get_configured_service(spark)
    if isinstance(answers_from, str):
        raise ValueError(
            f"Answers come from 'recorded' or 'service', not from {answers_from!r}"
        )
    return answers_from


def probability_series(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return class probabilities in long format for a bar chart, one row per note and class."""
    model = load_production_model(spark, data_dir, model_dir)
    return review.build_probability_bars(
        triage_notes(model, load_extracted_notes(spark, data_dir))
    )


def review_queue(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Rank each day's low-confidence notes for review by descending probability of Severe."""
    model = load_production_model(spark, data_dir, model_dir)
    predictions = triage_notes(model, load_extracted_notes(spark, data_dir), threshold)
    flattened_df = predictions.select("*", "extracted_fields.severity_indicators").drop(
        "extracted_fields"
    )
    return review.build_daily_review_queue(materialize(flattened_df))


def evaluate_production_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate on the holdout set, write the results and return the classification report.

    The results also include the confusion matrix, ROC points, calibration bins and abstention
    threshold sweep.
    """
    model = load_production_model(spark, data_dir, model_dir)
    output_path = resolve_output_dir(spark, output_dir)
    return evaluation.evaluate(
        model, _load_holdout_cases(spark, data_dir), output_path
    )["class_report"]


def subgroup_performance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute holdout metrics for each age group, gender and route."""
    model = load_production_model(spark, data_dir, model_dir)
    scores = evaluation.score_labelled(model, _load_holdout_cases(spark, data_dir))
    return metrics.compute_subgroup_metrics(scores, SUBGROUPS)
