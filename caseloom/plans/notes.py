"""Jobs that extract structured fields from clinical notes using an LLM or rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from caseloom.functions import note_rules
from caseloom.operators import notes, review
from caseloom.plans.call_log import NOTES_PER_COMMIT, CallLog, get_configured_service
from caseloom.plans.inputs import load_extracted_notes, load_distinct_notes
from caseloom.plans.reporting import log_job_counts
from caseloom.session import resolve_output_dir
from caseloom.sources.chat_service import Service
from caseloom.sources.stored import publish_table
from caseloom.sources.tables import read_table


def _apply_rules(
    spark: SparkSession, data_dir: str, fields: dict[str, Column]
) -> DataFrame:
    lowercase_notes = load_distinct_notes(spark, data_dir).withColumn(
        "note", lower("note")
    )
    return lowercase_notes.select(
        "note_id", *(rule.alias(name) for name, rule in fields.items())
    )


def note_rule_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract age, dose, time to onset, concomitant drug count and adverse event by regex."""
    return _apply_rules(spark, data_dir, note_rules.measured_fields(col("note")))


def note_rule_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gender, route, severity indicators, history flags and symptom count by keyword."""
    return _apply_rules(spark, data_dir, note_rules.extract_keyword_fields(col("note")))


def extract_notes_offline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract thirteen fields per note using only rules, apply defaults and write the result.

    Use this job when no LLM is available.
    """
    records = notes.fill_defaults(
        notes.extract_by_rules(load_distinct_notes(spark, data_dir))
    )
    return publish_table(
        records.drop("received_at", "note"), resolve_output_dir(spark, output_dir)
    )


def extract_note_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replies_dir: str | None = None,
) -> DataFrame:
    """Extract thirteen fields per note, apply defaults and write the result.

    Uses each note's first valid LLM reply, falling back to rules if it has none.
    """
    records = notes.fill_defaults(load_extracted_notes(spark, data_dir, replies_dir))
    return publish_table(
        records.drop("received_at", "note"), resolve_output_dir(spark, output_dir)
    )


def build_llm_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one extraction request per note for batch inference by an external LLM."""
    requests = notes.build_extraction_requests(load_distinct_notes(spark, data_dir))
    return publish_table(requests, resolve_output_dir(spark, output_dir))


def call_llm_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
    per_commit: int = NOTES_PER_COMMIT,
) -> DataFrame:
    """Call the LLM for every note that has no reply yet, and store the reply or failure.

    The service defaults to the one in the ``spark.caseloom.chat.*`` settings. A rerun with the same
    ``output_dir`` only sends new notes and retries failed calls. Pass that directory as
    ``replies_dir`` to use the replies in extraction and scoring.
    """
    call_log = CallLog(spark, resolve_output_dir(spark, output_dir))
    service = service or get_configured_service(spark)
    counts = call_log.fetch(
        load_distinct_notes(spark, data_dir), service, "failure IS NULL", per_commit
    )
    log_job_counts("call_llm_service", counts)
    return call_log.read()


def llm_reply_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply, stripped of code fences, with its validation status."""
    replies = read_table(spark, data_dir, "llm_replies").drop("replied_at").distinct()
    return notes.with_reply_status(replies).select(
        "reply_id", "note_id", "cleaned", "status"
    )


def parse_llm_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each note's earliest valid reply into a typed record, without applying defaults."""
    return notes.parse_first_valid_replies(read_table(spark, data_dir, "llm_replies"))


def extractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field agreement between rule-based and LLM extraction on the same notes."""
    return notes.compute_extractor_agreement(
        load_distinct_notes(spark, data_dir), parse_llm_replies(spark, data_dir)
    )


def default_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notes that fall back to rules and compute each field's default fill rate."""
    return notes.compute_default_rates(load_extracted_notes(spark, data_dir))


def note_review_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each note's preview and extracted fields as text for clinician review."""
    return review.build_review_cards(
        notes.fill_defaults(load_extracted_notes(spark, data_dir))
    )
