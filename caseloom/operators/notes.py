"""Extract structured fields from clinical notes using LLM replies, with a rule-based fallback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from caseloom.functions import replies as reply_text
from caseloom.functions.note_rules import rule_fields
from caseloom.functions.planning import pushdown_barrier
from caseloom.functions.text import has_text
from caseloom.vocabulary import GENDERS, NOTE_FIELDS, ROUTES, UNKNOWN

SOURCE_LLM = "llm"
SOURCE_RULES = "rules"

# Default values for fields that are null after extraction.
FIELD_DEFAULTS = {
    "age": 55.0,
    "gender": UNKNOWN,
    "weight_kg": 75.0,
    "drug_name": UNKNOWN,
    "dosage_mg": 50.0,
    "route": UNKNOWN,
    "adverse_event": UNKNOWN,
    "time_to_onset_days": 3.0,
    "num_concomitant_drugs": 0,
    "symptom_count": 1,
    "has_comorbidity": 0,
    "has_prior_reaction": 0,
    "severity_indicators": [],
}

# Fields whose LLM and rule-based values are directly comparable.
COMPARABLE_FIELDS = (
    "age",
    "gender",
    "dosage_mg",
    "route",
    "time_to_onset_days",
    "num_concomitant_drugs",
    "symptom_count",
    "has_comorbidity",
    "has_prior_reaction",
)
_NUMERIC_TOLERANCE = 0.01

# Field descriptions for the LLM extraction prompt.
_FIELD_DESCRIPTIONS = {
    "age": "number, the patient's age in years",
    "gender": f"string, one of {', '.join(GENDERS)}",
    "weight_kg": "number, the body weight in kilograms",
    "drug_name": "string, the suspected product",
    "dosage_mg": "number, its dose in milligrams",
    "route": f"string, one of {', '.join(ROUTES)}",
    "adverse_event": "string, the chief reaction",
    "time_to_onset_days": "number, days from the first dose to the reaction",
    "num_concomitant_drugs": "integer, products named besides the suspected one",
    "symptom_count": "integer, how many different symptoms occur",
    "has_comorbidity": "integer, 1 for an illness that the patient already had, otherwise 0",
    "has_prior_reaction": "integer, 1 for an earlier reaction to a drug, otherwise 0",
    "severity_indicators": "array of strings, the note's own words on how serious the case is",
}
EXTRACTION_PROMPT = "\n".join(
    [
        "Summarise the drug-safety note below as one JSON object with these keys:",
        *(
            f"- {name}: {description}"
            for name, description in _FIELD_DESCRIPTIONS.items()
        ),
        "Give null for anything that the note does not mention.",
        "Answer with that one JSON object only.",
    ]
)
SYSTEM_MESSAGE = (
    "You turn drug-safety notes into records. Answer in valid JSON, without markup."
)
TEMPERATURE = 0.0
MAX_TOKENS = 600


def drop_blank_notes(notes: DataFrame) -> DataFrame:
    return notes.filter(has_text("note"))


def deduplicate_notes(notes: DataFrame) -> DataFrame:
    """Drop blank notes and deduplicate. Rows with the same ``note_id`` are assumed identical."""
    return drop_blank_notes(notes).dropDuplicates(["note_id"])


def build_extraction_requests(notes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one LLM request per note. The note is appended verbatim, without templating."""
    return notes.select(
        "note_id",
        *passthrough_cols,
        lit(SYSTEM_MESSAGE).alias("system_message"),
        concat(
            lit(f"{EXTRACTION_PROMPT}\n\nClinical note:\n"), "note", lit("\n")
        ).alias("prompt"),
        lit(TEMPERATURE).alias("temperature"),
        lit(MAX_TOKENS).alias("max_tokens"),
    )


def with_reply_status(replies: DataFrame) -> DataFrame:
    """Add the ``cleaned`` text of each reply and its ``status``."""
    cleaned = replies.withColumn(
        "cleaned", pushdown_barrier(reply_text.clean_reply("reply"))
    )
    status = reply_text.get_response_status(col("http_status"), col("cleaned"))
    return cleaned.withColumn("status", status)


def filter_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the replies whose status is OK, with their ``cleaned`` text."""
    return (
        with_reply_status(replies).filter(col("status") == reply_text.OK).drop("status")
    )


def parse_first_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the ID and typed fields of the earliest valid reply for each note that has one."""
    earliest = F.min(struct("replied_at", "reply_id", "cleaned")).alias("first")
    first_replies = (
        filter_valid_replies(replies)
        .groupBy("note_id")
        .agg(earliest)
        .select("note_id", "first.*")
    )
    parsed = first_replies.withColumn(
        "object", reply_text.parse_json_object(col("cleaned"))
    )
    fields = reply_text.extract_response_fields(col("object"))
    return parsed.select(
        "note_id", "reply_id", *(fields[name].alias(name) for name in NOTE_FIELDS)
    )


def _nest_reply_fields(parsed_replies: DataFrame) -> DataFrame:
    return parsed_replies.select(
        "note_id", "reply_id", struct(*NOTE_FIELDS).alias("answer")
    )


def _typed_rule_fields(lowercase_note: Column) -> dict[str, Column]:
    rule_cols = rule_fields(lowercase_note)
    return {
        name: rule_cols[name].cast(data_type) for name, data_type in NOTE_FIELDS.items()
    }


def extract_by_rules(notes: DataFrame) -> DataFrame:
    """Add the note fields using rule-based extraction, with null where no rule matches."""
    lowercased = notes.withColumn("_lowered", lower("note"))
    return lowercased.withColumns(_typed_rule_fields(col("_lowered"))).drop("_lowered")


def extract_note_fields(notes: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    """Add ``source`` and the note fields, taking all fields from the LLM reply if there is one.

    Rule-based extraction is the fallback and runs only for notes without a reply.
    """
    has_reply = isnotnull("reply_id")
    rule_cols = _typed_rule_fields(col("_lowered"))
    return (
        notes.join(_nest_reply_fields(parsed_replies), "note_id", "left")
        .withColumn("_lowered", when(~has_reply, lower("note")))
        .select(
            *notes.columns,
            when(has_reply, SOURCE_LLM).otherwise(SOURCE_RULES).alias("source"),
            *(
                when(has_reply, col(f"answer.{name}"))
                .otherwise(rule_cols[name])
                .alias(name)
                for name in NOTE_FIELDS
            ),
        )
    )


def fill_defaults(extracted: DataFrame) -> DataFrame:
    """Fill null fields with their defaults. Zeros and empty strings are preserved."""
    return extracted.withColumns(
        {name: coalesce(name, lit(default)) for name, default in FIELD_DEFAULTS.items()}
    )


def compute_default_rates(extracted: DataFrame) -> DataFrame:
    """Compute the null rate per source and field. Expects records before ``fill_defaults``."""
    null_counts_sql = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in NOTE_FIELDS
    )
    return (
        extracted.groupBy("source")
        .agg(count("*").alias("n_notes"), expr(f"map({null_counts_sql}) AS missing"))
        .selectExpr("source", "n_notes", "explode(missing) AS (field, n_defaulted)")
        .select("source", "field", "n_notes", "n_defaulted")
        .withColumn("default_share", expr("n_defaulted / n_notes"))
    )


def compute_extractor_agreement(
    notes: DataFrame, parsed_replies: DataFrame
) -> DataFrame:
    """Compute per-field agreement between rule-based and LLM extraction on notes with a reply."""

    def count_agreement(name: str) -> Column:
        llm_col = f"answer.{name}"
        if NOTE_FIELDS[name] == "string":
            is_equal = f"{name} = {llm_col}"
        else:
            is_equal = f"abs(double({name}) - {llm_col}) < {_NUMERIC_TOLERANCE}D"
        return expr(f"""struct(
                '{name}' AS field,
                count_if({is_equal}) AS n_equal,
                count_if(NOT ({is_equal})) AS n_different,
                count_if({llm_col} IS NOT NULL AND {name} IS NULL) AS n_llm_only,
                count_if({llm_col} IS NULL AND {name} IS NOT NULL) AS n_rules_only,
                count_if({llm_col} IS NULL AND {name} IS NULL) AS n_neither
            )""")

    extractions = extract_by_rules(
        notes.join(_nest_reply_fields(parsed_replies), "note_id")
    )
    counts = extractions.agg(
        array(*map(count_agreement, COMPARABLE_FIELDS)).alias("tallies")
    )
    return counts.select(inline("tallies"))
