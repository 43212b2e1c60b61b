"""Rule-based field extraction from clinical notes, the fallback when there is no LLM response.

All rules expect the full note in lowercase. They are deliberately simple: keywords match as
substrings, even inside another word or after a negation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    exists,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    substring,
    when,
)

from caseloom.functions.codes import lookup
from caseloom.functions.literals import constant_array
from caseloom.functions.text import SPACE, first_match, strip
from caseloom.vocabulary import UNKNOWN

# Keywords for each field. For categorical fields, the first matching category takes precedence.
GENDER_KEYWORDS = {
    "Female": ("female", " woman ", "she ", "her "),
    "Male": ("male", " man ", "he ", "his "),
}
ROUTE_KEYWORDS = {
    "Oral": ("oral", "tablet"),
    "Intravenous": ("intravenous", " iv "),
    "Subcutaneous": ("subcutaneous",),
    "Topical": ("topical",),
}
SEVERITY_KEYWORDS = (
    "severe",
    "serious",
    "critical",
    "life-threatening",
    "hospitalized",
    "emergency",
    "fatal",
    "death",
    "icu",
)
COMORBIDITY_KEYWORDS = (
    "pre-existing",
    "history of",
    "diabetes",
    "hypertension",
    "cardiac",
    "renal",
    "hepatic",
    "comorbidity",
    "condition",
)
PRIOR_REACTION_KEYWORDS = (
    "prior reaction",
    "previous reaction",
    "allergy",
    "prior adverse",
)
SYMPTOM_KEYWORDS = (
    "pain",
    "nausea",
    "vomiting",
    "headache",
    "rash",
    "fever",
    "dizziness",
    "fatigue",
    "chest",
    "breathing",
    "hypotension",
    "hypertension",
    "dyspnea",
    "edema",
    "urticaria",
)
EVENT_TRIGGERS = ("reported", "experienced", "developed", "presented with")
DRUG_TRIGGERS = ("taking", "on", "prescribed", "administered")

# Patterns for the numeric fields. The lookbehind avoids rescanning long runs of digits.
_AMOUNT = r"(\d(?<!\d\d)\d*+(?:\.\d++)?)"
_AGE = rf"(\d{{1,3}}){SPACE}*+(?:year|yr)[{SPACE}-]*+old"
_DOSE = rf"{_AMOUNT}{SPACE}*+mg"
_ONSET = rf"{_AMOUNT}{SPACE}*+(day|hour|week)"

# Match a trigger word followed by a dose (e.g. 20mg or 5mcg) on the same line. If there is no dose,
# consume the rest of the line with an empty group, since each later trigger would rescan and fail.
_WORD = r"[\p{L}\p{N}_]"
_DRUG_TRIGGER = "|".join(
    f"{word}(?!{_WORD})(?<!{_WORD}{word})" for word in DRUG_TRIGGERS
)
_DRUG_MENTION = rf"(?:{_DRUG_TRIGGER})(?:[^\n]*?m(?<={_WORD}m)(c?g)(?!{_WORD})|[^\n]*+)"


def measured_fields(note: Column) -> dict[str, Column]:
    """Extract age, dose, time to onset, concomitant drug count and adverse event by regex.

    Without a match, the drug count is 0, the event is ``UNKNOWN`` and the other fields are null.
    """
    unit = regexp_extract(note, _ONSET, 2)
    onset = first_match(note, _ONSET).cast("double")
    onset_days = onset * lookup(unit, {"week": 7}, 1) / lookup(unit, {"hour": 24}, 1)
    doses = array_remove(regexp_extract_all(note, lit(_DRUG_MENTION), 1), "")
    events = [
        first_match(note, rf"{trigger}{SPACE}+([^.]+)") for trigger in EVENT_TRIGGERS
    ]
    return {
        "age": first_match(note, _AGE).cast("int"),
        "dosage_mg": first_match(note, _DOSE).cast("double"),
        "time_to_onset_days": onset_days,
        "num_concomitant_drugs": greatest(size(doses) - 1, lit(0)),
        "adverse_event": coalesce(
            substring(strip(coalesce(*events)), 1, 60), lit(UNKNOWN)
        ),
    }


def extract_keyword_fields(note: Column) -> dict[str, Column]:
    """Extract gender, route, severity indicators, history flags and the distinct symptom count."""
    return {
        "gender": _first_matching_category(note, GENDER_KEYWORDS),
        "route": _first_matching_category(note, ROUTE_KEYWORDS),
        "severity_indicators": _find_keywords(note, SEVERITY_KEYWORDS),
        "has_comorbidity": _mentions(note, COMORBIDITY_KEYWORDS).cast("int"),
        "has_prior_reaction": _mentions(note, PRIOR_REACTION_KEYWORDS).cast("int"),
        "symptom_count": greatest(size(_find_keywords(note, SYMPTOM_KEYWORDS)), lit(1)),
    }


def rule_fields(note: Column) -> dict[str, Column]:
    """Extract all note fields. Weight and drug name have no rule and are always null."""
    null_fields = {"weight_kg": lit(None), "drug_name": lit(None)}
    return measured_fields(note) | extract_keyword_fields(note) | null_fields


def _mentions(note: Column, keywords: Sequence[str]) -> Column:
    return exists(constant_array(keywords), note.contains)


def _find_keywords(note: Column, keywords: Sequence[str]) -> Column:
    return F.filter(constant_array(keywords), note.contains)


def _first_matching_category(
    note: Column, keyword_map: Mapping[str, Sequence[str]]
) -> Column:
    matches = (
        when(_mentions(note, keywords), label)
        for label, keywords in keyword_map.items()
    )
    return coalesce(*matches, lit(UNKNOWN))
