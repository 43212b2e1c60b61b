"""DuckDB SQL equivalents of the ``notes`` jobs."""

from collections.abc import Mapping, Sequence

from caseloom.functions import note_rules
from caseloom.operators.notes import COMPARABLE_FIELDS
from caseloom.plans.cases_sql import WHITESPACE_PATTERN, parse_decimal_sql, strip_sql
from caseloom.vocabulary import NOTE_FIELDS

NOTES_WITH_TEXT = (
    f"SELECT DISTINCT * FROM clinical_notes WHERE {strip_sql('note')} != ''"
)
_LOWERCASE_NOTES = f"SELECT note_id, lower(note) AS text FROM ({NOTES_WITH_TEXT})"


def _regex_group_sql(pattern: str, group_index: int = 1) -> str:
    return f"nullif(regexp_extract(text, '{pattern}', {group_index}), '')"


def _matched_keywords_sql(keywords: Sequence[str]) -> str:
    return f"list_filter({list(keywords)}, lambda word: contains(text, word))"


def _first_keyword_match_sql(keywords_by_value: Mapping[str, Sequence[str]]) -> str:
    when_clauses = (
        f"WHEN {_matched_keywords_sql(keywords)} != [] THEN '{value}'"
        for value, keywords in keywords_by_value.items()
    )
    return f"CASE {' '.join(when_clauses)} ELSE 'Unknown' END"


_AGE_PATTERN = (
    rf"(\d{{1,3}}){WHITESPACE_PATTERN}*(?:year|yr)(?:{WHITESPACE_PATTERN}|-)*old"
)
_DOSE_PATTERN = rf"(\d+(?:\.\d+)?){WHITESPACE_PATTERN}*mg"
_ONSET_PATTERN = rf"(\d+(?:\.\d+)?){WHITESPACE_PATTERN}*(day|hour|week)"
_DRUG_MENTION_PATTERN = (
    r"\b(?:taking|on|prescribed|administered)\b[^\n]*?\b\w+(?:mg|mcg)\b"
)
# DuckDB's regex word classes are ASCII-only, so replace non-ASCII letters and digits with 'x' first.
_ASCII_WORDS = r"regexp_replace(text, '[^\x00-\x7f\P{L}]|[^\x00-\x7f\P{N}]', 'x', 'g')"
_EVENT_EXPRS = ", ".join(
    _regex_group_sql(f"{trigger}{WHITESPACE_PATTERN}+([^.]+)")
    for trigger in note_rules.EVENT_TRIGGERS
)

RULE_MEASURES = f"""
    SELECT note_id, {_regex_group_sql(_AGE_PATTERN)}::INTEGER AS age, {_regex_group_sql(_DOSE_PATTERN)}::DOUBLE AS dosage_mg,
        CASE {_regex_group_sql(_ONSET_PATTERN, 2)}
            WHEN 'hour' THEN {_regex_group_sql(_ONSET_PATTERN)}::DOUBLE / 24
            WHEN 'week' THEN {_regex_group_sql(_ONSET_PATTERN)}::DOUBLE * 7
            ELSE {_regex_group_sql(_ONSET_PATTERN)}::DOUBLE END AS time_to_onset_days,
        greatest(len(regexp_extract_all({_ASCII_WORDS}, '{_DRUG_MENTION_PATTERN}')) - 1, 0)::INTEGER
            AS num_concomitant_drugs,
        coalesce(left({strip_sql(f"coalesce({_EVENT_EXPRS})")}, 60), 'Unknown') AS adverse_event
    FROM ({_LOWERCASE_NOTES})
"""

RULE_KEYWORDS = f"""
    SELECT note_id, {_first_keyword_match_sql(note_rules.GENDER_KEYWORDS)} AS gender,
        {_first_keyword_match_sql(note_rules.ROUTE_KEYWORDS)} AS route,
        {_matched_keywords_sql(note_rules.SEVERITY_KEYWORDS)} AS severity_indicators,
        ({_matched_keywords_sql(note_rules.COMORBIDITY_KEYWORDS)} != [])::INTEGER AS has_comorbidity,
        ({_matched_keywords_sql(note_rules.PRIOR_REACTION_KEYWORDS)} != [])::INTEGER AS has_prior_reaction,
        greatest(len({_matched_keywords_sql(note_rules.SYMPTOM_KEYWORDS)}), 1)::INTEGER AS symptom_count
    FROM ({_LOWERCASE_NOTES})
"""

_RULE_RECORDS = f"""
    SELECT * REPLACE (age::DOUBLE AS age), NULL::DOUBLE AS weight_kg, NULL::VARCHAR AS drug_name
    FROM ({RULE_MEASURES}) JOIN ({RULE_KEYWORDS}) USING (note_id)
"""

_REPLY_WITHOUT_CODE_FENCES = strip_sql("regexp_replace(reply, '```(json)?', '', 'g')")
# DuckDB accepts NaN, Infinity and trailing commas outside strings, which are not valid JSON.
_IS_NONSTANDARD_JSON = r"""regexp_matches(
    regexp_replace(cleaned, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'
)"""
CHECKED_REPLIES = f"""
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN reply IS NULL THEN 'no_content'
        WHEN NOT json_valid(cleaned) OR {_IS_NONSTANDARD_JSON} THEN 'bad_json'
        WHEN json_type(try_cast(cleaned AS JSON)) != 'OBJECT' THEN 'not_object'
        WHEN json_keys(try_cast(cleaned AS JSON)) = [] THEN 'empty_object'
        ELSE 'ok' END AS status
    FROM (SELECT DISTINCT *, {strip_sql(f"rtrim({_REPLY_WITHOUT_CODE_FENCES}, '`')")} AS cleaned FROM llm_replies)
"""
VALID_REPLIES = f"SELECT * FROM ({CHECKED_REPLIES}) WHERE status = 'ok'"

REPLY_STATUS = f"SELECT reply_id, note_id, cleaned, status FROM ({CHECKED_REPLIES})"

_CAST_BY_TYPE = {
    "double": "number",
    "int": "if(number = round(number), try_cast(number AS INTEGER), NULL)",
    "string": "if(kind = 'VARCHAR', text, NULL)",
    "array<string>": """if(kind = 'ARRAY', [
        item ->> '$' FOR item IN json_extract(value, '$[*]') IF json_type(item) = 'VARCHAR'
    ], NULL)""",
}
_LAST_VALUES = ", ".join(
    f"last({_CAST_BY_TYPE[data_type]} ORDER BY place) FILTER (key = '{name}') AS {name}"
    for name, data_type in NOTE_FIELDS.items()
)

REPLY_RECORDS = f"""
    SELECT note_id, reply_id, {_LAST_VALUES}
    FROM (
        SELECT note_id, reply_id, entry.id AS place, entry.key, entry.value, entry.type AS kind,
            entry.value ->> '$' AS text,
            if(kind = 'BOOLEAN', (text = 'true')::DOUBLE, {parse_decimal_sql("text")}) AS number
        FROM (
            SELECT * FROM ({VALID_REPLIES})
            QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY replied_at, reply_id) = 1
        ), LATERAL json_each(cleaned) entry
    )
    GROUP BY note_id, reply_id
"""

_EXTRACTED_RECORDS = f"""
    WITH answers AS ({REPLY_RECORDS})
    SELECT * EXCLUDE (reply_id), 'llm' AS source
    FROM answers SEMI JOIN ({NOTES_WITH_TEXT}) USING (note_id)
    UNION ALL BY NAME
    SELECT *, 'rules' AS source FROM ({_RULE_RECORDS}) ANTI JOIN answers USING (note_id)
"""
_FIELDS_WITH_DEFAULTS = """
    coalesce(age, 55) AS age, coalesce(gender, 'Unknown') AS gender,
    coalesce(weight_kg, 75) AS weight_kg, coalesce(drug_name, 'Unknown') AS drug_name,
    coalesce(dosage_mg, 50) AS dosage_mg, coalesce(route, 'Unknown') AS route,
    coalesce(adverse_event, 'Unknown') AS adverse_event,
    coalesce(time_to_onset_days, 3) AS time_to_onset_days,
    coalesce(num_concomitant_drugs, 0) AS num_concomitant_drugs,
    coalesce(symptom_count, 1) AS symptom_count, coalesce(has_comorbidity, 0) AS has_comorbidity,
    coalesce(has_prior_reaction, 0) AS has_prior_reaction,
    coalesce(severity_indicators, []) AS severity_indicators
"""

NOTE_FIELDS_BY_RULES = f"SELECT note_id, {_FIELDS_WITH_DEFAULTS} FROM ({_RULE_RECORDS})"

NOTE_FIELDS_BY_ANY_SOURCE = (
    f"SELECT note_id, source, {_FIELDS_WITH_DEFAULTS} FROM ({_EXTRACTED_RECORDS})"
)

_FIELD_AGREEMENT_TEMPLATE = """
    SELECT '{name}' AS field, count(*) FILTER ({equal}) AS n_equal,
        count(*) FILTER (NOT ({equal})) AS n_different,
        count(*) FILTER (theirs IS NOT NULL AND ours IS NULL) AS n_llm_only,
        count(*) FILTER (theirs IS NULL AND ours IS NOT NULL) AS n_rules_only,
        count(*) FILTER (theirs IS NULL AND ours IS NULL) AS n_neither
    FROM (
        SELECT answers.{name} AS theirs, rules.{name} AS ours
        FROM answers JOIN rules USING (note_id)
    )
"""
_EQUAL_TEXTS = "theirs = ours"
_EQUAL_NUMBERS = "abs(theirs::DOUBLE - ours) < 0.01"
_AGREEMENTS = " UNION ALL ".join(
    _FIELD_AGREEMENT_TEMPLATE.format(
        name=name,
        equal=_EQUAL_TEXTS if NOTE_FIELDS[name] == "string" else _EQUAL_NUMBERS,
    )
    for name in COMPARABLE_FIELDS
)

EXTRACTOR_AGREEMENT = (
    f"WITH answers AS ({REPLY_RECORDS}), rules AS ({_RULE_RECORDS}) {_AGREEMENTS}"
)

DEFAULT_FILL_RATES = f"""
    SELECT source, field, count(*) AS n_notes, count(*) FILTER (is_missing) AS n_defaulted,
        n_defaulted / n_notes AS default_share
    FROM (SELECT source, COLUMNS({list(NOTE_FIELDS)}) IS NULL FROM ({_EXTRACTED_RECORDS}))
    UNPIVOT (is_missing FOR field IN ({", ".join(NOTE_FIELDS)}))
    GROUP BY source, field
"""
