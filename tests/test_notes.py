"""Tests for note field extraction. All notes and LLM responses are synthetic."""

import json
import math
import random
import re
import time

from pyspark.sql.functions import lit, struct

from caseloom.functions import note_rules, replies
from caseloom.operators.notes import FIELD_DEFAULTS
from caseloom.plans import notes, scoring
from caseloom.vocabulary import NOTE_FIELDS
from tests import awkward_tables
from tests.support import add_rows, collect_by_key, evaluate_column_function


def as_struct(fields):
    return struct(*(value.alias(name) for name, value in fields.items()))


def extract_with_rules(spark, texts, rules=note_rules.rule_fields):
    return evaluate_column_function(
        spark, lambda note: as_struct(rules(note)), [text.lower() for text in texts]
    )


RULE_EXAMPLES = [
    ("68 year old", "age", 68),
    ("45-year-old", "age", None),
    ("68 years old", "age", None),
    ("1068 yr-old", "age", 68),
    ("45 year old male patient", "gender", "Male"),
    ("35 year old female patient", "gender", "Female"),
    ("the dose", "gender", "Male"),
    ("other dose", "gender", "Female"),
    ("dose", "gender", "Unknown"),
    ("100MG", "dosage_mg", 100),
    ("2.5 mg", "dosage_mg", 2.5),
    ("100mcg", "dosage_mg", None),
    ("4 hours", "time_to_onset_days", 4 / 24),
    ("3 weeks, 2 days", "time_to_onset_days", 21),
    ("one week", "time_to_onset_days", None),
    ("intravenous, then a tablet", "route", "Oral"),
    ("by iv line", "route", "Intravenous"),
    ("(iv)", "route", "Unknown"),
    ("difficulty, severe", "severity_indicators", ["severe", "icu"]),
    ("on warfarin 5mg and taking 10mg", "num_concomitant_drugs", 1),
    ("on 5 mg", "num_concomitant_drugs", 0),
    ("history of", "has_comorbidity", 1),
    ("no prior reaction", "has_prior_reaction", 1),
    ("chest pain pain", "symptom_count", 2),
    ("well", "symptom_count", 1),
    ("developed rash. reported pain.", "adverse_event", "pain"),
    ("reported " + "x" * 80, "adverse_event", "x" * 60),
    ("well", "adverse_event", "Unknown"),
]
KEYWORDS = [
    ("gender", "Female", "female, woman ,she ,her "),
    ("gender", "Male", "male, man ,he ,his "),
    ("route", "Oral", "oral,tablet"),
    ("route", "Intravenous", "intravenous, iv "),
    ("route", "Subcutaneous", "subcutaneous"),
    ("route", "Topical", "topical"),
    (
        "has_comorbidity",
        1,
        "pre-existing,history of,diabetes,hypertension,cardiac,renal",
    ),
    ("has_comorbidity", 1, "hepatic,comorbidity,condition"),
    ("has_prior_reaction", 1, "prior reaction,previous reaction,allergy,prior adverse"),
]
SEVERITY_KEYWORDS = (
    "severe serious critical life-threatening hospitalized emergency fatal death icu"
)
SYMPTOMS = (
    "pain nausea vomiting headache rash fever dizziness fatigue chest breathing hypotension "
    "hypertension dyspnea edema urticaria"
)


def test_rules_match_every_keyword(spark):
    examples = [
        (word, name, value)
        for name, value, words in KEYWORDS
        for word in words.split(",")
    ]
    examples.append(
        (SEVERITY_KEYWORDS, "severity_indicators", SEVERITY_KEYWORDS.split())
    )
    examples.append((SYMPTOMS, "symptom_count", 15))
    actual = extract_with_rules(spark, [text for text, _, _ in examples])
    assert [
        (text, name, row[name]) for (text, name, _), row in zip(examples, actual)
    ] == examples


def test_rules_extract_expected_values(spark):
    actual = extract_with_rules(spark, [text for text, _, _ in RULE_EXAMPLES])
    assert [
        (text, name, row[name]) for (text, name, _), row in zip(RULE_EXAMPLES, actual)
    ] == RULE_EXAMPLES


def test_optimized_regexes_match_reference_regexes(spark):
    rng = random.Random(7)
    tokens = [
        *"on taking 5 12 . 3.5 mg mcg day week hour é _ ½ x - ,".split(),
        *"      \n\r",
    ]
    texts = ["".join(rng.choices(tokens, k=60)) for _ in range(3000)]
    drug_mention_pattern = (
        r"\b(?:taking|on|prescribed|administered)\b[^\n]*?\b\w+(?:mg|mcg)\b"
    )
    actual = extract_with_rules(spark, texts, note_rules.measured_fields)
    for text, row in zip(texts, actual):
        dose_match = re.search(r"(\d+(?:\.\d+)?)\s*mg", text)
        assert row["dosage_mg"] == (dose_match and float(dose_match[1])), text
        assert row["num_concomitant_drugs"] == len(
            re.findall(drug_mention_pattern, text)[1:]
        ), text
    assert any(row["num_concomitant_drugs"] for row in actual)


def test_long_notes_are_fully_parsed_in_linear_time(spark):
    suffix = "\n7 year old on 1mg, on 2mg"
    texts = [filler * 200_000 + suffix for filler in ("on ", "1", " ", "1 ", "a")]
    start_time = time.monotonic()
    actual = extract_with_rules(spark, texts)
    assert time.monotonic() - start_time < 60
    for row in actual:
        assert (row["age"], row["dosage_mg"], row["num_concomitant_drugs"]) == (7, 1, 1)


def get_strict_parse_status(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "bad_json"
    return (
        "not_object"
        if not isinstance(value, dict)
        else "ok" if value else "empty_object"
    )


def test_response_status_matches_strict_json_parser(spark):
    rng = random.Random(8)
    valid_json = [
        '{"a": [1, {"b": "\\"x\\u00e9"}], "c": -1.5e3, "d": null}',
        "{}",
        "[1]",
        '"s"',
        "10",
    ]
    mutations = [
        *"{}[],:\"'\\01.+-e x\n\t\f/",
        "NaN",
        "Infinity",
        "true",
        "/**/",
        "\xa0",
        "",
    ]
    texts = [
        "{}]",
        "{},1",
        "{} {}",
        "1,[2",
        "01",
        '{"a": 1.}',
        '{"a": +1}',
        "{a: 1}",
        "nul",
    ]
    for _ in range(4000):
        text = rng.choice(valid_json)
        pos = rng.randrange(len(text) + 1)
        texts.append(
            (
                text[:pos] + rng.choice(mutations) + text[pos + rng.randrange(2) :]
            ).strip()
        )
    actual = evaluate_column_function(
        spark, lambda text: replies.get_response_status(lit(200), text), texts
    )
    assert dict(zip(texts, actual)) == {
        text: get_strict_parse_status(text) for text in texts
    }


def test_strips_code_fences_and_trailing_backticks(spark):
    expected = {
        "```json\n{}\n```": "{}",
        "```JSON{}": "JSON{}",
        "\xa0{} `` \n": "{}",
        "````a` `": "`a`",
    }
    assert evaluate_column_function(spark, replies.clean_reply, [*expected, None]) == [
        *expected.values(),
        None,
    ]


REPLY_EXAMPLES = [
    ("age", "68", 68),
    ("age", '" 6.8e1 "', 68),
    ("age", "true", 1),
    ("age", '"true"', None),
    ("age", "1e999", None),
    ("age", '"NaN"', None),
    ("age", "[68]", None),
    ("age", "1" + "0" * 40, 1e40),
    ("age", repr(math.pi), math.pi),
    ("symptom_count", "2.0", 2),
    ("symptom_count", '"2"', 2),
    ("symptom_count", "1.5", None),
    ("symptom_count", "-2147483648", -(2**31)),
    ("symptom_count", "2147483648", None),
    ("gender", r'" ~M\"\\\u00e9\n"', ' ~M"\\é\n'),
    ("gender", '""', ""),
    ("gender", "5", None),
    ("gender", '{"gender": "Male"}', None),
    ("gender", json.dumps('\\"' * 50_000), '\\"' * 50_000),
    (
        "severity_indicators",
        '["a", 1, null, ["b"], {"c": "d"}, "", "a"]',
        ["a", "", "a"],
    ),
    ("severity_indicators", '"[\\"a\\"]"', None),
    ("severity_indicators", "[]", []),
]


def test_mistyped_field_is_null_without_affecting_other_fields(spark):
    texts = [
        f'{{"{name}": 0, "x": {{"k": 1, "k": 2}}, "{name}": {value}, "rout\\u0065": "Oral"}}'
        for name, value, _ in REPLY_EXAMPLES
    ]
    actual = evaluate_column_function(
        spark,
        lambda text: as_struct(
            replies.extract_response_fields(replies.parse_json_object(text))
        ),
        texts,
    )
    for (name, value, expected), row in zip(REPLY_EXAMPLES, actual, strict=True):
        assert row[name] == expected, value
    assert {row["route"] for row in actual} == {"Oral"}


def test_note_fields_use_single_source_with_default_fallback(spark, awkward_dir):
    actual = collect_by_key(notes.extract_note_fields(spark, awkward_dir), "note_id")
    assert sorted(actual) == [1, 2, 3, 6, 7, 8, 9, 10, 11]
    assert [actual[1][name] for name in ("source", "age", "dosage_mg")] == [
        "llm",
        61,
        50,
    ]
    assert [actual[7][name] for name in ("source", "age", "dosage_mg")] == [
        "rules",
        0,
        0,
    ]
    assert actual[8] == {"note_id": 8, "source": "llm", **FIELD_DEFAULTS}


def test_llm_prompts_end_with_verbatim_note(spark, awkward_dir):
    actual = collect_by_key(notes.build_llm_requests(spark, awkward_dir), "note_id")
    texts = {
        note_id: text
        for note_id, _, text in awkward_tables.CLINICAL_NOTES
        if text and text.strip()
    }
    assert set(actual) == set(texts)
    [instruction] = {
        actual[note_id]["prompt"].removesuffix(f"Clinical note:\n{texts[note_id]}\n")
        for note_id in actual
    }
    assert all(
        name in instruction for name in [*NOTE_FIELDS, "Subcutaneous", "Female", "null"]
    )
    assert {(row["temperature"], row["max_tokens"]) for row in actual.values()} == {
        (0, 600)
    }


def test_review_cards(spark, awkward_dir):
    actual = collect_by_key(notes.note_review_cards(spark, awkward_dir), "note_id")
    assert actual[1] == {
        "note_id": 1,
        "preview": awkward_tables.CLINICAL_NOTES[0][2] + "...",
        "age_text": "61 yrs",
        "gender": "Unknown",
        "dosage_text": "50 mg",
        "route": "oral",
        "onset_text": "0.166 days",
        "concomitant_text": "2",
        "comorbidity": "No",
        "prior_reaction": "No",
        "indicators": ["ICU", "ICU", *"abcdef"],
    }
    assert actual[3]["prior_reaction"] == "Yes"
    assert actual[6]["dosage_text"] == "0.0000001 mg"
    assert actual[11]["preview"] == "x " * 60 + "..."


def test_severity_keywords_do_not_affect_score(spark, tmp_path):
    texts = ["70 year old with rash", "70 year old with rash: severe, fatal, critical"]
    add_rows(
        tmp_path,
        "clinical_notes",
        [(i, awkward_tables.make_timestamp(0), text) for i, text in enumerate(texts)],
    )
    add_rows(tmp_path, "llm_replies", [])
    add_rows(tmp_path, "production_model", awkward_tables.PRODUCTION_MODEL)
    actual = collect_by_key(scoring.score_notes(spark, str(tmp_path)), "note_id")
    assert actual[0]["prob_severe"] == actual[1]["prob_severe"]
    assert actual[1]["extracted_fields"]["severity_indicators"] == [
        "severe",
        "critical",
        "fatal",
    ]
