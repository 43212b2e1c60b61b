"""Small test tables covering edge cases. All patients, notes and replies are synthetic."""

import json
from datetime import datetime, timedelta
from math import inf, nan

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"


def make_timestamp(day_offset: int, seconds: float = 0) -> datetime:
    return datetime(2026, 1, 1) + timedelta(days=day_offset, seconds=seconds)


DEMO = [
    (1, 10, None, "YR", "M", "150", "LBS", "NA", "25Q1", 9),
    (1, 10, "68", "YR", "F", "70", "KG", "US", "25Q1", 10),
    (1, 11, "69", "YR", "F", "70", "KG", "US", "25Q2", 1),
    (2, 10, "7", "Mon\t", "F", "5000", "GMS", None, "25Q1", 11),
    (3, None, "1", f"{NBSP}hr", "m", "6.5e1", " lbs ", "Unknown", "25Q1", 12),
    (4, 40, "7d", "YR", "UNK", "inf", None, "", "25Q2", 2),
    (5, 50, "0", "ZQ", None, "61,5", "KG", "DE", "25Q3", 1),
    (6, 60, " -4 ", None, "NS", "1e999", "KG", "DE", "25Q2", 3),
    (7, 70, "13", "dec", "F ", ".5", "LB", "DE", "25Q2", 4),
    (8, 80, "NaN", "YR", "M", "+80.", "kg", "FR", "25Q2", 5),
    (9, 90, "52", "WK", "M", "", "KG", "JP", "25Q3", 2),
    (-(2**63), 1, "2e17", "DY", "F", "400", "KG", "JP", "25Q1", 14),
    (None, 99, "50", "YR", "M", "80", "KG", "US", "25Q1", 13),
    (None, 99, "adult", "YR", "T", "80", "KG", "US", "25Q3", 3),
]

DRUG = [
    (1, None, "10", None, None, "25Q1", 1),
    (1, "Xalo", "UNK", "MG", f" Oral{NBSP}", "25Q1", 2),
    (1, "Yme", "20", "G", "IV", "25Q1", 3),
    (1, " XALO\t", "20", "mg ", "oral", "25Q3", 1),
    (2, "", None, None, "", "25Q2", 1),
    (2, "Xalo", "UNK", "MG", "INTRAVENOUS", "25Q2", 2),
    (2, "Émol", "20", "MG", "Topical", "25Q2", 3),
    (3, "ÉMOL", None, None, None, "25Q1", 4),
    (3, IDEOGRAPHIC_SPACE, "2e4", "UG", "subcutaneous", "25Q3", 2),
    (5, "Zed", "1,000", "MG", "topical", "25Q1", 5),
    (8, "Xalo", "62.5", "MG", "Oral use", "25Q2", 4),
    (77, "Orphan", "5", "MG", "Oral", "25Q2", 5),
    (None, "Xalo", "5", "MG", "Oral", "25Q2", 6),
]

REAC = [
    (1, None, "25Q1", 1),
    (1, "RASH ", "25Q2", 1),
    (1, "rash", "25Q2", 2),
    *((1, f"Ache {n}", "25Q3", 10 + n) for n in range(7)),
    (2, "", "25Q1", 2),
    (2, "Rash", "25Q1", 3),
    (2, "Œdème", "25Q1", 4),
    (3, None, "25Q1", 5),
    (5, "Fièvre", "25Q4", 1),
    (77, "Rash", "25Q2", 3),
    (None, "Rash", "25Q2", 4),
]

OUTC = [
    (1, "OT", "25Q1", 1),
    (1, "DS", "25Q2", 1),
    (1, "DE", "25Q3", 1),
    (1, "HO", "25Q3", 2),
    (2, None, "25Q3", 3),
    (3, "CA", "25Q1", 2),
    (3, "de", "25Q1", 3),
    (4, "HO ", "25Q2", 2),
    (5, "LT", "25Q1", 4),
    (6, "RI", "25Q2", 3),
    (7, "ZZ", "25Q2", 4),
    (-(2**63), "HO", "25Q2", 7),
    (77, "DE", "25Q2", 5),
    (None, "DE", "25Q2", 6),
]

TRIAL_CASES = [
    (2, 1, 99.0, "Female", 60.0, "A", 5.0, "Oral", "Rash", 1.0, 0, 1, 0, 0, "Severe"),
    (1, 1, nan, None, 10.0, None, 20000.0, None, None, nan, 2, 3, 1, 0, "Mild"),
    (3, 2, 40.0, "Male", 70.0, "A", 5.0, "Oral", "Rash", 1.0, 0, 1, 0, 0, None),
    (4, 2, 41.0, "Male", 70.0, "A", 5.0, "Oral", "Rash", 1.0, 0, 1, 0, 0, "Mild"),
    (5, 3, -3.0, "", 400.0, "", None, "oral", "", None, 1, 2, 0, 0, "Severe"),
    (
        6,
        4,
        inf,
        "male",
        None,
        "B",
        -inf,
        "Topical",
        "Pain",
        2.0,
        24,
        14,
        1,
        0,
        "Moderate",
    ),
    (
        7,
        5,
        18.0,
        "Female",
        80.0,
        "B",
        50.0,
        "Intravenous",
        "Pain",
        2.0,
        0,
        1,
        0,
        0,
        "severe",
    ),
    (
        8,
        6,
        18.1,
        "Male",
        80.0,
        "B",
        50.0,
        "Subcutaneous",
        "Pain",
        2.0,
        0,
        1,
        0,
        0,
        "Mild",
    ),
    (9, 7, 65.0, "Male", 80.1, "B", 51.0, "Oral", "Pain", 2.0, 3, 1, 1, 0, "Mild"),
    (
        10,
        8,
        65.1,
        "Unknown",
        nan,
        "B",
        62.5,
        "Unknown",
        "Pain",
        2.0,
        0,
        9,
        1,
        1,
        "Severe",
    ),
    (11, 9, None, "Female", 55.0, "B", 62.6, "Oral", "Pain", 2.0, 0, 1, 0, 0, "Mild"),
    (
        12,
        10,
        None,
        "Female",
        55.0,
        "B",
        62.6,
        "Oral",
        "Pain",
        2.0,
        0,
        1,
        0,
        0,
        "Severe",
    ),
    (
        13,
        11,
        30.0,
        "Male",
        90.0,
        "B",
        nan,
        "Oral",
        "Pain",
        2.0,
        0,
        2**31 - 1,
        0,
        1,
        "Ungraded",
    ),
]

HOLDOUT_IDS = [(8,), (8,), (9,), (10,), (11,), (2,), (404,), (None,)]

CLINICAL_NOTES = [
    (
        1,
        make_timestamp(0),
        "68 year old male reported severe chest pain 4 hours after taking 100mg orally.",
    ),
    (
        1,
        make_timestamp(0),
        "68 year old male reported severe chest pain 4 hours after taking 100mg orally.",
    ),
    (
        2,
        make_timestamp(0, 5),
        "A 45-year-old woman developed rash. Reported  pain 1.5weeks on, via iv line",
    ),
    (
        3,
        make_timestamp(0, 5),
        f"1068{NBSP}YR-OLD, On warfarin 5mg and taking 10mcg\non\n5mg; no prior reaction",
    ),
    (4, make_timestamp(1), None),
    (5, make_timestamp(1), f" \n{IDEOGRAPHIC_SPACE}"),
    (
        6,
        make_timestamp(1, 86399.999999),
        "experienced  . {dose} 100% \\ 🌡 difficulty; history of the other",
    ),
    (7, make_timestamp(2), "0 year old, 0 mg, 0 days; presented with " + "é" * 70),
    (8, make_timestamp(2), "nothing"),
    (9, make_timestamp(2), "nothing"),
    (10, make_timestamp(2), "nothing"),
    (
        11,
        make_timestamp(3),
        "x " * 15_000 + "she had a fatal fever on día5mg, on 5mgé, on 2.5 mg",
    ),
]

_REPLY_PAYLOAD = {
    "age": "61",
    "gender": 5,
    "weight_kg": True,
    "drug_name": "",
    "dosage_mg": "9 mg",
    "route": "oral",
    "time_to_onset_days": 0.166,
    "num_concomitant_drugs": 2.0,
    "symptom_count": 1.5,
    "has_comorbidity": False,
    "has_prior_reaction": 3_000_000_000,
    "severity_indicators": ["ICU", 1, None, "ICU", ["x"], *"abcdefgh"],
    "Adverse_event": "wrong case",
}

LLM_REPLIES = [
    (2, 1, make_timestamp(0, 30), 200, '{"age": 99}'),
    (
        1,
        1,
        make_timestamp(0, 30),
        200,
        f"```json\n{json.dumps(_REPLY_PAYLOAD)}\n``` `` ",
    ),
    (
        1,
        1,
        make_timestamp(0, 30),
        200,
        f"```json\n{json.dumps(_REPLY_PAYLOAD)}\n``` `` ",
    ),
    (3, 1, make_timestamp(0, 1), 500, '{"age": 1}'),
    (4, 2, make_timestamp(0, 6), None, None),
    (5, 2, make_timestamp(0, 6), 200, None),
    (6, 2, make_timestamp(0, 6), 200, "{'age': 45}"),
    (7, 2, make_timestamp(0, 6), 200, '{"age": 45} Hope that helps!'),
    (8, 2, make_timestamp(0, 6), 200, '[{"age": 45}]'),
    (9, 2, make_timestamp(0, 6), 200, "{ }"),
    (10, 2, make_timestamp(0, 6), 200, ""),
    (11, 2, make_timestamp(0, 6), 200, '{"age": NaN}'),
    (12, 2, make_timestamp(0, 6), 200, '{"age": 45,}'),
    (13, 5, make_timestamp(1, 1), 200, '{"age": 45}'),
    (14, 8, make_timestamp(2, -1), 399, '{"comment": "none", "age": 1, "age": null}'),
    (
        15,
        9,
        make_timestamp(2, 30.000001),
        200,
        '{"age": 1, "age": 200, "severity_indicators": "none"}',
    ),
    (
        16,
        6,
        make_timestamp(2, 0.25),
        200,
        '{"gender": "Female", "dosage_mg": " 1e-7 "}',
    ),
    (17, 404, make_timestamp(2), 200, '{"age": 45}'),
]

SCORE_LOG = [
    (1, "a", 1, make_timestamp(0), 0, 0.6, 0.1, 0.3),
    (1, "a", 1, make_timestamp(0), 0, 0.6, 0.1, 0.3),
    (2, "a", 1, make_timestamp(0, 86399.999999), 1, 0.4, 0.4, 0.2),
    (3, "a", 2, make_timestamp(1), 2, 0.0, 0.5, 0.5),
    (4, "a", 3, make_timestamp(30), 2, -0.0, 0.0, 1.0),
    (5, "a", 4, make_timestamp(31), 0, 0.12345, 0.27656, 0.59999),
    (6, "a", 5, make_timestamp(32), None, 0.00015, 0.00025, 0.9),
    (7, "a", 6, make_timestamp(32), -1, 0.7, 0.7, 0.7),
    (8, "a", 7, make_timestamp(32), 0, nan, 0.5, 0.5),
    (8, "a", 7, make_timestamp(32), 0, nan, 0.5, 0.5),
    (9, "a", 8, make_timestamp(32), 0, 1.1, 0.0, 0.0),
    (10, 'B, "small"', 1, make_timestamp(5), 0, 0.35, 0.3, 0.35),
    (11, 'B, "small"', 2, make_timestamp(5), 2, 0.35, 0.3, 0.35),
    (12, "failing", 1, make_timestamp(5), 0, None, 0.5, 0.5),
    (13, "sure", 1, make_timestamp(70), 2, 0.1, 0.1, 0.8),
    (14, " tied/twin ", 1, make_timestamp(70), 2, 0.1, 0.1, 0.8),
]

TUNING_FITS = [
    (1, 1, "tree_boosting", "max_depth=4;min_child_weight=1", 0, nan, 1.0),
    (9, 1, "tree_boosting", "max_depth=4;min_child_weight=1", 0, 0.5, nan),
    (2, 1, "tree_boosting", "max_depth=4;min_child_weight=1", 1, 0.7, 3.0),
    (3, 1, "tree_boosting", "max_depth=8", 0, 0.6000000001, None),
    (4, 1, "tree_boosting", "max_depth=6", 0, 0.1, 2.0),
    (5, 1, "tree_boosting", "max_depth=2", 0, 0.9, 2.0),
    (6, 1, "tree_boosting", "max_depth=2", 1, None, 2.0),
    (7, 1, "tree_boosting", "max_depth=3", 1, nan, 2.0),
    (8, 1, "other/model", "a=1;;bare;a=2=3; b = ;=x", 0, -0.5, 2.0),
    (10, 2, "random_forest", "max_depth=8", 0, None, 2.0),
    (11, 3, "logistic_regression", "", 0, 0.4, 2.0),
]

PRODUCTION_MODEL = [
    ("intercept", 0, None, 5.0, 2.0, 0.4, -0.6, 0.2),
    ("dosage_mg", 2, 62.5, 171.0, 410.0, -0.1, 0.0, 0.1),
    ("age", 2, 58.5, 54.0, 20.0, -0.1, -0.3, 0.4),
    ("weight_kg", 3, None, 75.0, 20.0, 0.1, 0.0, -0.1),
    ("symptom_count", 1, None, 2.0, 0.0, -0.3, 0.0, 0.3),
    ("high_dose_flag", 4, None, 0.4, 0.5, -0.1, -0.1, 0.2),
    ("time_to_onset_days", 5, 3.0, 0.1, 0.3, -0.1, 0.0, 0.1),
    ("Age_Group", 6, None, 2.0, 1.0, 0.1, 0.2, -0.1),
]

TABLES = {
    "demo": DEMO,
    "drug": DRUG,
    "reac": REAC,
    "outc": OUTC,
    "trial_cases": TRIAL_CASES,
    "holdout_ids": HOLDOUT_IDS,
    "clinical_notes": CLINICAL_NOTES,
    "llm_replies": LLM_REPLIES,
    "score_log": SCORE_LOG,
    "tuning_fits": TUNING_FITS,
    "production_model": PRODUCTION_MODEL,
}
