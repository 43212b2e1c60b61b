"""A subset of the expected output rows for jobs run on ``awkward_tables``, calculated by hand."""

from datetime import date
from math import log
from statistics import pstdev

EXPECTED_ROWS_BY_JOB = {
    "merge_follow_ups": [
        (2, 10, "25Q1", "25Q1", [1], "Mild", "Severe"),
        (3, None, "25Q1", "25Q1", [], "Moderate", "Moderate"),
        (9, 90, "25Q3", "25Q3", [], None, None),
    ],
    "load_reconciliation": [
        ("demo", 14, 2, 10, 2, 1, 0, 2, 8),
        ("drug", 13, 1, 6, 6, 2, 1, 1, 4),
    ],
    "unmapped_codes": [("dose_amt", "UNK", 2, 2, "25Q1"), ("sex", "T", 1, 0, "25Q3")],
    "enrich_case_counts": [
        (1, 4, 10, 1, 8),
        (2, 3, 3, 1, 2),
        (3, 2, 1, 0, 1),
        (4, 0, 0, 0, 1),
    ],
    "enriched_case_table": [
        (
            2,
            10,
            7 / 12,
            "Female",
            5000.0,
            None,
            "",
            None,
            "Unknown",
            "",
            "Mild",
            1,
            2,
            0,
            0,
            "25Q1",
        )
    ],
    "severity_distribution": [
        ("Mild", 4, 0.5),
        ("Moderate", 1, 0.125),
        ("Severe", 3, 0.375),
    ],
    "severity_by_age_group": [(0, "Mild", 2, 1, 0.5), (4, "Severe", 1, 0, 0.5)],
    "severity_by_quarter_country": [
        ("25Q1", "Unknown", 2, 1, 1, 0, 0, 0.0),
        ("25Q2", "FR", 1, 0, 0, 0, 1, None),
    ],
    "severity_by_drug": [("xalo", 2, 1, 0, 1, 0.5), ("émol", 2, 1, 1, 0, 0.0)],
    "top_reactions_per_drug": [("xalo", 1, "rash", 2, 1), ("xalo", 5, "ache 3", 1, 1)],
    "cleaning_profile": [
        (True, "age", 4, 2, 0, 0, 32.825, pstdev([65.1, 18.1, 18.1, 30]))
    ],
    "note_input_drift": [
        (
            date(2026, 1, 1),
            "has_prior_reaction",
            8,
            9,
            log(9 / 8) / 9 + 0.9991 / 9 * log(1e4 / 9),
        )
    ],
    "align_features": [
        (1, [3, 58.5, 10000, 20, 1, 0, 0]),
        (8, [9, 65.1, 62.5, 0, 0, 0, 0]),
    ],
    "roc_points": [
        ('B, "small"', "Mild", 0.35, 1, 1, 1.0, 1.0),
        ("a", "Severe", 1.0, 1, 0, 0.5, 0.0),
    ],
    "calibration_bins": [("a", "Mild", 0, 2, 0.0, 0.0), ("a", "Mild", 5, 1, 0.6, 1.0)],
    "brier_scores": [("sure", "Severe", 1, 0.04), ('B, "small"', "Mild", 2, 0.2725)],
    "abstain_sweep": [("a", 0.6, 2, 3, 40.0, 1.0), ("sure", 0.9, 0, 1, 0.0, 0.0)],
    "final_settings": [
        (1, "tree_boosting", "max_depth", "4"),
        (1, "tree_boosting", "min_child_weight", "5"),
        (1, "other/model", "a", "2=3"),
        (3, "logistic_regression", "C", "1.0"),
    ],
    "extractor_agreement": [
        ("age", 0, 1, 1, 0, 2),
        ("time_to_onset_days", 1, 0, 0, 0, 3),
    ],
    "default_fill_rates": [
        ("llm", "age", 4, 2, 0.5),
        ("rules", "weight_kg", 5, 5, 1.0),
    ],
}
