"""Names and constants shared across the library."""

SEED = 42
UNKNOWN = "Unknown"

# Each value's tuple index is its encoding in the feature table.
SEVERITIES = ("Mild", "Moderate", "Severe")
GENDERS = ("Male", "Female", UNKNOWN)
ROUTES = ("Oral", "Intravenous", "Subcutaneous", "Topical", UNKNOWN)

N_CLASSES = len(SEVERITIES)
MILD, MODERATE, SEVERE = range(N_CLASSES)

# Columns that hold the unrounded probability of each severity, in the order of SEVERITIES.
PROBABILITY_COLUMNS = ("p_mild", "p_moderate", "p_severe")

# Predictions with confidence below this threshold go to human review.
REVIEW_THRESHOLD = 0.60

# Minimum macro F1; a model below this is no better than random guessing.
QUALITY_GATE = 0.33

# Plausible range of each measured quantity; values outside are clipped.
MEASURE_BOUNDS = {
    "age": (0.0, 120.0),
    "weight_kg": (20.0, 300.0),
    "dosage_mg": (0.0, 10000.0),
}
MEASURES = tuple(MEASURE_BOUNDS)

# Model inputs, in order.
FEATURES = (
    "age",
    "weight_kg",
    "dosage_mg",
    "num_concomitant_drugs",
    "symptom_count",
    "has_comorbidity",
    "has_prior_reaction",
    "gender_encoded",
    "route_encoded",
    "age_group",
    "high_dose_flag",
    "elderly_flag",
)

# Fields extracted from a clinical note, with their types.
NOTE_FIELDS = {
    "age": "double",
    "gender": "string",
    "weight_kg": "double",
    "drug_name": "string",
    "dosage_mg": "double",
    "route": "string",
    "adverse_event": "string",
    "time_to_onset_days": "double",
    "num_concomitant_drugs": "int",
    "symptom_count": "int",
    "has_comorbidity": "int",
    "has_prior_reaction": "int",
    "severity_indicators": "array<string>",
}
