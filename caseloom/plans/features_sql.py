"""DuckDB SQL equivalents of the ``features`` jobs."""

from caseloom.plans.cases_sql import CASE_TABLE
from caseloom.plans.notes_sql import NOTE_FIELDS_BY_ANY_SOURCE, NOTES_WITH_TEXT
from caseloom.vocabulary import FEATURES

_CLIP_BOUNDS = {"age": (0, 120), "weight_kg": (20, 300), "dosage_mg": (0, 10000)}
_CLIPPED_COLUMNS = ", ".join(
    f"if({name} < {low}, {low}, if({name} > {high}, {high}, {name})) AS {name}"
    for name, (low, high) in _CLIP_BOUNDS.items()
)
SEVERITY_CODE = (
    "CASE severity WHEN 'Mild' THEN 0 WHEN 'Moderate' THEN 1 WHEN 'Severe' THEN 2 END"
)


def _medians_sql(cases_query: str) -> str:
    return f"""
        SELECT median(age) AS age_median, median(weight_kg) AS weight_median,
            median(dosage_mg) AS dosage_median
        FROM (SELECT {_CLIPPED_COLUMNS} FROM ({cases_query}))
    """


def with_features_sql(cases_query: str, medians_query: str) -> str:
    """Build SQL that returns the rows of ``cases_query`` with all twelve features.

    ``medians_query`` must return a single row of imputation values.
    """
    return f"""
        WITH medians AS ({medians_query})
        SELECT *,
            CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 ELSE 2 END AS gender_encoded,
            CASE route WHEN 'Oral' THEN 0 WHEN 'Intravenous' THEN 1 WHEN 'Subcutaneous' THEN 2
                WHEN 'Topical' THEN 3 ELSE 4 END AS route_encoded,
            CASE WHEN age > 65 THEN 3 WHEN age > 40 THEN 2 WHEN age > 18 THEN 1 WHEN age > 0 THEN 0
                ELSE 4 END AS age_group,
            if(dosage_mg > (SELECT dosage_median FROM medians), 1, 0) AS high_dose_flag,
            if(age > 65, 1, 0) AS elderly_flag
        FROM (
            SELECT * REPLACE (
                coalesce(age, (SELECT age_median FROM medians)) AS age,
                coalesce(weight_kg, (SELECT weight_median FROM medians)) AS weight_kg,
                coalesce(dosage_mg, (SELECT dosage_median FROM medians)) AS dosage_mg
            )
            FROM (SELECT * REPLACE ({_CLIPPED_COLUMNS}) FROM ({cases_query}))
        )
    """


FIRST_ENTRIES = """
    SELECT * EXCLUDE (entry_id) REPLACE (
        nullif(age, 'NaN') AS age, nullif(weight_kg, 'NaN') AS weight_kg,
        nullif(dosage_mg, 'NaN') AS dosage_mg,
        nullif(time_to_onset_days, 'NaN') AS time_to_onset_days
    )
    FROM trial_cases
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY entry_id) = 1
"""

CLEAN_CASES = f"""
    SELECT * REPLACE (
        {_CLIPPED_COLUMNS}, coalesce(gender, 'Unknown') AS gender, coalesce(route, 'Unknown') AS route
    )
    FROM ({FIRST_ENTRIES}) WHERE severity IS NOT NULL
"""

_CASES_WITH_SPLIT = f"""
    SELECT *, EXISTS (FROM holdout_ids WHERE holdout_ids.report_id = cases.report_id) AS is_test
    FROM ({CLEAN_CASES}) cases
"""
_TRAINING_CASES = f"SELECT * FROM ({_CASES_WITH_SPLIT}) WHERE NOT is_test"

SPLIT_BY_IDS = f"SELECT report_id, severity, is_test FROM ({_CASES_WITH_SPLIT})"

TRAINING_MEDIANS = f"""
    SELECT (SELECT count(*) FROM ({_TRAINING_CASES})) AS n_train, *, dosage_median AS high_dose_threshold
    FROM ({_medians_sql(_TRAINING_CASES)})
"""

LEAK_FREE_FEATURES = f"""
    SELECT report_id, is_test, {", ".join(FEATURES)}, {SEVERITY_CODE} AS severity_encoded
    FROM ({with_features_sql(_CASES_WITH_SPLIT, _medians_sql(_TRAINING_CASES))})
"""

CASE_FEATURES = f"""
    SELECT report_id, {", ".join(FEATURES)}, {SEVERITY_CODE} AS severity_encoded
    FROM ({with_features_sql(CASE_TABLE, _medians_sql(CASE_TABLE))})
"""

CLEANING_PROFILE = " UNION ALL ".join(f"""
    SELECT is_test, '{name}' AS feature, count(*) AS n_cases,
        count(*) FILTER (entered.{name} IS NULL) AS n_missing,
        count(*) FILTER (entered.{name} < {low}) AS n_below,
        count(*) FILTER (entered.{name} > {high}) AS n_above,
        avg(filled.{name}) AS mean_after, stddev_pop(filled.{name}) AS std_after
    FROM ({LEAK_FREE_FEATURES}) filled JOIN ({FIRST_ENTRIES}) entered USING (report_id)
    GROUP BY is_test
    """ for name, (low, high) in _CLIP_BOUNDS.items())

_SCALED_FEATURE_TEMPLATE = """(
    SELECT (own.{name} - center) / if(is_constant, 1, spread)
    FROM (
        SELECT avg({name}) AS center, stddev_pop({name}) AS spread,
            min({name}) = max({name}) AS is_constant
        FROM features WHERE NOT is_test
    )
) AS {name}"""

SCALED_FEATURES = f"""
    WITH features AS ({LEAK_FREE_FEATURES})
    SELECT report_id, is_test, {", ".join(_SCALED_FEATURE_TEMPLATE.format(name=name) for name in FEATURES)}
    FROM features own
"""

CLASS_WEIGHTS = f"""
    SELECT report_id, severity_encoded,
        count(*) OVER () / (
            count(DISTINCT severity_encoded) OVER () * count(*) OVER (PARTITION BY severity_encoded)
        ) AS sample_weight
    FROM ({LEAK_FREE_FEATURES}) WHERE NOT is_test AND severity_encoded IS NOT NULL
"""

_DECILE_TEMPLATE = (
    "if({0} IS NULL, NULL, 10 * (rank() OVER (ORDER BY {0}) - 1) // count(*) OVER ())"
)
_BINNED_FEATURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {_DECILE_TEMPLATE.format(name) if name in _CLIP_BOUNDS else name} AS bin,
        severity_encoded AS label
    FROM training
    """ for name in FEATURES)

MUTUAL_INFORMATION = f"""
    WITH training AS (
        SELECT * FROM ({LEAK_FREE_FEATURES}) WHERE NOT is_test AND severity_encoded IS NOT NULL
    ),
    pairs AS (
        SELECT feature, bin, label, count(*) / (SELECT count(*) FROM training) AS p
        FROM ({_BINNED_FEATURES}) GROUP BY ALL
    ),
    terms AS (
        SELECT feature, p * ln(
            p / sum(p) OVER (PARTITION BY feature, bin) / sum(p) OVER (PARTITION BY feature, label)
        ) AS term
        FROM pairs
    )
    SELECT feature, greatest(sum(term), 0) AS mi_score,
        row_number() OVER (ORDER BY round(greatest(sum(term), 0), 9) DESC, feature)::INTEGER AS rank
    FROM terms GROUP BY feature
"""

_DATED_NOTES = (
    f"FROM ({NOTE_FIELDS_BY_ANY_SOURCE}) JOIN ({NOTES_WITH_TEXT}) USING (note_id)"
)
_UNPIVOT_FEATURES = f"""
    unnest({list(FEATURES)}) AS feature, round(unnest([{", ".join(FEATURES)}]), 9) AS value
"""

NOTE_FEATURE_STABILITY = f"""
    WITH filed AS (SELECT NULL::DATE AS received_month, {_UNPIVOT_FEATURES} FROM ({CASE_FEATURES})),
    noted AS (
        SELECT date_trunc('month', received_at)::DATE AS received_month, {_UNPIVOT_FEATURES}
        FROM ({with_features_sql(_DATED_NOTES, _medians_sql(CASE_TABLE))})
    ),
    binned AS (
        SELECT received_month, feature, if(feature IN {tuple(_CLIP_BOUNDS)} AND value IS NOT NULL, (
            SELECT least(10 * count(*) FILTER (other.value < own.value) // nullif(count(*), 0), 9)
            FROM filed other WHERE other.feature = own.feature
        ), value) AS bin
        FROM (FROM filed UNION ALL FROM noted) own
    ),
    counted AS (
        SELECT months.received_month, feature, count(binned.received_month) AS in_notes,
            count(*) - in_notes AS in_cases
        FROM (SELECT DISTINCT received_month FROM noted) months
        JOIN binned ON coalesce(binned.received_month = months.received_month, true)
        GROUP BY months.received_month, feature, bin
    ),
    shares AS (
        SELECT *, greatest(in_cases / nullif(sum(in_cases) OVER sides, 0), 0.0001) AS p,
            greatest(in_notes / sum(in_notes) OVER sides, 0.0001) AS q
        FROM counted WINDOW sides AS (PARTITION BY received_month, feature)
    )
    SELECT received_month, feature, sum(in_cases)::BIGINT AS n_cases,
        sum(in_notes)::BIGINT AS n_notes, sum((q - p) * ln(q / p)) AS psi
    FROM shares GROUP BY ALL HAVING n_cases > 0
"""
