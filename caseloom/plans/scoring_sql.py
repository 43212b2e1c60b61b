"""DuckDB SQL equivalents of the ``scoring`` jobs, using the ``production_model`` table."""

from caseloom.plans import score_log_sql
from caseloom.plans.cases_sql import FILED_REPORTS
from caseloom.plans.features_sql import FIRST_ENTRIES, SEVERITY_CODE, with_features_sql
from caseloom.plans.notes_sql import (
    CHECKED_REPLIES,
    NOTE_FIELDS_BY_ANY_SOURCE,
    NOTES_WITH_TEXT,
)
from caseloom.plans.score_log_sql import (
    CLASS_NAME,
    PREDICTION,
    VERDICT_COLUMNS,
    round_half_even_sql,
)
from caseloom.vocabulary import FEATURES, NOTE_FIELDS

_SAVED_MEDIANS = """
    SELECT max(fill_value) FILTER (feature = 'age') AS age_median,
        max(fill_value) FILTER (feature = 'weight_kg') AS weight_median,
        max(fill_value) FILTER (feature = 'dosage_mg') AS dosage_median
    FROM production_model
"""
_MODEL_TERMS = "(SELECT list(model ORDER BY feature_no, feature) FROM production_model model) AS terms"
_FEATURE_VALUE = f"""coalesce(
    CASE term.feature {" ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)} END, 0
)::DOUBLE"""


def _score_cases_sql(cases_query: str) -> str:
    scaled_feature = (
        f"({_FEATURE_VALUE} - term.center) / if(term.spread = 0, 1, term.spread)"
    )
    logits = ", ".join(
        f"list_sum([term.{weight_col} * if(term.feature = 'intercept', 1, {scaled_feature}) FOR term IN terms])"
        for weight_col in ("w_mild", "w_moderate", "w_severe")
    )
    return f"""
        WITH inputs AS (SELECT *, {_MODEL_TERMS} FROM ({with_features_sql(cases_query, _SAVED_MEDIANS)})),
        summed AS (SELECT *, [{logits}] AS scores FROM inputs),
        raised AS (SELECT *, [exp(s - list_max(scores)) FOR s IN scores] AS odds FROM summed),
        shared AS (
            SELECT *, odds[1] / list_sum(odds) AS p_mild, odds[2] / list_sum(odds) AS p_moderate,
                odds[3] / list_sum(odds) AS p_severe
            FROM raised
        )
        SELECT * EXCLUDE (terms), 'production_model' AS model_name, {PREDICTION} FROM shared
    """


MODEL_INPUTS = f"""
    SELECT report_id, [{_FEATURE_VALUE} FOR term IN terms IF term.feature != 'intercept'] AS feature_values
    FROM (SELECT *, {_MODEL_TERMS} FROM ({with_features_sql(FIRST_ENTRIES, _SAVED_MEDIANS)}))
"""

SCORED_CASES = (
    f"SELECT report_id, {VERDICT_COLUMNS} FROM ({_score_cases_sql(FIRST_ENTRIES)})"
)

SCORED_UNLABELLED_REPORTS = f"""
    SELECT report_id, quarter, {VERDICT_COLUMNS} FROM ({_score_cases_sql(FILED_REPORTS)}) WHERE severity IS NULL
"""

_SCORED_HOLDOUT_CASES = f"""
    SELECT *, {SEVERITY_CODE} AS label
    FROM ({_score_cases_sql(FIRST_ENTRIES)}) SEMI JOIN holdout_ids USING (report_id)
    WHERE label IS NOT NULL
"""

HOLDOUT_CLASS_REPORT = f"""
    WITH held_out AS ({_SCORED_HOLDOUT_CASES})
    SELECT item, "precision", recall, f1, support, auc, brier
    FROM ({score_log_sql.class_report("FROM held_out", "model_name")})
    LEFT JOIN ({score_log_sql.auc_per_class_sql("FROM held_out", "model_name")}) a ON a.class_name = item
    LEFT JOIN ({score_log_sql.brier_scores_sql("FROM held_out", "model_name")}) b ON b.class_name = item
"""

SUBGROUP_PERFORMANCE = f"""
    WITH members AS (
        SELECT *, unnest(['age_group', 'gender_encoded', 'route_encoded']) AS dimension,
            unnest([age_group, gender_encoded, route_encoded]) AS code
        FROM ({_SCORED_HOLDOUT_CASES})
    )
    SELECT dimension, code, n AS n_cases, n_review, accuracy, f1_macro, severe_recall
    FROM ({score_log_sql.average_metrics_sql("FROM members", "dimension, code")})
    JOIN (
        SELECT dimension, code, count(*) FILTER (highest < 0.6) AS n_review
        FROM members GROUP BY ALL
    ) USING (dimension, code)
"""

_NOTE_RECORDS = f"""
    SELECT *, struct_pack({", ".join(NOTE_FIELDS)}) AS extracted_fields
    FROM ({NOTE_FIELDS_BY_ANY_SOURCE}) JOIN ({NOTES_WITH_TEXT}) USING (note_id)
"""

SCORED_NOTES = f"""
    SELECT note_id, received_at, source, model_name, {CLASS_NAME.format("predicted")} AS prediction,
        {round_half_even_sql("highest * 100", 1)} AS confidence, {round_half_even_sql("p_mild * 100", 1)} AS prob_mild,
        {round_half_even_sql("p_moderate * 100", 1)} AS prob_moderate,
        {round_half_even_sql("p_severe * 100", 1)} AS prob_severe,
        highest < 0.6 AS needs_review, extracted_fields
    FROM ({_score_cases_sql(_NOTE_RECORDS)})
"""

NOTES_SCORED_FROM_FIRST_ANSWERS = f"""
    WITH answers AS (
        SELECT *, coalesce(replied_at > received_at + INTERVAL 30 SECOND, false) AS is_late
        FROM ({NOTES_WITH_TEXT}) LEFT JOIN ({CHECKED_REPLIES}) USING (note_id)
        QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY replied_at, reply_id) = 1
    )
    SELECT note_id, if(is_late, 'timeout', coalesce(status, 'no_response')) AS status, source,
        prediction, confidence, prob_mild, prob_moderate, prob_severe, needs_review,
        unnest(extracted_fields)
    FROM answers JOIN (
        WITH llm_replies AS (
            SELECT reply_id, note_id, replied_at, http_status, reply FROM answers WHERE NOT is_late
        )
        {SCORED_NOTES}
    ) USING (note_id)
"""

PROBABILITY_SERIES = f"""
    SELECT note_id, class_name, bar_no, "percent", printf('%.1f%%', "percent") AS caption,
        class_name = prediction AS is_predicted
    FROM (
        SELECT note_id, prediction, unnest(['Severe', 'Moderate', 'Mild']) AS class_name,
            unnest([1, 2, 3]) AS bar_no,
            unnest([prob_severe, prob_moderate, prob_mild]) AS "percent"
        FROM ({SCORED_NOTES})
    )
"""

REVIEW_QUEUE = f"""
    SELECT note_id, received_at::DATE AS received_on,
        row_number() OVER (
            PARTITION BY received_at::DATE ORDER BY prob_severe DESC, received_at, note_id
        ) AS queue_no,
        prediction, confidence, prob_severe, extracted_fields.severity_indicators
    FROM ({SCORED_NOTES}) WHERE needs_review
"""
