"""DuckDB SQL equivalents of the ``streams`` job outputs after all input has been processed."""

from caseloom.plans.notes_sql import NOTES_WITH_TEXT, VALID_REPLIES
from caseloom.plans.score_log_sql import (
    LABELLED_SCORES,
    VALID_SCORES,
    average_metrics_sql,
    round_half_even_sql,
)
from caseloom.plans.scoring_sql import SCORED_NOTES

NOTE_PREDICTIONS = (
    f"SELECT * EXCLUDE (model_name, extracted_fields) FROM ({SCORED_NOTES})"
)

REPLY_DECISIONS = f"""
    SELECT note.note_id, if(reply_id IS NULL, 'rules', 'llm') AS source, reply_id,
        (epoch_us(replied_at) - epoch_us(received_at)) / 1e6 AS wait_seconds
    FROM ({NOTES_WITH_TEXT}) note
    LEFT JOIN ({VALID_REPLIES}) answer
        ON answer.note_id = note.note_id
        AND replied_at BETWEEN received_at AND received_at + INTERVAL 30 SECONDS
    QUALIFY row_number() OVER (PARTITION BY note.note_id ORDER BY replied_at, reply_id) = 1
"""

DAILY_REVIEW_RATES = f"""
    SELECT model_name, scored_at::DATE AS scored_on, count(*) AS n_scored,
        count(*) FILTER (highest < 0.6) AS n_review, 100 * n_review / n_scored AS review_pct
    FROM ({VALID_SCORES}) GROUP BY 1, 2
"""

_SCORES_WITH_WEEKLY_WINDOWS = f"""
    SELECT *, scored_at::DATE - unnest(range(7))::INTEGER AS window_start FROM ({LABELLED_SCORES})
"""

WEEKLY_QUALITY = f"""
    SELECT model_name, window_start, n, accuracy, f1_macro,
        {round_half_even_sql("f1_macro", 4)} < 0.33 AS below_gate
    FROM ({average_metrics_sql(_SCORES_WITH_WEEKLY_WINDOWS, "model_name, window_start")})
"""
