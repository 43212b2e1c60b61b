"""DuckDB SQL equivalents of the ``score_log`` jobs.

The metric query builders take ``scores_query``, which must return ``label``, ``predicted`` and the
probability columns, and ``group_by``, a comma-separated list of grouping columns.
"""

CLASS_NAME = "['Mild', 'Moderate', 'Severe'][{} + 1]"
PREDICTION = """
    greatest(p_mild, p_moderate, p_severe) AS highest,
    list_position([p_mild, p_moderate, p_severe], greatest(p_mild, p_moderate, p_severe)) - 1
        AS predicted
"""


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds half to even, based on the value's shortest decimal representation."""
    scaled = f"(({expr})::VARCHAR::DECIMAL(38, 22) * {10**decimals})"
    is_tie = f"{scaled} - floor({scaled}) = 0.5"
    return f"(if({is_tie}, 2 * round({scaled} * 0.5), round({scaled}))::DOUBLE / {10**decimals})"


VERDICT_COLUMNS = f"""
    predicted AS prediction_encoded, {CLASS_NAME.format("predicted")} AS prediction_label,
    {round_half_even_sql("highest", 4)} AS confidence, {round_half_even_sql("p_mild", 4)} AS prob_mild,
    {round_half_even_sql("p_moderate", 4)} AS prob_moderate, {round_half_even_sql("p_severe", 4)} AS prob_severe,
    highest < 0.6 AS needs_review
"""


def _one_vs_rest_sql(scores_query: str) -> str:
    return f"""
        SELECT *, {CLASS_NAME.format("k")} AS class_name,
            [p_mild, p_moderate, p_severe][k + 1] AS p, (label = k)::INTEGER AS y
        FROM (SELECT *, unnest([0, 1, 2]) AS k FROM ({scores_query}))
    """


def _per_class_metrics_sql(scores_query: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, class_name, sum(y)::BIGINT AS support,
            count(*) FILTER (predicted = k) AS n_predicted,
            count(*) FILTER (predicted = k AND label = k) AS hits,
            if(hits = 0, 0, hits / n_predicted) AS "precision",
            if(hits = 0, 0, hits / support) AS recall,
            if(hits = 0, 0, 2 * hits / (support + n_predicted)) AS f1
        FROM ({_one_vs_rest_sql(scores_query)}) GROUP BY {group_by}, class_name
    """


def average_metrics_sql(scores_query: str, group_by: str) -> str:
    average_exprs = ", ".join(
        f"""avg("{name}") FILTER (support + n_predicted > 0) AS {name}_macro,
            sum("{name}" * support) / sum(support) AS {name}_weighted"""
        for name in ("precision", "recall", "f1")
    )
    return f"""
        SELECT {group_by}, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy, {average_exprs},
            max(f1) FILTER (class_name = 'Mild') AS f1_mild,
            max(f1) FILTER (class_name = 'Moderate') AS f1_moderate,
            max(f1) FILTER (class_name = 'Severe') AS f1_severe,
            max(recall) FILTER (class_name = 'Severe' AND support > 0) AS severe_recall
        FROM ({_per_class_metrics_sql(scores_query, group_by)}) GROUP BY {group_by}
    """


def class_report(scores_query: str, group_by: str) -> str:
    return f"""
        WITH averages AS ({average_metrics_sql(scores_query, group_by)})
        SELECT {group_by}, class_name AS item, "precision", recall, f1, support
        FROM ({_per_class_metrics_sql(scores_query, group_by)})
        UNION ALL
        SELECT {group_by}, 'macro avg', precision_macro, recall_macro, f1_macro, n FROM averages
        UNION ALL
        SELECT {group_by}, 'weighted avg', precision_weighted, recall_weighted, f1_weighted, n
        FROM averages
        UNION ALL
        SELECT {group_by}, 'accuracy', accuracy, accuracy, accuracy, n FROM averages
    """


def auc_per_class_sql(scores_query: str, group_by: str) -> str:
    """Build SQL for per-class AUC using the rank-sum formula, with average ranks for ties."""
    return f"""
        SELECT {group_by}, class_name, sum(y)::BIGINT AS n_positive, sum(1 - y)::BIGINT AS n_negative,
            (sum(y * place) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by}, k ORDER BY p)
                + (count(*) OVER (PARTITION BY {group_by}, k, p) - 1) / 2 AS place
            FROM ({_one_vs_rest_sql(scores_query)})
        )
        GROUP BY {group_by}, class_name
    """


def brier_scores_sql(scores_query: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, class_name, count(*) AS n, avg((p - y) ** 2) AS brier
        FROM ({_one_vs_rest_sql(scores_query)}) GROUP BY {group_by}, class_name
    """


_HEADLINE_METRICS = (
    "f1_macro",
    "f1_weighted",
    "precision_macro",
    "recall_macro",
    "f1_mild",
    "f1_moderate",
    "f1_severe",
    "auc_roc",
)


def _headline_metrics_sql(scores_query: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, {", ".join(f"{round_half_even_sql(name, 4)} AS {name}" for name in _HEADLINE_METRICS)}
        FROM ({average_metrics_sql(scores_query, group_by)})
        JOIN (
            SELECT {group_by}, if(count(auc) = 3, avg(auc), NULL) AS auc_roc
            FROM ({auc_per_class_sql(scores_query, group_by)}) GROUP BY {group_by}
        ) USING ({group_by})
    """


_IS_VALID_SCORE = (
    "p_mild BETWEEN 0 AND 1 AND p_moderate BETWEEN 0 AND 1 AND p_severe BETWEEN 0 AND 1"
)
_IS_VALID_SCORE += " AND NOT isnan(p_mild + p_moderate + p_severe)"

VALID_SCORES = f"SELECT DISTINCT *, {PREDICTION} FROM score_log WHERE {_IS_VALID_SCORE}"
LABELLED_SCORES = f"SELECT * FROM ({VALID_SCORES}) WHERE label IN (0, 1, 2)"

PREDICTION_CONFIDENCE = (
    f"SELECT score_id, model_name, report_id, {VERDICT_COLUMNS} FROM ({VALID_SCORES})"
)

REVIEW_RATES = f"""
    SELECT model_name, count(*) FILTER ({_IS_VALID_SCORE}) AS n_scored, count(*) - n_scored AS n_failed,
        count(*) FILTER ({_IS_VALID_SCORE} AND highest < 0.6) AS n_review,
        100 * n_review / nullif(n_scored, 0) AS review_pct
    FROM (SELECT DISTINCT *, {PREDICTION} FROM score_log) GROUP BY model_name
"""

CONFUSION_MATRICES = f"""
    SELECT model_name, {CLASS_NAME.format("cell // 3")} AS actual,
        {CLASS_NAME.format("cell % 3")} AS predicted, count(*) FILTER (own_cell = cell) AS n
    FROM (
        SELECT model_name, 3 * label + predicted AS own_cell, unnest(range(9)) AS cell
        FROM ({LABELLED_SCORES})
    )
    GROUP BY model_name, cell
"""

CLASS_REPORTS = class_report(LABELLED_SCORES, "model_name")

AUC_ONE_VS_REST = f"""
    SELECT *, if(count(auc) OVER model = 3, avg(auc) OVER model, NULL) AS macro_auc
    FROM ({auc_per_class_sql(LABELLED_SCORES, "model_name")})
    WINDOW model AS (PARTITION BY model_name)
"""

ROC_POINTS = f"""
    WITH scores AS ({_one_vs_rest_sql(LABELLED_SCORES)}),
    points AS (
        SELECT model_name, class_name, p AS threshold,
            (sum(y) OVER at_least)::BIGINT AS true_positives,
            (sum(1 - y) OVER at_least)::BIGINT AS false_positives
        FROM scores
        WINDOW at_least AS (PARTITION BY model_name, class_name ORDER BY p DESC)
        UNION
        SELECT model_name, class_name, NULL, 0, 0 FROM scores
    )
    SELECT *, true_positives / nullif(max(true_positives) OVER curve, 0) AS tpr,
        false_positives / nullif(max(false_positives) OVER curve, 0) AS fpr
    FROM points
    WINDOW curve AS (PARTITION BY model_name, class_name)
"""

CALIBRATION_BINS = f"""
    SELECT model_name, class_name,
        len(list_filter(range(1, 10), lambda edge: p > edge / 10))::INTEGER AS bin,
        count(*) AS n, avg(p) AS mean_predicted, avg(y) AS fraction_positive
    FROM ({_one_vs_rest_sql(LABELLED_SCORES)}) GROUP BY 1, 2, 3
"""

BRIER_SCORES = brier_scores_sql(LABELLED_SCORES, "model_name")

ABSTAIN_SWEEP = f"""
    WITH trials AS (
        SELECT *, unnest([0.4, 0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS threshold FROM ({LABELLED_SCORES})
    )
    SELECT model_name, threshold, coalesce(n, 0) AS n_predicted,
        n_scores - n_predicted AS n_abstained,
        {round_half_even_sql("100 * n_predicted / n_scores", 1)} AS coverage_pct,
        {round_half_even_sql("coalesce(f1_macro, 0)", 4)} AS f1_macro
    FROM (SELECT model_name, threshold, count(*) AS n_scores FROM trials GROUP BY ALL)
    LEFT JOIN ({average_metrics_sql("FROM trials WHERE highest >= threshold", "model_name, threshold")})
        USING (model_name, threshold)
"""

MODEL_COMPARISON = f"""
    SELECT *, row_number() OVER (ORDER BY f1_macro DESC, model_name) = 1 AS is_best
    FROM ({_headline_metrics_sql(LABELLED_SCORES, "model_name")})
"""

_SCORES_WITH_MONTH = f"SELECT *, date_trunc('month', scored_at)::DATE AS run_month FROM ({LABELLED_SCORES})"

MONTHLY_RUN_METRICS = f"""
    SELECT * FROM ({_headline_metrics_sql(_SCORES_WITH_MONTH, "model_name, run_month")})
    UNPIVOT (value FOR metric IN ({", ".join(_HEADLINE_METRICS)}))
"""
