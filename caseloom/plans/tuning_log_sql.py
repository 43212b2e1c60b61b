"""DuckDB SQL equivalents of the ``tuning_log`` jobs."""

RANKED_CANDIDATES = """
    SELECT *, rank() OVER (
        PARTITION BY search_id, model_name ORDER BY round(mean_score, 9) DESC NULLS LAST
    )::INTEGER AS rank
    FROM (
        SELECT search_id, model_name, params, count(*)::INTEGER AS n_folds,
            if(count(score) = count(*), avg(score), NULL) AS mean_score,
            if(count(score) = count(*), stddev_pop(score), NULL) AS std_score,
            avg(nullif(fit_seconds, 'NaN')) AS mean_fit_seconds
        FROM (
            SELECT * REPLACE (nullif(score, 'NaN') AS score) FROM tuning_fits
            QUALIFY fit_id = max(fit_id) OVER (PARTITION BY search_id, model_name, params, fold)
        )
        GROUP BY search_id, model_name, params
    )
"""

FINAL_SETTINGS = f"""
    WITH winners AS (
        SELECT search_id, model_name, arg_min(params, fit_id) AS params
        FROM ({RANKED_CANDIDATES}) JOIN tuning_fits USING (search_id, model_name, params)
        WHERE rank = 1 AND mean_score IS NOT NULL
        GROUP BY search_id, model_name
    ),
    layered AS (
        SELECT search_id, model_name, CASE model_name
            WHEN 'logistic_regression' THEN ['C=1.0', 'max_iter=1000']
            WHEN 'random_forest' THEN
                ['n_estimators=200', 'max_depth=10', 'min_samples_split=5', 'min_samples_leaf=2']
            WHEN 'tree_boosting' THEN [
                'n_estimators=300', 'max_depth=6', 'learning_rate=0.05', 'subsample=0.8',
                'colsample_bytree=0.8'
            ]
            ELSE [] END
            || string_split(params, ';')
            || if(model_name = 'tree_boosting', ['min_child_weight=5'], []) AS pieces
        FROM winners
    )
    SELECT search_id, model_name, split_part(piece, '=', 1) AS setting,
        last(substr(piece, strpos(piece, '=') + 1) ORDER BY place) AS value
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM layered)
    WHERE contains(piece, '=')
    GROUP BY search_id, model_name, setting
"""
