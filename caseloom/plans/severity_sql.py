"""DuckDB SQL equivalents of the ``severity`` jobs."""

from caseloom.plans.cases_sql import (
    CASE_TABLE,
    FILED_REPORTS,
    WORST_OUTCOMES,
    normalize_name_sql,
)
from caseloom.plans.features_sql import CASE_FEATURES

_SEVERITY_COUNTS = """
    count(*) FILTER (severity = 'Mild') AS n_mild,
    count(*) FILTER (severity = 'Moderate') AS n_moderate,
    count(*) FILTER (severity = 'Severe') AS n_severe
"""
_PRODUCTS = f"""
    SELECT DISTINCT primaryid AS report_id, {normalize_name_sql("drugname")} AS drug_name
    FROM drug WHERE drug_name IS NOT NULL
"""
_REACTIONS = f"""
    SELECT DISTINCT primaryid AS report_id, {normalize_name_sql("pt")} AS adverse_event
    FROM reac WHERE adverse_event IS NOT NULL
"""

SEVERITY_DISTRIBUTION = f"""
    SELECT severity, count(*) AS n_cases, count(*) / sum(count(*)) OVER () AS share
    FROM ({CASE_TABLE}) GROUP BY severity
"""

SEVERITY_BY_AGE_GROUP = f"""
    SELECT age_group, severity, count(*) AS n_cases,
        count(*) FILTER (cases.age IS NULL) AS n_age_missing,
        count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS share
    FROM ({CASE_TABLE}) cases JOIN ({CASE_FEATURES}) USING (report_id)
    GROUP BY age_group, severity
"""

SEVERITY_BY_QUARTER_COUNTRY = f"""
    SELECT quarter, coalesce(country, 'Unknown') AS country, count(*) AS n_reports, {_SEVERITY_COUNTS},
        count(*) FILTER (severity IS NULL) AS n_unlabelled,
        avg((severity = 'Severe')::INTEGER) AS severe_share
    FROM ({FILED_REPORTS}) GROUP BY 1, 2
"""

SEVERITY_BY_DRUG = f"""
    SELECT drug_name, count(*) AS n_cases, {_SEVERITY_COUNTS},
        avg((severity = 'Severe')::INTEGER) AS severe_share
    FROM ({_PRODUCTS}) JOIN (SELECT report_id, severity FROM ({CASE_TABLE})) USING (report_id)
    GROUP BY drug_name
"""

TOP_REACTIONS_PER_DRUG = f"""
    SELECT drug_name,
        row_number() OVER (PARTITION BY drug_name ORDER BY count(*) DESC, adverse_event)::INTEGER
            AS rank,
        adverse_event, count(*) AS n_reports, count(*) FILTER (severity = 'Severe') AS n_severe
    FROM ({_PRODUCTS})
    JOIN ({_REACTIONS}) USING (report_id)
    LEFT JOIN ({WORST_OUTCOMES}) USING (report_id)
    GROUP BY drug_name, adverse_event
    QUALIFY rank <= 5
"""

DISPROPORTIONALITY = f"""
    WITH pairs AS (FROM ({_PRODUCTS}) JOIN ({_REACTIONS}) USING (report_id)),
    tables AS (
        SELECT drug_name, adverse_event, a, with_drug - a AS b, with_event - a AS c,
            (SELECT count(DISTINCT report_id) FROM pairs) - a - b - c AS d
        FROM (SELECT drug_name, adverse_event, count(*) AS a FROM pairs GROUP BY ALL HAVING a >= 3)
        NATURAL JOIN (SELECT drug_name, count(DISTINCT report_id) with_drug FROM pairs GROUP BY 1)
        NATURAL JOIN (
            SELECT adverse_event, count(DISTINCT report_id) with_event FROM pairs GROUP BY 1
        )
    )
    SELECT drug_name, adverse_event, a AS n_both, b AS n_drug_only, c AS n_event_only,
        d AS n_neither, if(c > 0, (a / (a + b)) / (c / (c + d)), NULL) AS prr,
        if(b > 0 AND c > 0 AND d > 0, (a * d) / (b * c), NULL) AS ror,
        ror / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_low,
        ror * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ror_high,
        coalesce(ror_low > 1, false) AS is_signal
    FROM tables
"""
