"""DuckDB reference queries for the ``cases`` jobs, and SQL fragments shared with other modules."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_decimal_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"try_cast({strip_sql(expr)} AS DOUBLE)"
    is_decimal = (
        f"regexp_full_match({strip_sql(expr)}, '{pattern}') AND isfinite({number})"
    )
    return f"CASE WHEN {is_decimal} THEN {number} END"


def normalize_name_sql(expr: str) -> str:
    return f"nullif(lower({strip_sql(expr)}), '')"


def _first_non_null_sql(column: str) -> str:
    return f"first({column} ORDER BY quarter, line_no) FILTER ({column} IS NOT NULL)"


NORMALIZED_DEMOGRAPHICS = f"""
    SELECT quarter, line_no, primaryid AS report_id, caseid AS case_id,
        {parse_decimal_sql("age")} * CASE upper({strip_sql("age_cod")})
            WHEN 'DEC' THEN 10 WHEN 'MON' THEN 1 / 12 WHEN 'WK' THEN 1 / 52
            WHEN 'DY' THEN 1 / 365 WHEN 'HR' THEN 1 / 8760 ELSE 1 END AS age,
        CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender,
        {parse_decimal_sql("wt")} * if(upper({strip_sql("wt_cod")}) = 'LBS', 0.453592, 1) AS weight_kg,
        occr_country AS country
    FROM demo
"""

FIRST_DEMO_ROWS = """
    SELECT primaryid, caseid, age, age_cod, sex, wt, wt_cod, occr_country, quarter, line_no,
        count(*) OVER (PARTITION BY primaryid) - 1 AS n_removed
    FROM demo
    WHERE primaryid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY primaryid ORDER BY quarter, line_no) = 1
"""

DRUG_PER_REPORT = f"""
    SELECT report_id, drug_name, dose_amt, dose_unit, {parse_decimal_sql("dose_amt")} AS dosage_mg,
        CASE lower({strip_sql("route_text")})
            WHEN 'oral' THEN 'Oral' WHEN 'intravenous' THEN 'Intravenous'
            WHEN 'subcutaneous' THEN 'Subcutaneous' WHEN 'topical' THEN 'Topical'
            ELSE 'Unknown' END AS route
    FROM (
        SELECT primaryid AS report_id, {_first_non_null_sql("drugname")} AS drug_name,
            {_first_non_null_sql("dose_amt")} AS dose_amt, {_first_non_null_sql("dose_unit")} AS dose_unit,
            {_first_non_null_sql("route")} AS route_text
        FROM drug WHERE primaryid IS NOT NULL GROUP BY primaryid
    )
"""

REACTION_PER_REPORT = f"""
    SELECT primaryid AS report_id, {_first_non_null_sql("pt")} AS adverse_event
    FROM reac WHERE primaryid IS NOT NULL GROUP BY primaryid
"""

WORST_OUTCOMES = """
    SELECT report_id, ['Mild', 'Moderate', 'Severe'][severity_rank + 1] AS severity, severity_rank
    FROM (
        SELECT primaryid AS report_id,
            CASE WHEN bool_or(outc_cod IN ('DE', 'LT', 'HO')) THEN 2
                 WHEN bool_or(outc_cod IN ('DS', 'CA')) THEN 1 ELSE 0 END AS severity_rank
        FROM outc WHERE primaryid IS NOT NULL GROUP BY primaryid
    )
"""

FILED_REPORTS = f"""
    SELECT report_id, case_id, age, gender, weight_kg, country, drug_name, dosage_mg,
        coalesce(route, 'Unknown') AS route, adverse_event, severity,
        0 AS num_concomitant_drugs, 1 AS symptom_count, 0 AS has_comorbidity,
        0 AS has_prior_reaction, quarter
    FROM (
        SELECT * FROM ({NORMALIZED_DEMOGRAPHICS}) WHERE report_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY quarter, line_no) = 1
    )
    LEFT JOIN ({DRUG_PER_REPORT}) USING (report_id)
    LEFT JOIN ({REACTION_PER_REPORT}) USING (report_id)
    LEFT JOIN ({WORST_OUTCOMES}) USING (report_id)
"""

CASE_TABLE = f"SELECT * FROM ({FILED_REPORTS}) WHERE severity IS NOT NULL"

CASES_WITH_LABEL_QUARTER = f"""
    SELECT cases.*, greatest(
        cases.quarter, (SELECT min(quarter) FROM outc WHERE primaryid = cases.report_id)
    ) AS labelled_in
    FROM ({CASE_TABLE}) cases
"""

REBUILT_NOTES = f"""
    SELECT report_id,
        CASE WHEN age IS NULL THEN 'unknown'
             WHEN exponent IS NULL THEN age::VARCHAR
             WHEN exponent < 0 THEN minus || '0.' || repeat('0', -exponent - 1) || digits
             ELSE minus || rpad(digits, exponent + 1, '0') || '.0' END
        || ' year old ' || lower(gender) || ' patient reported '
        || coalesce(lower(adverse_event), 'adverse event') AS clinical_note
    FROM (
        SELECT *, if(age < 0, '-', '') AS minus,
            replace(split_part(abs(age)::VARCHAR, 'e', 1), '.', '') AS digits,
            try_cast(split_part(age::VARCHAR, 'e', 2) AS INTEGER) AS exponent
        FROM ({CASE_TABLE})
    )
"""

REAL_CASE_COUNTS = f"""
    SELECT report_id,
        (SELECT count(*) FROM drug WHERE primaryid = report_id) AS n_drug_rows,
        (SELECT count(*) FROM reac WHERE primaryid = report_id) AS n_reaction_rows,
        greatest((
            SELECT count(DISTINCT {normalize_name_sql("drugname")}) FROM drug WHERE primaryid = report_id
        ) - 1, 0)::INTEGER AS num_concomitant_drugs,
        greatest((
            SELECT count(DISTINCT {normalize_name_sql("pt")}) FROM reac WHERE primaryid = report_id
        ), 1)::INTEGER AS symptom_count
    FROM ({CASE_TABLE})
"""

CASES_WITH_REAL_COUNTS = f"""
    SELECT cases.* REPLACE (
        counts.num_concomitant_drugs AS num_concomitant_drugs, counts.symptom_count AS symptom_count
    )
    FROM ({CASE_TABLE}) cases JOIN ({REAL_CASE_COUNTS}) counts USING (report_id)
"""

CURRENT_REPORT_PER_CASE = f"""
    SELECT last(primaryid ORDER BY quarter, primaryid) AS report_id, caseid AS case_id,
        max(quarter) AS quarter, min(quarter) AS first_quarter,
        list_sort(list(primaryid ORDER BY quarter, primaryid)[:-2]) AS superseded_ids,
        last(outcome ORDER BY quarter, primaryid) AS severity,
        arg_max(outcome, level) AS worst_severity
    FROM ({FIRST_DEMO_ROWS})
    LEFT JOIN ({WORST_OUTCOMES}) worst(primaryid, outcome, level) USING (primaryid)
    GROUP BY caseid, if(caseid IS NULL, primaryid, NULL)
"""
