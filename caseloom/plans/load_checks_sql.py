"""DuckDB SQL equivalents of the ``load_checks`` jobs."""

from caseloom.plans.cases_sql import parse_decimal_sql, strip_sql

_RECONCILIATION_TEMPLATE = """
    SELECT '{table}' AS family,
        (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM {table} WHERE primaryid IS NULL) AS n_null_id,
        count(*) AS n_reports,
        coalesce(sum(n - 1), 0)::BIGINT AS n_collapsed,
        count(*) FILTER (n_quarters > 1) AS n_multi_quarter,
        count(*) FILTER (NOT in_demo) AS n_without_demo,
        count(*) FILTER (in_demo AND NOT in_outc) AS n_unlabelled,
        count(*) FILTER (in_demo AND in_outc) AS n_cases
    FROM (
        SELECT count(*) AS n, count(DISTINCT quarter) AS n_quarters,
            EXISTS (FROM demo other WHERE other.primaryid = own.primaryid) AS in_demo,
            EXISTS (FROM outc other WHERE other.primaryid = own.primaryid) AS in_outc
        FROM {table} own WHERE primaryid IS NOT NULL GROUP BY primaryid
    )
"""

LOAD_RECONCILIATION = " UNION ALL ".join(
    _RECONCILIATION_TEMPLATE.format(table=table)
    for table in ("demo", "drug", "reac", "outc")
)

_FIELD_VALIDATION_RULES = [
    ("demo", "age", f"{parse_decimal_sql('age')} IS NOT NULL"),
    (
        "demo",
        "age_cod",
        f"upper({strip_sql('age_cod')}) IN ('YR', 'DEC', 'MON', 'WK', 'DY', 'HR')",
    ),
    ("demo", "sex", "sex IN ('M', 'F', 'UNK', 'NS')"),
    ("demo", "wt", f"{parse_decimal_sql('wt')} IS NOT NULL"),
    ("demo", "wt_cod", f"upper({strip_sql('wt_cod')}) IN ('KG', 'LBS')"),
    ("drug", "dose_amt", f"{parse_decimal_sql('dose_amt')} IS NOT NULL"),
    ("drug", "dose_unit", f"upper({strip_sql('dose_unit')}) = 'MG'"),
    (
        "drug",
        "route",
        f"lower({strip_sql('route')}) IN ('oral', 'intravenous', 'subcutaneous', 'topical')",
    ),
    ("outc", "outc_cod", "outc_cod IN ('DE', 'LT', 'HO', 'DS', 'CA', 'OT', 'RI')"),
]

UNMAPPED_CODES = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, {field} AS value, count(*) AS n_rows,
        count(DISTINCT primaryid) AS n_reports, min(quarter) AS first_quarter
    FROM {table} WHERE {field} IS NOT NULL AND NOT ({is_recognised}) GROUP BY {field}
    """ for table, field, is_recognised in _FIELD_VALIDATION_RULES)
