"""Aggregate the rows of the four report families into one labelled case per report.

Every input row becomes a *fact* about its report, and ``summarise_facts`` aggregates a report's
facts into one row with ``min``, ``max`` and ``sum``. As a result:

- The families are combined in a single shuffle instead of three joins.
- A heavily skewed report is reduced on the map side, before the shuffle.
- Summaries can be re-aggregated as facts, so batch, quarterly and streaming loads share one
  definition.

"First" always refers to filing order: the lowest ``(part, line_no)``, where ``part`` names the
column that orders the files. It never depends on storage or arrival order.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from caseloom.functions import codes
from caseloom.functions.numbers import decimal_text, parse_decimal
from caseloom.functions.text import comparable_name
from caseloom.sources.tables import REPORT_COLUMNS, require_columns

# Constant placeholders for case columns that the source extracts do not provide.
PLACEHOLDER_VALUES = {
    "num_concomitant_drugs": 0,
    "symptom_count": 1,
    "has_comorbidity": 0,
    "has_prior_reaction": 0,
}

# Aggregate function per fact column. All other columns are (part, line_no, value) structs, where
# ``min`` selects the first filed.
_MERGE_AGGREGATES = {"n_demo_rows": F.sum, "severity_rank": F.max}


def union_report_facts(
    families: Mapping[str, DataFrame], part: str = "quarter"
) -> DataFrame:
    """Convert any subset of the families to facts and union them, dropping rows with a null ID."""
    fact_dfs = []
    for family, df in families.items():
        require_columns(
            df, [*REPORT_COLUMNS[family], part, "line_no"], f"Family {family}"
        )
        valid_rows = df.withColumnRenamed("primaryid", "report_id").filter(
            "report_id IS NOT NULL"
        )
        fact_dfs.append(
            valid_rows.select("report_id", *_build_fact_columns(family, part))
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs)


def _build_fact_columns(family: str, part: str) -> list[Column]:
    order_cols = [col(part).alias("part"), col("line_no")]
    value_cols = REPORT_COLUMNS[family][1:]
    if family == "demo":
        # Keep the entire first demographics row, including nulls.
        return [
            struct(*order_cols, *value_cols).alias("patient"),
            expr("1L AS n_demo_rows"),
        ]
    if family == "outc":
        severity = codes.outcome_severity(col("outc_cod"))
        return [severity.alias("severity_rank"), col(part).alias("first_outcome_in")]
    # Each drug and reaction column takes its first non-null value, possibly from different rows.
    return [
        when(isnotnull(name), struct(*order_cols, col(name).alias("text"))).alias(name)
        for name in value_cols
    ]


def summarise_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts or earlier summaries into one row per report. Supports streaming."""
    fact_cols = [name for name in facts.columns if name != "report_id"]
    return facts.groupBy("report_id").agg(
        *(_MERGE_AGGREGATES.get(name, F.min)(name).alias(name) for name in fact_cols)
    )


def summarise_reports(
    families: Mapping[str, DataFrame], part: str = "quarter"
) -> DataFrame:
    return summarise_facts(union_report_facts(families, part))


def filter_labelled(summaries: DataFrame) -> DataFrame:
    """Return the reports that qualify as cases: those with demographics and an outcome."""
    return summaries.filter("n_demo_rows > 0 AND severity_rank IS NOT NULL")


def filter_unlabelled(summaries: DataFrame) -> DataFrame:
    """Return the reports with demographics but no outcome."""
    return summaries.filter("n_demo_rows > 0 AND severity_rank IS NULL")


def normalize_patient_columns(patient: Column) -> list[Column]:
    """Flatten a raw demographics struct, normalizing age (years), weight (kg) and gender."""
    return [
        patient["caseid"].alias("case_id"),
        codes.age_in_years(patient["age"], patient["age_cod"]).alias("age"),
        codes.gender_of(patient["sex"]).alias("gender"),
        codes.weight_in_kilograms(patient["wt"], patient["wt_cod"]).alias("weight_kg"),
        patient["occr_country"].alias("country"),
    ]


def select_case_columns(summaries: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the case columns available from the summarised families, followed by ``extra_cols``.

    The dose is treated as milligrams regardless of its unit, and is parsed only after the first
    value is selected: a first dose of ``UNK`` gives null even if a later row has a number.
    """
    available_cols = set(summaries.columns)
    columns = [col("report_id")]
    if "patient" in available_cols:
        columns += normalize_patient_columns(col("patient"))
    if "drugname" in available_cols:
        columns += [
            col("drugname.text").alias("drug_name"),
            parse_decimal("dose_amt.text").alias("dosage_mg"),
            codes.standard_route(col("route.text")).alias("route"),
        ]
    if "pt" in available_cols:
        columns.append(col("pt.text").alias("adverse_event"))
    if "severity_rank" in available_cols:
        columns.append(codes.severity_name(col("severity_rank")).alias("severity"))
    columns += [lit(value).alias(name) for name, value in PLACEHOLDER_VALUES.items()]
    return summaries.select(*columns, *extra_cols)


def filing_quarter() -> Column:
    """Return the quarter of a summarised report's first demographics row."""
    return col("patient.part").alias("quarter")


def list_filed_quarters(families: Mapping[str, DataFrame]) -> list[str]:
    """Return the sorted, distinct quarters across all families."""
    quarters = reduce(
        DataFrame.union, (df.select("quarter") for df in families.values())
    )
    return sorted(row.quarter for row in quarters.distinct().collect())


def build_cases(families: Mapping[str, DataFrame]) -> DataFrame:
    """Build the case table from quarterly rows. The ``drug`` and ``reac`` families are optional."""
    return select_case_columns(
        filter_labelled(summarise_reports(families)), filing_quarter()
    )


def get_case_severities(demo: DataFrame, outc: DataFrame) -> DataFrame:
    """Return the ``report_id`` and ``severity_rank`` of every case."""
    cases = filter_labelled(summarise_reports({"demo": demo, "outc": outc}))
    return cases.select("report_id", "severity_rank")


def with_clinical_note(cases: DataFrame) -> DataFrame:
    """Add a one-line note such as "68.0 year old male patient reported rash"."""
    note = concat(
        coalesce(decimal_text(col("age")), lit("unknown")),
        lit(" year old "),
        lower("gender"),
        lit(" patient reported "),
        coalesce(lower("adverse_event"), lit("adverse event")),
    )
    return cases.withColumn("clinical_note", note)


def compute_case_counts(families: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, concomitant drug and symptom counts for each case from all its child rows.

    Rows are first grouped by report and name to avoid skew from large reports.
    """
    name_cols = {
        "drug": comparable_name(col("drugname")),
        "reac": comparable_name(col("pt")),
    }
    mentions = (
        df.filter("primaryid IS NOT NULL").select(
            col("primaryid").alias("report_id"),
            lit(family).alias("family"),
            name_cols.get(family, lit("")).alias("name"),
        )
        for family, df in families.items()
    )
    aggregates = (
        "sum(if(family = 'drug', count, 0)) AS n_drug_rows",
        "sum(if(family = 'reac', count, 0)) AS n_reaction_rows",
        "int(greatest(count_if(family = 'drug' AND name != '') - 1, 0)) AS num_concomitant_drugs",
        "int(greatest(count_if(family = 'reac' AND name != ''), 1)) AS symptom_count",
        "bool_or(family = 'demo') AND bool_or(family = 'outc') AS is_case",
    )
    return (
        reduce(DataFrame.unionByName, mentions)
        .groupBy("report_id", "family", "name")
        .count()
        .groupBy("report_id")
        .agg(*map(expr, aggregates))
        .filter("is_case")
        .drop("is_case")
    )
