"""Build case histories from follow-up reports, indications and report sources."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    nullif,
    sort_array,
)

from caseloom.functions.codes import severity_name
from caseloom.functions.text import comparable_name, strip_if_padded


def merge_follow_ups(summaries: DataFrame) -> DataFrame:
    """Return the latest report per case ID. Reports without a case ID each keep their own row.

    The latest report has the highest quarter, with ties broken by the highest report ID.
    """
    reports_df = summaries.filter("n_demo_rows > 0").selectExpr(
        "patient.caseid AS case_id",
        "IF(patient.caseid IS NULL, report_id, NULL) AS lone_report",
        "struct(patient.part AS quarter, report_id, severity_rank) AS report",
    )
    merged_df = reports_df.groupBy("case_id", "lone_report").agg(
        F.max("report").alias("latest"),
        F.min("report.quarter").alias("first_quarter"),
        collect_list("report.report_id").alias("report_ids"),
        F.max("report.severity_rank").alias("worst_rank"),
    )
    return merged_df.select(
        "latest.report_id",
        "case_id",
        "latest.quarter",
        "first_quarter",
        expr(
            "sort_array(array_remove(report_ids, latest.report_id)) AS superseded_ids"
        ),
        severity_name(col("latest.severity_rank")).alias("severity"),
        severity_name(col("worst_rank")).alias("worst_severity"),
    )


def build_case_histories(
    demo: DataFrame, outc: DataFrame, indi: DataFrame, rpsr: DataFrame
) -> DataFrame:
    """Collect distinct indications and source codes for each report in both ``demo`` and ``outc``.

    An indication is a pre-existing condition. The tables are combined in a single shuffle, and
    map-side aggregation deduplicates the values of heavily repeated reports before it.
    """
    blank = lit("")
    source_dfs = [
        demo.select("primaryid", lit(True).alias("has_patient")),
        outc.select("primaryid", lit(True).alias("has_outcome")),
        indi.select(
            "primaryid", nullif(comparable_name(col("indi_pt")), blank).alias("term")
        ),
        rpsr.select(
            "primaryid", nullif(strip_if_padded(col("rpsr_cod")), blank).alias("code")
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .filter("primaryid IS NOT NULL")
        .groupBy(col("primaryid").alias("report_id"))
        .agg(
            sort_array(collect_set("term")).alias("indications"),
            sort_array(collect_set("code")).alias("report_sources"),
            expr("int(count(term) > 0) AS has_comorbidity"),
            expr("bool_or(has_patient) AND bool_or(has_outcome) AS is_case"),
        )
        .filter("is_case")
        .drop("is_case")
    )
