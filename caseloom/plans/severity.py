"""Jobs that summarise the severity distribution of filed reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, expr, lit

from caseloom.functions.codes import severity_name
from caseloom.operators import products, reports
from caseloom.operators.cleaning import clip_measures
from caseloom.operators.distribution import Distribution
from caseloom.operators.features import age_group
from caseloom.plans.inputs import load_report_summaries
from caseloom.session import materialize
from caseloom.sources.tables import read_table, read_tables
from caseloom.vocabulary import UNKNOWN


def _load_case_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.get_case_severities(**read_tables(spark, data_dir, "demo", "outc"))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of cases in each severity class."""
    counts = array(*products.count_severities()).alias("counts")
    return (
        _load_case_severities(spark, data_dir)
        .agg(counts, count("*").alias("total"))
        .selectExpr("posexplode(counts) AS (code, n_cases)", "total")
        .filter("n_cases > 0")
        .withColumn("severity", severity_name(col("code")))
        .selectExpr("severity", "n_cases", "n_cases / total AS share")
    )


def severity_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity distribution per age group, with counts of median-imputed ages."""
    cases = reports.build_cases(read_tables(spark, data_dir, "demo", "outc"))
    ages = materialize(clip_measures(cases.select("age", "severity")))
    imputed_age = coalesce("age", lit(Distribution(ages, ["age"]).medians()["age"]))
    return (
        ages.groupBy(age_group(imputed_age).alias("age_group"), "severity")
        .agg(
            count("*").alias("n_cases"), expr("count_if(age IS NULL) AS n_age_missing")
        )
        .withColumn(
            "share", expr("n_cases / sum(n_cases) OVER (PARTITION BY age_group)")
        )
    )


def severity_by_quarter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report volume, label coverage and class balance by first-filed quarter and country."""
    country = coalesce("patient.occr_country", lit(UNKNOWN)).alias("country")
    return (
        load_report_summaries(spark, data_dir, "demo", "outc")
        .filter("n_demo_rows > 0")
        .groupBy(reports.filing_quarter(), country)
        .agg(
            count("*").alias("n_reports"),
            *products.count_severities(),
            expr("count_if(severity_rank IS NULL) AS n_unlabelled"),
        )
        .withColumn(
            "severe_share", expr("try_divide(n_severe, n_reports - n_unlabelled)")
        )
    )


def severity_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's severity distribution across all cases that list it in any drug row."""
    drug = read_table(spark, data_dir, "drug")
    return products.build_severity_profiles(
        _load_case_severities(spark, data_dir), drug
    )


def top_reactions_per_drug(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return each product's most frequently reported reactions, with counts of severe reports."""
    return products.get_top_reactions(
        **read_tables(spark, data_dir, "drug", "reac", "outc"), top=top
    )


def drug_reaction_signals(
    spark: SparkSession, data_dir: str, min_reports: int = products.MIN_SIGNAL_REPORTS
) -> DataFrame:
    """Compute disproportionality (PRR and ROR) per drug-reaction pair and flag safety signals."""
    tables = read_tables(spark, data_dir, "drug", "reac")
    return products.compute_disproportionality(**tables, min_reports=min_reports)
