"""Jobs for case cleaning, train/test splitting and feature engineering."""

from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, trunc

from caseloom.functions.codes import severity_code
from caseloom.operators import cleaning, drift, features, notes, reports, splits
from caseloom.operators.distribution import Distribution
from caseloom.operators.features import CASE_INPUTS, FillValues, Scaling
from caseloom.operators.information import rank_by_mutual_information
from caseloom.plans.inputs import (
    load_first_case_entries,
    load_extracted_notes,
    load_split_cases,
)
from caseloom.plans.reporting import CASES_PER_SEVERITY, log_job_counts, observe_metrics
from caseloom.session import (
    materialize,
    materialize_with_cleanup,
    resolve_output_dir,
    scratch_scope,
    create_small_df,
)
from caseloom.sources.stored import publish_table, publish_values
from caseloom.sources.tables import read_table, read_tables
from caseloom.vocabulary import FEATURES, MEASURES, SEED, SEVERITIES


def _materialize_labelled_cases(cases: DataFrame) -> DataFrame:
    """Materialize the id and severity of cases labelled exactly Mild, Moderate or Severe."""
    labelled = cases.filter(col("severity").isin(*SEVERITIES))
    return materialize(labelled.select("report_id", "severity"))


def _build_leak_free_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FillValues]:
    columns = ("report_id", "is_test", "severity", *CASE_INPUTS)
    cases = materialize(load_split_cases(spark, data_dir).select(*columns))
    fills = FillValues.fit(cases.filter("NOT is_test"))
    return features.build_feature_table(cases, fills, "is_test"), fills


def _save_fill_values(spark: SparkSession, folder: str, fills: FillValues) -> None:
    publish_values(spark, f"{folder}/fill_values", asdict(fills))


def clean_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated structured cases, dropping unlabelled rows and clipping outliers."""
    deduped, counts = observe_metrics(
        load_first_case_entries(spark, data_dir),
        n_duplicates_removed="coalesce(sum(n_entries - 1), 0)",
        n_unlabelled="count_if(severity IS NULL)",
    )
    cases = publish_table(
        cleaning.clean(deduped).drop("n_entries"), resolve_output_dir(spark, output_dir)
    )
    log_job_counts("clean_cases", counts.get)
    return cases


def split_by_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cleaned cases into training and test sets using the predefined holdout ids."""
    per_severity = {
        name.replace("n_", "n_train_"): f"{count_expr} FILTER (WHERE NOT is_test)"
        for name, count_expr in CASES_PER_SEVERITY.items()
    }
    split_cases = load_split_cases(spark, data_dir).select(
        "report_id", "severity", "is_test"
    )
    published = publish_table(split_cases, resolve_output_dir(spark, output_dir))
    exprs = {
        "n_train": "count_if(NOT is_test)",
        "n_test": "count_if(is_test)",
    } | per_severity
    log_job_counts(
        "split_by_ids", dict(zip(exprs, published.selectExpr(*exprs.values()).first()))
    )
    return published


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a pseudo-random 20% of cases, stratified by severity."""
    cases = _materialize_labelled_cases(load_first_case_entries(spark, data_dir))
    return splits.stratified_split(cases, "severity", seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign training cases to five validation and three tuning folds, stratified by severity."""
    cases = _materialize_labelled_cases(
        load_split_cases(spark, data_dir).filter("NOT is_test")
    )
    return splits.stratified_folds(cases, "severity", seed)


def stable_holdout(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out about 20% of the filed cases. Loading later quarters never reassigns a case."""
    cases = reports.build_cases(read_tables(spark, data_dir, "demo", "outc"))
    return splits.stable_split(cases.select("report_id", "severity"), seed=seed)


def train_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the exact imputation medians and high-dose threshold on training cases only."""
    training = materialize(
        load_split_cases(spark, data_dir).filter("NOT is_test").select(*MEASURES)
    )
    distribution = Distribution(training, MEASURES)
    fills = FillValues.from_medians(distribution.medians())
    _save_fill_values(spark, resolve_output_dir(spark, output_dir), fills)
    return create_small_df(
        spark,
        [(distribution.n_rows, *astuple(fills))],
        "n_train bigint, age_median double, weight_median double, dosage_median double, "
        "high_dose_threshold double",
    )


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate imputation medians in a single scan of the training cases."""
    return features.approximate_medians(
        load_split_cases(spark, data_dir).filter("NOT is_test")
    )


def leak_free_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features and target for both splits, with fill values fitted on training cases only."""
    table, fills = _build_leak_free_features(spark, data_dir)
    _save_fill_values(spark, resolve_output_dir(spark, output_dir), fills)
    return table


def case_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features and target for all filed cases, and the fill values fitted on them."""
    folder = resolve_output_dir(spark, output_dir)
    cases = reports.build_cases(read_tables(spark, data_dir, "demo", "drug", "outc"))
    cases, counts = observe_metrics(
        cases.select("report_id", "severity", *CASE_INPUTS), **CASES_PER_SEVERITY
    )
    with scratch_scope(spark):
        cases = materialize(cases)
        fills = FillValues.fit(cases)
        table = publish_table(
            features.build_feature_table(cases, fills), f"{folder}/features"
        )
    _save_fill_values(spark, folder, fills)
    log_job_counts("case_features", counts.get)
    return table


def cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clipped and imputed values in each split, and profile the cleaned values."""
    unclipped = cleaning.drop_unlabelled(load_first_case_entries(spark, data_dir))
    split_cases = splits.split_by_ids(
        unclipped, read_table(spark, data_dir, "holdout_ids")
    )
    cases = materialize(split_cases.select("is_test", *MEASURES))
    return features.profile_cleaning(
        cases, FillValues.fit(cases.filter("NOT is_test")), "is_test"
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise all features by training mean and standard deviation, saving those statistics."""
    table, fills = _build_leak_free_features(spark, data_dir)
    scaler = Scaling.fit(table.filter("NOT is_test"), FEATURES)
    folder = resolve_output_dir(spark, output_dir)
    _save_fill_values(spark, folder, fills)
    publish_values(spark, f"{folder}/scaling", asdict(scaler))
    return scaler.apply(table.drop("severity_encoded"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sample weight per training case that balances the severity classes."""
    cases = _materialize_labelled_cases(
        load_split_cases(spark, data_dir).filter("NOT is_test")
    )
    labelled = cases.select(
        "report_id", severity_code(col("severity")).alias("severity_encoded")
    )
    weights = features.compute_class_weights(
        features.count_classes(labelled, "severity_encoded")
    )
    sample_weight = features.get_class_weight(col("severity_encoded"), weights)
    return labelled.withColumn("sample_weight", sample_weight)


def mutual_information_ranking(
    spark: SparkSession, data_dir: str, keep: int = len(FEATURES)
) -> DataFrame:
    """Return the top ``keep`` features by mutual information with severity on the training set."""
    table, _ = _build_leak_free_features(spark, data_dir)
    training = table.filter("NOT is_test AND severity_encoded IS NOT NULL")
    return rank_by_mutual_information(training, "severity_encoded", keep=keep)


def note_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of note features against filed cases."""

    def compute_monthly_psi() -> DataFrame:
        filed_cases = reports.build_cases(
            read_tables(spark, data_dir, "demo", "drug", "outc")
        )
        baseline = materialize(filed_cases.select(*CASE_INPUTS))
        fills = FillValues.fit(baseline)
        records = notes.fill_defaults(load_extracted_notes(spark, data_dir))
        monthly = records.withColumn(
            "received_month", trunc(to_date("received_at"), "month")
        )
        feature_dfs = (features.with_features(df, fills) for df in (baseline, monthly))
        return drift.compute_psi(*feature_dfs, "received_month")

    psi = materialize_with_cleanup(spark, compute_monthly_psi)
    return psi.withColumnsRenamed({"n_baseline": "n_cases", "n_later": "n_notes"})
