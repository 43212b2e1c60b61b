"""Jobs for feature selection and for training, validating, tuning and promoting severity models.

Except for the end-to-end jobs and the backtest, jobs train on ``trial_cases`` excluding
``holdout_ids``. Hyperparameter searches use the full grids by default.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, stddev_pop

from caseloom.functions.predictions import PROBABILITY_ALIASES, predicted_class
from caseloom.models import evaluation, promotion, retraining
from caseloom.models.elimination import N_SELECTED, eliminate_features
from caseloom.models.families import (
    FAMILIES,
    FULL_GRIDS,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    TREE_BOOSTING,
    Grid,
    ModelFamily,
    resolve_families,
)
from caseloom.models.promotion import Experiment
from caseloom.models.registry import (
    has_promoted_model,
    load_production_model,
    publish_model,
)
from caseloom.models.search import GridSearch, cross_validate, fit_log
from caseloom.operators import cleaning, reports, searches
from caseloom.plans import deliveries, scoring, tuning_log
from caseloom.plans.inputs import load_first_case_entries, load_split_cases
from caseloom.session import (
    materialize,
    materialize_with_cleanup,
    resolve_output_dir,
    run_concurrently,
    scratch_scope,
    create_small_df,
)
from caseloom.sources.stored import (
    VersionedFolder,
    publish_table,
    publish_values,
    read_published,
    read_rows,
    write_rows,
)
from caseloom.sources.tables import read_table, read_tables, table_path
from caseloom.vocabulary import QUALITY_GATE


def _build_experiment(
    spark: SparkSession, data_dir: str, with_folds: bool = False
) -> Experiment:
    return Experiment.of(load_split_cases(spark, data_dir), with_folds)


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: ModelFamily,
    balanced: bool = False,
) -> DataFrame:
    """Train and save a model with the family's default hyperparameters, then score the test set."""

    def build_predictions() -> DataFrame:
        experiment = _build_experiment(spark, data_dir)
        if balanced:
            experiment = replace(experiment, training=experiment.training.balanced())
        model = experiment.fit(family)
        publish_model(spark, model, resolve_output_dir(spark, output_dir))
        return evaluation.score_labelled(model, experiment.test_cases).select(
            "report_id",
            "label",
            predicted_class().alias("prediction"),
            *(col(name).alias(alias) for name, alias in PROBABILITY_ALIASES.items()),
        )

    return materialize_with_cleanup(spark, build_predictions)


def _run_grid_searches(
    spark: SparkSession, data_dir: str, grids: Mapping[str, Grid]
) -> list[GridSearch]:
    families = resolve_families(grids)
    with scratch_scope(spark):
        training_set = _build_experiment(spark, data_dir, with_folds=True).training
        search_tasks = [
            partial(GridSearch.run, family, training_set, grids[family.name])
            for family in families
        ]
        return run_concurrently(spark, search_tasks)


def _tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: ModelFamily,
    grid: Grid,
) -> DataFrame:
    """Run a grid search and write the ranked results and best hyperparameters."""
    [search] = _run_grid_searches(spark, data_dir, {family.name: grid})
    output_path = resolve_output_dir(spark, output_dir)
    publish_table(search.results_for_csv(spark), f"{output_path}/results", "csv")
    publish_values(spark, f"{output_path}/best_settings", dict(search.best_settings))
    return search.results(spark)


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, keep: int = N_SELECTED
) -> DataFrame:
    """Rank features by recursive elimination with a linear model and flag the top ``keep``."""
    with scratch_scope(spark):
        ranking = eliminate_features(_build_experiment(spark, data_dir).training, keep)
    rows = [(feature, rank == 1, rank) for feature, rank in ranking.items()]
    return create_small_df(spark, rows, "feature string, selected boolean, ranking int")


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the logistic regression baseline, then score the test set."""
    return _train_and_predict(spark, data_dir, output_dir, LOGISTIC_REGRESSION)


def train_cost_sensitive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the baseline training job with balanced class weights to improve recall on Moderate."""
    return _train_and_predict(
        spark, data_dir, output_dir, LOGISTIC_REGRESSION, balanced=True
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the random forest, then score the test set."""
    return _train_and_predict(spark, data_dir, output_dir, RANDOM_FOREST)


def train_tree_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the boosted tree model, then score the test set."""
    return _train_and_predict(spark, data_dir, output_dir, TREE_BOOSTING)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for both tree models, as shares of total split gain."""
    with scratch_scope(spark):
        experiment = _build_experiment(spark, data_dir)
        fit_tasks = [
            partial(experiment.fit, family) for family in (RANDOM_FOREST, TREE_BOOSTING)
        ]
        return evaluation.build_importance_table(
            spark, run_concurrently(spark, fit_tasks)
        )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each model family on the same five training folds and report macro F1."""
    with scratch_scope(spark):
        training_set = _build_experiment(spark, data_dir, with_folds=True).training
        cv_tasks = [
            partial(cross_validate, family, training_set, family.defaults)
            for family in FAMILIES
        ]
        results = run_concurrently(spark, cv_tasks)
    rows = [
        (family.name, fold, confusion, score, result.mean_score, result.std_score)
        for family, result in zip(FAMILIES, results)
        for fold, (confusion, score) in enumerate(
            zip(result.confusions, result.fold_scores)
        )
    ]
    return create_small_df(
        spark,
        rows,
        "model_name string, fold int, confusion array<bigint>, f1_macro double, cv_mean double, "
        "cv_std double",
    )


def tune_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = LOGISTIC_REGRESSION.full_grid,
) -> DataFrame:
    """Grid-search logistic regression with balanced class weights, ranking by CV macro F1."""
    return _tune(spark, data_dir, output_dir, LOGISTIC_REGRESSION, grid)


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = RANDOM_FOREST.full_grid,
) -> DataFrame:
    """Grid-search the random forest with balanced class weights, ranking by CV macro F1."""
    return _tune(spark, data_dir, output_dir, RANDOM_FOREST, grid)


def tune_tree_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = TREE_BOOSTING.full_grid,
) -> DataFrame:
    """Grid-search the boosted tree model with balanced class weights, ranking by CV macro F1."""
    return _tune(spark, data_dir, output_dir, TREE_BOOSTING, grid)


def tune_and_log_fits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: Mapping[str, Grid] = FULL_GRIDS,
) -> DataFrame:
    """Tune the model families, log every fit with its timings, and rank candidates from the log.

    The output version contains ``results``, ``final_settings`` and the log as a ``tuning_fits``
    table, so it can also be used as the input directory for the ``tuning_log`` jobs.
    """
    fits = fit_log(spark, _run_grid_searches(spark, data_dir, grids))
    versioned_folder = VersionedFolder(spark, resolve_output_dir(spark, output_dir))
    with scratch_scope(spark), versioned_folder.new_version() as version:
        write_rows(fits, table_path(version.path, "tuning_fits"))
        fits, candidate_keys = (
            read_rows(spark, table_path(version.path, "tuning_fits")),
            searches.CANDIDATE_KEYS,
        )
        timing_stats = fits.groupBy(candidate_keys).agg(
            stddev_pop("fit_seconds").alias("std_fit_seconds"),
            avg("score_seconds").alias("mean_score_seconds"),
            stddev_pop("score_seconds").alias("std_score_seconds"),
        )
        ranked_df = searches.rank_candidates(
            materialize(searches.summarise_candidates(fits))
        )
        results = ranked_df.join(timing_stats, candidate_keys).orderBy(
            "search_id", "rank", "first_fit_id"
        )
        write_rows(results.coalesce(1), f"{version.path}/results", "csv")
        write_rows(
            tuning_log.final_settings(spark, version.path),
            f"{version.path}/final_settings",
        )
    ranks = read_rows(spark, f"{version.path}/results").select(
        *candidate_keys, "mean_score", "rank"
    )
    return fits.join(ranks, candidate_keys).select(*fits.columns, "mean_score", "rank")


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    grids: Mapping[str, Grid] = FULL_GRIDS,
) -> DataFrame:
    """Tune and train the three model families, then promote the best on the fixed holdout set."""
    cases = cleaning.clean(load_first_case_entries(spark, data_dir))
    test_ids = read_table(spark, data_dir, "holdout_ids")
    model_path = resolve_output_dir(spark, model_dir)
    with scratch_scope(spark):
        return promotion.train_on_cases(cases, test_ids, grids, model_path).drop(
            "features", "settings"
        )


def retrain_with_gate(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    gate: float = QUALITY_GATE,
) -> DataFrame:
    """Retrain the random forest; promote it only if it passes ``gate`` and beats the production model.

    The production model is the one promoted in ``model_dir``, or the ``production_model`` table if
    none has been promoted yet.
    """
    model_path = resolve_output_dir(spark, model_dir)
    promoted_model_dir = model_path if has_promoted_model(spark, model_path) else None
    production_model = load_production_model(spark, data_dir, promoted_model_dir)
    cases = cleaning.clean(load_first_case_entries(spark, data_dir))
    test_ids = read_table(spark, data_dir, "holdout_ids")
    with scratch_scope(spark):
        return retraining.retrain_and_promote(
            production_model, cases, test_ids, gate, model_path
        )


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline and random forest on each quarter's new cases, training on prior data."""
    tables = read_tables(spark, data_dir, "demo", "drug", "outc")
    run_backtest = partial(
        retraining.backtest, tables, (LOGISTIC_REGRESSION, RANDOM_FOREST)
    )
    return materialize_with_cleanup(spark, run_backtest)


def train_end_to_end(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    grids: Mapping[str, Grid] = FULL_GRIDS,
    cases_dir: str | None = None,
) -> DataFrame:
    """Train, evaluate and promote a model from the quarterly report tables, holding out 20% first.

    If ``cases_dir`` is given, the case table stored there (enriched or not) is used instead. The
    reactions table is not read because no feature depends on it.
    """
    if cases_dir:
        cases = read_published(spark, cases_dir)
    else:
        cases = reports.build_cases(
            read_tables(spark, data_dir, "demo", "drug", "outc")
        )
    with scratch_scope(spark):
        comparison = promotion.train_end_to_end(
            cases, grids, resolve_output_dir(spark, model_dir)
        )
    comparison_with_total = comparison.withColumn("n_train", expr("n_train + n_test"))
    return comparison_with_total.withColumnRenamed("n_train", "n_cases").drop(
        "settings"
    )


def train_from_files(
    spark: SparkSession,
    input_dir: str,
    model_dir: str | None = None,
    grids: Mapping[str, Grid] = FULL_GRIDS,
) -> DataFrame:
    """Ingest raw extract files into a stored case table, then train and promote a model from it."""
    resolve_families(grids)
    model_dir = resolve_output_dir(spark, model_dir)
    deliveries.ingest_quarter_files(spark, input_dir, f"{model_dir}/cases")
    return train_end_to_end(spark, input_dir, model_dir, grids, f"{model_dir}/cases")


def train_then_score_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    grids: Mapping[str, Grid] = FULL_GRIDS,
) -> DataFrame:
    """Train end to end, then score the clinical notes using only the promoted model's artifacts."""
    model_dir = resolve_output_dir(spark, model_dir)
    train_end_to_end(spark, data_dir, model_dir, grids)
    predictions = scoring.score_notes(spark, data_dir, output_dir, model_dir)
    return predictions.drop("received_at", "extracted_fields")
