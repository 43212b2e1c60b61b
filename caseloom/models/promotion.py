"""Training pipeline: tune, fit and compare the model families, then promote the best model.

A model directory contains:

- ``trainings``: one version per run, with every model, its tuning results, the confusion matrices,
  the feature importances, the comparison table and the ``tuning_fits`` grid search log.
- ``runs``: a table of hyperparameters and metrics, with one row per run and model.
- ``production``: the promoted model. It is replaced atomically as the last step, so an interrupted
  run leaves the previous model in production.
- ``evaluation``: the evaluation tables for the model promoted by an end-to-end run.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, current_timestamp, expr, lit

from caseloom.models import evaluation
from caseloom.models.elimination import eliminate_features
from caseloom.models.families import Grid, ModelFamily, Settings, resolve_families
from caseloom.models.registry import (
    SeverityModel,
    load_model,
    production_path,
    publish_model,
)
from caseloom.models.search import GridSearch, Validation, cross_validate, fit_log
from caseloom.models.training_set import TrainingSet
from caseloom.operators import metrics
from caseloom.operators.features import CASE_INPUTS, FillValues, build_feature_table
from caseloom.operators.information import rank_by_mutual_information
from caseloom.operators.searches import format_params
from caseloom.operators.splits import split_by_ids, stratified_split
from caseloom.session import materialize, run_concurrently, create_small_df
from caseloom.sources.stored import AppendTable, Version, VersionedFolder, write_rows
from caseloom.sources.tables import table_path
from caseloom.vocabulary import PROBABILITY_COLUMNS

log = logging.getLogger(__name__)

RUN_METRICS = (*metrics.HEADLINE_METRICS, "cv_mean", "cv_std")


@dataclass(frozen=True)
class Experiment:
    """A fixed train/test split. All fitting uses only the training data, to avoid leakage."""

    training: TrainingSet
    fills: FillValues
    test_cases: DataFrame

    @classmethod
    def of(cls, split_cases: DataFrame, with_folds: bool = False) -> "Experiment":
        """Build an experiment from cases with ``severity`` and ``is_test`` columns."""
        cases = materialize(
            split_cases.select("report_id", "is_test", "severity", *CASE_INPUTS)
        )
        fill_values = FillValues.fit(cases.filter("NOT is_test"))
        training = TrainingSet.of(
            build_feature_table(cases, fill_values, "is_test"), with_folds
        )
        return cls(training, fill_values, cases.filter("is_test"))

    def fit(
        self, family: ModelFamily, settings: Settings | None = None
    ) -> SeverityModel:
        classifier = family.fit(
            self.training, family.defaults if settings is None else settings
        )
        return SeverityModel(family.name, self.fills, classifier)

    def with_selected_features(self) -> "Experiment":
        """Order the features by mutual information, then apply recursive feature elimination."""
        mi_df = rank_by_mutual_information(
            self.training.rows, "label", self.training.features
        )
        features_by_mi = [
            row.feature for row in sorted(mi_df.collect(), key=lambda row: row.rank)
        ]
        ranking = eliminate_features(self.training.using(features_by_mi))
        selected = [name for name in features_by_mi if ranking[name] == 1]
        log.info("Selected features: %s", selected)
        return replace(self, training=self.training.using(selected))


def train_on_cases(
    cases: DataFrame, test_ids: DataFrame, grids: Mapping[str, Grid], model_dir: str
) -> DataFrame:
    """Train on all features, holding out ``test_ids``, and return the comparison table."""
    return train_and_promote_best(
        Experiment.of(split_by_ids(cases, test_ids), with_folds=True), grids, model_dir
    )


def train_end_to_end(
    cases: DataFrame, grids: Mapping[str, Grid], model_dir: str
) -> DataFrame:
    """Split, select features, train and promote, then reload and evaluate the promoted model."""
    input_df = materialize(cases.select("report_id", "severity", *CASE_INPUTS))
    experiment = Experiment.of(stratified_split(input_df, "severity"), with_folds=True)
    comparison = train_and_promote_best(
        experiment.with_selected_features(), grids, model_dir
    )
    promoted_model = load_model(cases.sparkSession, production_path(model_dir))
    evaluation.evaluate(
        promoted_model, experiment.test_cases, f"{model_dir}/evaluation"
    )
    return comparison


@dataclass(frozen=True)
class _CandidateModel:
    model: SeverityModel
    search: GridSearch
    validation: Validation


def train_and_promote_best(
    experiment: Experiment, grids: Mapping[str, Grid], model_dir: str
) -> DataFrame:
    """Train the families in ``grids``, save the results and promote the best model by macro F1."""
    spark = experiment.test_cases.sparkSession
    families = resolve_families(grids)

    with VersionedFolder(spark, f"{model_dir}/trainings").new_version() as run:
        train = partial(_train_candidate, experiment, run.path)
        candidates = run_concurrently(
            spark, [partial(train, f, grids[f.name]) for f in families]
        )
        comparison = _compare_candidates(experiment, candidates)
        _write_comparison(comparison, candidates, run.path)
    AppendTable(spark, f"{model_dir}/runs").append(
        _build_run_records(comparison, run), str(run.number)
    )

    best_name = comparison.filter("is_best").first().model_name
    best_model = next(c.model for c in candidates if c.model.name == best_name)
    publish_model(spark, best_model, production_path(model_dir))
    log.info("Promoted %s from %s", best_name, run.path)
    return comparison


def _train_candidate(
    experiment: Experiment, folder: str, family: ModelFamily, grid: Grid
) -> _CandidateModel:
    """Tune with balanced class weights, then fit, cross-validate and save an unweighted model."""
    spark = experiment.test_cases.sparkSession
    search = GridSearch.run(family, experiment.training, grid)
    settings = family.final_settings(search.best_settings)

    def fit_and_save() -> SeverityModel:
        write_rows(
            search.results_for_csv(spark),
            f"{folder}/{family.name}/tuning_results",
            "csv",
        )
        model = experiment.fit(family, settings)
        model.save(spark, f"{folder}/{family.name}/model")
        return model

    model, validation = run_concurrently(
        spark,
        [fit_and_save, partial(cross_validate, family, experiment.training, settings)],
    )
    return _CandidateModel(model, search, validation)


def _compare_candidates(
    experiment: Experiment, candidates: Sequence[_CandidateModel]
) -> DataFrame:
    """Build the comparison table, with one row per model.

    The table is small and reused often, so it is computed once and kept in memory.
    """
    spark = experiment.test_cases.sparkSession
    score_dfs = (
        evaluation.score_labelled(candidate.model, experiment.test_cases).select(
            lit(candidate.model.name).alias("model_name"), "label", *PROBABILITY_COLUMNS
        )
        for candidate in candidates
    )
    scores_df = materialize(reduce(DataFrame.unionByName, score_dfs))
    if scores_df.isEmpty():
        raise ValueError("There are no labelled test cases to compare the models on")
    metrics_df = metrics.with_best_flag(
        metrics.compute_headline_metrics(scores_df, ["model_name"])
    )
    comparison = (
        _describe_candidates(spark, experiment, candidates)
        .join(metrics_df, "model_name")
        .selectExpr(
            "model_name",
            "n_train",
            "aggregate(confusion, 0L, (total, n) -> total + n) AS n_test",
            "features",
            "settings",
            "params",
            "confusion",
            *RUN_METRICS,
            "is_best",
        )
    )
    return spark.createDataFrame(comparison.toArrow()).coalesce(1)


def _describe_candidates(
    spark: SparkSession, experiment: Experiment, candidates: Sequence[_CandidateModel]
) -> DataFrame:
    rows = [
        (
            candidate.model.name,
            sum(experiment.training.class_counts),
            candidate.model.classifier.features,
            {name: str(value) for name, value in candidate.validation.settings.items()},
            format_params(candidate.validation.settings),
            round(candidate.validation.mean_score, 4),
            round(candidate.validation.std_score, 4),
        )
        for candidate in candidates
    ]
    return create_small_df(
        spark,
        rows,
        "model_name string, n_train bigint, features array<string>, settings map<string, string>, "
        "params string, cv_mean double, cv_std double",
    )


def _write_comparison(
    comparison: DataFrame, candidates: Sequence[_CandidateModel], folder: str
) -> None:
    spark = comparison.sparkSession
    tables = {
        "comparison": comparison.select(
            "model_name", "params", *RUN_METRICS, "is_best"
        ),
        "confusion_matrices": metrics.explode_confusion_matrices(
            comparison, ["model_name"]
        ),
        "feature_importances": evaluation.build_importance_table(
            spark, (c.model for c in candidates)
        ),
    }
    for name, table in tables.items():
        write_rows(table.coalesce(1), f"{folder}/{name}", "csv")
    write_rows(
        fit_log(spark, [c.search for c in candidates]),
        table_path(folder, "tuning_fits"),
    )


def _build_run_records(comparison: DataFrame, run: Version) -> DataFrame:
    metrics_sql = ", ".join(f"'{name}', {name}" for name in RUN_METRICS)
    return comparison.select(
        lit(run.number).alias("run_no"),
        "model_name",
        current_timestamp().alias("logged_at"),
        "settings",
        expr(
            f"map_filter(map({metrics_sql}), (name, value) -> value IS NOT NULL) AS metrics"
        ),
        concat(lit(f"{run.path}/"), "model_name").alias("artifacts"),
    )
