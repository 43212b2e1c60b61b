from functools import partial
from statistics import fmean, pstdev

import numpy as np
import pytest

from caseloom import cli
from caseloom.models import families, promotion
from caseloom.models.registry import (
    SeverityModel,
    load_model,
    production_path,
    publish_model,
)
from caseloom.plans import cases, cases_sql, notes_sql, scoring, training, tuning_log
from caseloom.plans.inputs import load_split_cases
from caseloom.session import run_concurrently
from caseloom.sources.stored import (
    AppendTable,
    VersionedFolder,
    read_published,
    read_rows,
    read_values,
)
from caseloom.sources.tables import REPORT_COLUMNS
from caseloom.vocabulary import FEATURES, SEVERITIES
from tests import plain_files
from tests.awkward_tables import HOLDOUT_IDS, TABLES, TRIAL_CASES
from tests.support import (
    add_rows,
    assert_same_rows,
    collect_by_key,
    collect_column,
    pairwise_auc,
    run_sql,
)

SMALL_GRIDS = {
    "logistic_regression": {"C": [1]},
    "random_forest": {"n_estimators": [25], "max_depth": [2, 4]},
    "tree_boosting": {
        "n_estimators": [8],
        "max_depth": [2],
        "min_child_weight": [1, 2],
    },
}
# Use the first value of each hyperparameter in the full grids. Boosting uses fewer trees
# because each one takes several Spark jobs.
SUBGRIDS = {
    family.name: {name: values[:1] for name, values in family.full_grid.items()}
    for family in families.FAMILIES
}
SUBGRIDS["tree_boosting"]["n_estimators"] = [30]
OUTPUT_PROBABILITY_COLUMNS = ["prob_mild", "prob_moderate", "prob_severe"]


def test_grid_searches_default_to_full_grids():
    grid_sizes = [
        np.prod([len(values) for values in grid.values()])
        for grid in families.FULL_GRIDS.values()
    ]
    assert grid_sizes == [12, 72, 216]
    parse_args = cli.build_parser().parse_args
    for family in families.FAMILIES:
        assert parse_args([f"tune_{family.name}", "in"]).grid == family.full_grid
    args_with_grids = [
        args for job in cli.jobs() if "grids" in (args := parse_args([job, "in"]))
    ]
    assert [args.grids for args in args_with_grids] == [families.FULL_GRIDS] * 5


def test_holdout_cases_do_not_leak_into_training_data(spark, awkward_dir, tmp_path):
    training_rows = [row for row in TRIAL_CASES if (row[1],) not in HOLDOUT_IDS]
    add_rows(tmp_path, "trial_cases", training_rows)
    add_rows(tmp_path, "holdout_ids", HOLDOUT_IDS)
    with_holdout, without_holdout = (
        promotion.Experiment.of(load_split_cases(spark, data_dir), with_folds=True)
        for data_dir in (awkward_dir, str(tmp_path))
    )
    assert with_holdout.fills == without_holdout.fills
    assert_same_rows(
        with_holdout.training.rows.toArrow(), without_holdout.training.rows.toArrow()
    )


@pytest.mark.parametrize(
    ("job", "grid"),
    [
        (training.tune_logistic_regression, {"C": [1e-4, 1], "max_iter": [3000, 1000]}),
        (
            training.tune_random_forest,
            {"max_depth": [1, 4], "max_features": ["log2", "sqrt"]},
        ),
        (training.tune_tree_boosting, {"n_estimators": [1, 9], "gamma": [1e-9, 0]}),
    ],
    ids=["linear", "forest", "boosting"],
)
def test_tied_candidates_share_rank_and_first_is_selected(
    spark, sample_dir, tmp_path, job, grid
):
    results = job(spark, sample_dir, str(tmp_path), grid).collect()
    assert [row.rank for row in results] == [1, 1, 3, 3]
    for row in results:
        assert len(row.fold_scores) == 3
        assert (row.mean_score, row.std_score) == (
            fmean(row.fold_scores),
            pstdev(row.fold_scores),
        )
    tuned_param, tied_param = grid
    best_params = {
        tuned_param: results[0][tuned_param.lower()],
        tied_param: grid[tied_param][0],
    }
    assert read_values(spark, str(tmp_path / "best_settings")) == best_params
    assert collect_column(read_published(spark, str(tmp_path / "results")), "rank") == [
        1,
        1,
        3,
        3,
    ]


@pytest.fixture(scope="module")
def full_size_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("full_size"))


@pytest.fixture(scope="module")
def full_size(spark, training_dir, full_size_dir):
    """Concurrently run the jobs that fit default-size models and return results keyed by job."""
    jobs = [
        training.train_logistic_regression,
        training.train_random_forest,
        training.train_tree_boosting,
        training.feature_importances,
        training.cross_validate_models,
        training.retrain_with_gate,
        training.backtest_by_quarter,
        training.train_and_promote,
    ]
    extra_args = {training.train_and_promote: (full_size_dir, SUBGRIDS)}

    def run_job(job):
        return job(spark, training_dir, *extra_args.get(job, ())).toPandas()

    return dict(
        zip(jobs, run_concurrently(spark, [partial(run_job, job) for job in jobs]))
    )


def macro_auc(predictions):
    labels = predictions.label.to_numpy()
    return fmean(
        pairwise_auc(predictions[col].to_numpy(), labels == k)
        for k, col in enumerate(OUTPUT_PROBABILITY_COLUMNS)
    )


def test_feature_importances_are_normalized_and_ranked(full_size):
    importances_by_model = dict(
        iter(full_size[training.feature_importances].groupby("model_name"))
    )
    assert set(importances_by_model) == {"random_forest", "tree_boosting"}
    for importances in importances_by_model.values():
        assert sorted(importances.feature) == sorted(FEATURES)
        assert importances.importance.sum() == pytest.approx(1)
        assert list(
            importances.sort_values("importance", ascending=False)["rank"]
        ) == list(range(1, 13))


def test_every_tuned_family_beats_random_baseline(spark, full_size, full_size_dir):
    comparison = full_size[training.train_and_promote]
    assert comparison.f1_macro.max() >= 0.33 and comparison.auc_roc.min() > 0.55
    run_dir = VersionedFolder(spark, f"{full_size_dir}/trainings").latest().path
    tuning_results = collect_by_key(
        tuning_log.tuning_rank(spark, run_dir), "model_name"
    )
    assert set(tuning_results) == set(SUBGRIDS)
    assert all(row["mean_score"] >= 0.33 for row in tuning_results.values())


def test_retrained_and_backtested_models_beat_random_baseline(full_size):
    assert (
        full_size[training.retrain_with_gate].set_index("role").passes_gate["candidate"]
    )
    backtest = full_size[training.backtest_by_quarter]
    assert (
        len(backtest) == 6 and backtest[backtest.n_train >= 2000].f1_macro.min() >= 0.33
    )


@pytest.fixture(scope="module")
def promoted(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    comparison_df = training.train_and_promote(
        spark, sample_dir, model_dir, SMALL_GRIDS
    )
    return model_dir, collect_by_key(comparison_df, "model_name")


def test_training_run_saves_and_logs_every_model(spark, promoted):
    model_dir, comparison = promoted
    runs = collect_by_key(AppendTable(spark, f"{model_dir}/runs").read(), "model_name")
    assert set(runs) == set(comparison) == set(SMALL_GRIDS)
    assert dict(runs["tree_boosting"]["settings"])["min_child_weight"] == "5"
    for name, run in runs.items():
        assert dict(run["metrics"]) == {
            m: comparison[name][m] for m in promotion.RUN_METRICS
        }
        assert SeverityModel.load(spark, f"{run['artifacts']}/model").name == name
        assert (
            collect_column(
                read_rows(spark, f"{run['artifacts']}/tuning_results"), "rank"
            )[0]
            == 1
        )
    run_dir = VersionedFolder(spark, f"{model_dir}/trainings").latest().path
    expected_counts = {
        "comparison": 3,
        "confusion_matrices": 27,
        "feature_importances": 24,
    }
    assert {
        name: read_rows(spark, f"{run_dir}/{name}").count() for name in expected_counts
    } == expected_counts


def test_interrupted_promotion_keeps_previous_model_in_production(
    spark, promoted, monkeypatch
):
    path = production_path(promoted[0])
    previous_model = load_model(spark, path)
    original_save = SeverityModel.save

    def save_then_interrupt(*args):
        original_save(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(SeverityModel, "save", save_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        publish_model(
            spark,
            SeverityModel("newer", previous_model.fills, previous_model.classifier),
            path,
        )
    assert load_model(spark, path).name == previous_model.name


@pytest.mark.parametrize("in_model_dir", [False, True])
def test_scoring_without_model_raises_clear_error(spark, tmp_path, in_model_dir):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        scoring.score_cases(
            spark, str(tmp_path), model_dir=str(tmp_path) if in_model_dir else None
        )


def test_end_to_end_training_from_report_tables(spark, sample_dir, tmp_path):
    grids = {"random_forest": SMALL_GRIDS["random_forest"]}
    [row] = training.train_end_to_end(spark, sample_dir, str(tmp_path), grids).collect()
    severities = run_sql(cases_sql.CASE_TABLE, sample_dir)["severity"].to_pylist()
    holdout_counts = [round(severities.count(name) / 5) for name in SEVERITIES]
    assert (row.n_cases, row.n_test, row.is_best) == (
        len(severities),
        sum(holdout_counts),
        True,
    )
    assert np.reshape(row.confusion, (3, 3)).sum(axis=1).tolist() == holdout_counts
    assert set(FEATURES) - set(row.features) == {
        "symptom_count",
        "num_concomitant_drugs",
    }

    def read_evaluation(name):
        return read_published(spark, f"{tmp_path}/evaluation/{name}")

    assert collect_column(read_evaluation("confusion_matrix"), "n") == row.confusion
    assert (
        read_evaluation("class_report").count()
        == read_evaluation("abstain_sweep").count()
        == 6
    )
    assert sum(collect_column(read_evaluation("calibration"), "n")) == 3 * row.n_test
    assert read_evaluation("roc_points").where("threshold IS NULL").count() == 3


def test_notes_are_scored_by_newly_trained_model(spark, sample_dir):
    grids = {"tree_boosting": SMALL_GRIDS["tree_boosting"]}
    actual = collect_by_key(
        training.train_then_score_notes(spark, sample_dir, grids=grids), "note_id"
    )
    extracted_rows = run_sql(
        notes_sql.NOTE_FIELDS_BY_ANY_SOURCE, sample_dir
    ).to_pylist()
    assert {note_id: row["source"] for note_id, row in actual.items()} == {
        row["note_id"]: row["source"] for row in extracted_rows
    }
    for row in actual.values():
        percentages = [row[name] for name in OUTPUT_PROBABILITY_COLUMNS]
        assert row["model_name"] == "tree_boosting" and sum(
            percentages
        ) == pytest.approx(100, abs=0.2)
        assert (
            row["confidence"]
            == max(percentages)
            == row[f"prob_{row['prediction'].lower()}"]
        )
        assert (
            row["needs_review"] == (row["confidence"] < 60) or row["confidence"] == 60
        )


def test_training_from_files_matches_training_from_tables(spark, sample_dir, tmp_path):
    (files_dir := tmp_path / "files").mkdir()
    for family, columns in REPORT_COLUMNS.items():
        rows = run_sql(
            f"SELECT {', '.join(columns)} FROM {family}", sample_dir
        ).to_pylist()
        records = (
            ["" if value is None else str(value) for value in row.values()]
            for row in rows
        )
        text = "\n".join(map("$".join, [columns, *records]))
        (files_dir / f"{family.upper()}.txt").write_bytes(
            text.encode("latin-1", "replace")
        )
    plain_files.write_report_tables(files_dir, tmp_path / "tables")

    grids = {"random_forest": SMALL_GRIDS["random_forest"]}
    model_dir = str(tmp_path / "models")
    from_files_df, from_tables_df = run_concurrently(
        spark,
        [
            partial(training.train_from_files, spark, str(files_dir), model_dir, grids),
            partial(
                training.train_end_to_end, spark, str(tmp_path / "tables"), None, grids
            ),
        ],
    )
    assert_same_rows(from_files_df.toArrow(), from_tables_df.toArrow())
    published_df = read_published(spark, f"{model_dir}/cases").drop("clinical_note")
    expected = run_sql(cases_sql.CASE_TABLE, tmp_path / "tables").drop_columns(
        "quarter"
    )
    assert_same_rows(published_df.toArrow(), expected)


def test_training_on_enriched_case_table_uses_count_features(
    spark, sample_dir, tmp_path
):
    cases.enriched_case_table(spark, sample_dir, str(tmp_path))
    grids = {"logistic_regression": {"C": [1]}}
    [row] = training.train_end_to_end(
        spark, "unused", None, grids, str(tmp_path)
    ).collect()
    assert set(FEATURES) - set(row.features) == {
        "has_comorbidity",
        "has_prior_reaction",
    }


def test_promotion_requires_passing_gate_and_beating_incumbent(
    spark, sample_dir, tmp_path
):
    for name in ("trial_cases", "holdout_ids"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    always_mild_model = [("intercept", 0, None, 0.0, 1.0, 1.0, 0.0, 0.0)]
    add_rows(tmp_path, "production_model", always_mild_model)
    data_dir = str(tmp_path)
    model_dir = str(tmp_path / "models")

    steps = [(0.99, "incumbent"), (0.33, "candidate"), (0.33, "incumbent")]
    for (threshold, expected_role), name in zip(
        steps, ["production_model", "random_forest", "random_forest"]
    ):
        rows = collect_by_key(
            training.retrain_with_gate(spark, data_dir, model_dir, threshold), "role"
        )
        assert [role for role, row in rows.items() if row["in_production"]] == [
            expected_role
        ]
        assert load_model(spark, production_path(model_dir)).name == name
        both_correct_counts = {
            sum(row["confusion"][::4]) - row["n_only_right"] for row in rows.values()
        }
        assert len(both_correct_counts) == 1
    assert rows["incumbent"]["confusion"] == rows["candidate"]["confusion"]
    assert AppendTable(spark, f"{model_dir}/decisions").read().count() == 6


def test_backtest_does_not_leak_future_quarters(spark, awkward_dir, tmp_path):
    for name in ("demo", "drug", "outc"):
        add_rows(tmp_path, name, [row for row in TABLES[name] if row[-2] <= "25Q2"])
    backtests = [
        partial(training.backtest_by_quarter, spark, data_dir)
        for data_dir in (awkward_dir, str(tmp_path))
    ]
    full_df, truncated_df = run_concurrently(spark, backtests)
    sizes_df = full_df.where("model_name = 'random_forest'").select(
        "quarter", "n_train", "n_test"
    )
    assert sorted(map(tuple, sizes_df.collect())) == [("25Q2", 2, 4), ("25Q3", 6, 2)]
    assert_same_rows(
        full_df.where("quarter = '25Q2'").toArrow(), truncated_df.toArrow()
    )
