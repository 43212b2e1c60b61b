import numpy as np
import pytest
from caseloom.plans import score_log, score_log_sql, tuning_log
from caseloom.sources.stored import VersionedFolder, read_values
from caseloom.vocabulary import SEVERITIES
from tests import awkward_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    collect_by_key,
    collect_column,
    pairwise_auc,
    run_sql,
)


@pytest.fixture(scope="module")
def hard_scores(tmp_path_factory):
    """Write a score log with well-spread, tied, near-zero and nearly equal probabilities.

    Return the data directory and the exact AUC for each model and class.
    """
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 800)
    signal = (rng.random((800, 3)) + 0.5 * np.eye(3)[labels]) / 1.5
    probabilities_by_model = {
        "spread": signal,
        "tied": signal.round(1),
        "near_zero": signal * 1e-30,
        "crowded": 0.3 + signal * 1e-12,
    }
    data_dir = tmp_path_factory.mktemp("scores")
    for model_index, (name, probabilities) in enumerate(probabilities_by_model.items()):
        rows = [
            (
                model_index * 1000 + i,
                name,
                i,
                awkward_tables.make_timestamp(0),
                int(label),
                *p,
            )
            for i, (label, p) in enumerate(zip(labels, probabilities))
        ]
        add_rows(data_dir, "score_log", rows + rows[:50])
    exact_auc = {
        (name, severity): pairwise_auc(probabilities[:, k], labels == k)
        for name, probabilities in probabilities_by_model.items()
        for k, severity in enumerate(SEVERITIES)
    }
    return str(data_dir), exact_auc


@pytest.mark.parametrize(
    ("job", "name", "tolerance"),
    [
        (score_log.auc_one_vs_rest, "auc", 1e-12),
        (score_log.approx_auc, "approx_auc", 0.005),
    ],
)
def test_auc_matches_pairwise_reference(uncoalesced, hard_scores, job, name, tolerance):
    data_dir, exact_auc = hard_scores
    actual = collect_by_key(job(uncoalesced, data_dir), "model_name", "class_name")
    assert {key: row[name] for key, row in actual.items()} == pytest.approx(
        exact_auc, abs=tolerance
    )
    assert {row["n_positive"] + row["n_negative"] for row in actual.values()} == {800}


def test_approximate_auc_matches_exact_auc_including_nulls(spark, awkward_dir):
    exact_auc = run_sql(score_log_sql.AUC_ONE_VS_REST, awkward_dir).drop_columns(
        "macro_auc"
    )
    actual_df = score_log.approx_auc(spark, awkward_dir).withColumnRenamed(
        "approx_auc", "auc"
    )
    assert_same_rows(actual_df.toArrow(), exact_auc)


def test_review_uses_unrounded_confidence_and_ties_predict_lower_severity(
    spark, awkward_dir
):
    actual = collect_by_key(
        score_log.prediction_confidence(spark, awkward_dir), "score_id"
    )
    assert (actual[1]["confidence"], actual[1]["needs_review"]) == (0.6, False)
    assert (actual[5]["confidence"], actual[5]["needs_review"]) == (0.6, True)
    assert (actual[2]["prediction_label"], actual[3]["prediction_label"]) == (
        "Mild",
        "Moderate",
    )
    assert (actual[6]["prob_mild"], actual[6]["prob_moderate"]) == (0.0002, 0.0002)
    high_threshold_df = score_log.prediction_confidence(
        spark, awkward_dir, threshold=0.95
    )
    assert collect_column(high_threshold_df.filter("NOT needs_review"), "score_id") == [
        4
    ]


def test_comparison_saves_best_model_and_breaks_ties_by_name(
    spark, awkward_dir, tmp_path
):
    score_log.model_comparison(spark, awkward_dir, str(tmp_path))
    assert read_values(spark, str(tmp_path / "best_model")) == {
        "model_name": " tied/twin "
    }
    [csv_path] = (tmp_path / "comparison").glob("*/*.csv")
    assert csv_path.read_text().startswith("model_name,f1_macro,")


def test_run_tracking_is_idempotent_and_preserves_earlier_runs(spark, tmp_path):
    output_dir = str(tmp_path / "runs")
    for is_first_model in (True, False):
        rows = [
            row for row in awkward_tables.SCORE_LOG if (row[1] == "a") == is_first_model
        ]
        add_rows(tmp_path, "score_log", rows)
        score_log.track_run_metrics(spark, str(tmp_path), output_dir)
    versions = VersionedFolder(spark, output_dir).versions()
    metrics_df = score_log.track_run_metrics(spark, str(tmp_path), output_dir)
    assert VersionedFolder(spark, output_dir).versions() == versions
    assert_same_rows(
        metrics_df.toArrow(), run_sql(score_log_sql.MONTHLY_RUN_METRICS, tmp_path)
    )


def test_tuning_results_are_partitioned_by_model_and_sorted_by_rank(
    spark, awkward_dir, tmp_path
):
    tuning_log.tuning_rank(spark, awkward_dir, str(tmp_path))
    [csv_path] = tmp_path.glob("*/model_name=tree_boosting/*.csv")
    ranks = [line.rsplit(",", 1)[1] for line in csv_path.read_text().splitlines()]
    assert ranks == ["rank", "1", "1", "3", "4", "4"]


def test_run_tracking_recomputes_only_changed_months(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "runs")
    add_rows(tmp_path, "score_log", awkward_tables.SCORE_LOG[:3])
    score_log.track_run_metrics(spark, data_dir, output_dir)
    add_rows(tmp_path, "score_log", awkward_tables.SCORE_LOG[3:])
    partial_refresh_df = score_log.track_run_metrics(
        spark, data_dir, output_dir, months=["2026-02"]
    )
    logged_runs = {
        (row.model_name, row.run_month.month) for row in partial_refresh_df.collect()
    }
    assert logged_runs == {("a", 1), ("a", 2)}
    for _ in range(2):
        metrics_df = score_log.track_run_metrics(spark, data_dir, output_dir)
        assert_same_rows(
            metrics_df.toArrow(), run_sql(score_log_sql.MONTHLY_RUN_METRICS, tmp_path)
        )
        assert len(VersionedFolder(spark, output_dir).versions()) == 3
