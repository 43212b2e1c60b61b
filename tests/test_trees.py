import gc
import time
import weakref
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pytest

from caseloom import session
from caseloom.models import trees
from caseloom.models.trees import BoostingSettings, ForestSettings
from caseloom.operators.splits import TUNING_FOLD
from caseloom.vocabulary import PROBABILITY_COLUMNS
from tests import synthetic
from tests.support import get_physical_plan, rows_moved

FOREST_SETTINGS = ForestSettings(n_estimators=10, max_depth=4)
BOOSTING_SETTINGS = BoostingSettings(
    n_estimators=4, max_depth=3, subsample=0.8, colsample_bytree=0.8
)
PARAMETRIZE_ENSEMBLES = pytest.mark.parametrize(
    "chosen", [FOREST_SETTINGS, BOOSTING_SETTINGS], ids=["forest", "boosting"]
)


@pytest.fixture(scope="module")
def data(spark):
    return synthetic.build_training_set(spark, *synthetic.generate_cases(600))


@pytest.fixture
def in_parts(monkeypatch):
    monkeypatch.setattr(trees, "TREES_PER_PART", 6)


def predict(model, df):
    scored_pdf = model.with_probabilities(df).toPandas()
    return scored_pdf.label.to_numpy(), scored_pdf[list(PROBABILITY_COLUMNS)].to_numpy()


def read_saved_nodes(spark, model, model_dir):
    model.save(spark, str(model_dir))
    return spark.read.parquet(f"{model_dir}/trees0/data").select("nodeData.*").collect()


@PARAMETRIZE_ENSEMBLES
def test_reloaded_model_gives_same_predictions_in_jvm(
    spark, data, in_parts, tmp_path, chosen
):
    model = chosen.fit(data)
    model.save(spark, str(tmp_path))
    loaded = type(model).load(spark, str(tmp_path))
    labels, probs = predict(model, data.rows)
    assert (predict(loaded, data.rows)[1] == probs).all()
    assert (
        probs.sum(axis=1) == pytest.approx(1)
        and (probs.argmax(axis=1) == labels).mean() > 0.6
    )
    assert "Python" not in get_physical_plan(loaded.with_probabilities(data.rows))

    importances = loaded.importances()
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["has_prior_reaction"] == 0
    )
    assert importances["age"] > importances["gender_encoded"]


@PARAMETRIZE_ENSEMBLES
def test_grid_search_score_matches_standalone_fit_on_training_folds(
    data, in_parts, chosen
):
    weighted = data.balanced()
    _, trials = trees.validate(
        weighted, [replace(chosen, n_estimators=6), chosen], TUNING_FOLD
    )
    training_set = replace(weighted, rows=data.rows.where(f"{TUNING_FOLD} != 1"))
    standalone = predict(
        chosen.fit(training_set), data.rows.where(f"{TUNING_FOLD} = 1")
    )
    assert trials[1].confusion == synthetic.confusion(*standalone)


def test_candidates_share_fits_only_when_spark_params_match():
    sqrt_settings, log2_settings = (
        ForestSettings(max_features=strategy) for strategy in ("sqrt", "log2")
    )
    assert sqrt_settings.parts(12) == log2_settings.parts(12)
    assert [
        part.max_features for part in sqrt_settings.parts(9) + log2_settings.parts(9)
    ] == ["3", "4"]
    larger_parts = ForestSettings(n_estimators=250).parts(12)
    assert (
        larger_parts[:1] == sqrt_settings.parts(12)
        and len({part.seed for part in larger_parts}) == 3
    )
    assert [part.n_estimators for part in larger_parts] == [100, 100, 50]


def test_forest_nodes_respect_min_samples_split_and_leaf(spark, data, tmp_path):
    settings = ForestSettings(n_estimators=3, min_samples_split=5, min_samples_leaf=2)
    nodes = read_saved_nodes(spark, settings.fit(data), tmp_path)
    assert all(node.rawCount >= (2 if node.leftChild < 0 else 5) for node in nodes)
    assert len(nodes) > 200


def test_boosted_nodes_respect_min_child_weight_and_gamma(spark, data, tmp_path):
    settings = BoostingSettings(
        n_estimators=2, max_depth=8, min_child_weight=10, gamma=0.5
    )
    for node in read_saved_nodes(spark, settings.fit(data.balanced()), tmp_path):
        weight = node.impurityStats[0]
        assert weight >= 10 - 1e-9 and (node.leftChild < 0 or node.gain * weight >= 0.5)


@pytest.mark.parametrize(
    "chosen", [ForestSettings(10, max_features="5"), BoostingSettings(3)]
)
def test_fits_noise_free_labels_exactly(spark, chosen):
    features, _ = synthetic.generate_cases(400)
    data = synthetic.build_training_set(
        spark, features, np.array([1, 2, 0])[features[:, 2].astype(int)]
    )
    labels, probs = predict(chosen.fit(data), data.rows)
    assert (probs.argmax(axis=1) == labels).all()


@PARAMETRIZE_ENSEMBLES
def test_single_case_produces_model_without_splits(spark, chosen):
    data = synthetic.build_training_set(spark, np.ones((1, 5)), np.array([0]))
    model = chosen.fit(data)
    assert set(model.importances().values()) == {0}
    assert predict(model, data.rows)[1].argmax() == 0


def test_grid_search_scores_each_part_once_and_releases_it(data, in_parts, monkeypatch):
    original_with_shares = trees._with_shares
    part_refs = []
    live_counts = []

    def spy_with_shares(part, *args):
        part_refs.append(weakref.ref(part))
        gc.collect()
        live_counts.append(sum(ref() is not None for ref in part_refs))
        return original_with_shares(part, *args)

    monkeypatch.setattr(trees, "_with_shares", spy_with_shares)
    monkeypatch.setattr(session, "MAX_CONCURRENT_JOBS", 1)
    candidates = [ForestSettings(n_estimators=size, max_depth=1) for size in (6, 12)]
    trees.validate(data, candidates, TUNING_FOLD)
    assert live_counts == [1] * (2 * 3)


@pytest.fixture
def forest_tasks(monkeypatch):
    """Capture each training row's features and label, grouped by partition, for every forest fit."""
    original_fit = trees.RandomForestClassifier.fit
    partitions = []

    def spy_fit(classifier, train_df):
        rows = train_df.selectExpr(
            "spark_partition_id()", "_inputs", "_target"
        ).collect()
        for _, partition_rows in groupby(rows, lambda row: row[0]):
            partitions.append(
                [(*features, label) for _, features, label in partition_rows]
            )
        return original_fit(classifier, train_df)

    monkeypatch.setattr(trees.RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", 110, raising=False)
    return partitions


def test_forest_sorts_large_input_within_partitions(data, forest_tasks):
    FOREST_SETTINGS.fit(data)
    # Features are in descending order of cardinality, so reverse them to get the sort key.
    sort_keys = [[row[-2::-1] for row in partition] for partition in forest_tasks]
    assert sort_keys and all(keys == sorted(keys) for keys in sort_keys)


def test_forest_partitions_are_bounded_and_preserve_all_rows(data, forest_tasks):
    FOREST_SETTINGS.fit(data)
    assert max(map(len, forest_tasks)) <= trees.FOREST_ROWS_PER_TASK
    expected_rows = data.rows.select(*data.features, "label").collect()
    assert sorted(row for partition in forest_tasks for row in partition) == sorted(
        map(tuple, expected_rows)
    )


def test_forest_fit_on_large_input_is_deterministic(data, forest_tasks):
    first, second = (predict(FOREST_SETTINGS.fit(data), data.rows)[1] for _ in range(2))
    assert (first == second).all()


def test_identical_features_do_not_skew_forest_partitions(spark, forest_tasks):
    FOREST_SETTINGS.fit(
        synthetic.build_training_set(spark, np.ones((500, 5)), np.zeros(500, int))
    )
    sizes = [len(partition) for partition in forest_tasks]
    assert sum(sizes) == 500 and max(sizes) <= trees.FOREST_ROWS_PER_TASK


def test_grid_search_repartitions_each_fold_once_across_fits(
    spark, in_parts, monkeypatch
):
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", 2000)
    data = synthetic.build_training_set(spark, *synthetic.generate_cases(6000))
    candidates = [ForestSettings(n_estimators=12, max_depth=depth) for depth in (1, 2)]
    with rows_moved(spark) as row_counts:
        trees.validate(data, candidates, TUNING_FOLD)
    assert row_counts["shuffled"] < 2 * (3 * 4000)


def test_grid_search_on_large_input_matches_standalone_forest_and_unpersists(
    data, monkeypatch
):
    original_fit_part = ForestSettings.fit_part
    train_dfs = []

    def spy_fit_part(part, part_data):
        train_dfs.append(part_data.rows)
        return original_fit_part(part, part_data)

    monkeypatch.setattr(ForestSettings, "fit_part", spy_fit_part)
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", 110)
    [trials] = trees.validate(data, [FOREST_SETTINGS], TUNING_FOLD)
    training_set = replace(data, rows=data.rows.where(f"{TUNING_FOLD} != 1"))
    standalone = predict(
        FOREST_SETTINGS.fit(training_set), data.rows.where(f"{TUNING_FOLD} = 1")
    )
    assert trials[1].confusion == synthetic.confusion(*standalone)
    assert [df.storageLevel.useMemory for df in train_dfs] == [False] * 4


def test_forests_that_saturate_cores_fit_at_most_two_parts_concurrently(
    spark, data, monkeypatch
):
    active_fits, concurrent_counts = [], []

    def fake_fit(classifier, train_df):
        active_fits.append(classifier)
        time.sleep(1)
        concurrent_counts.append(len(active_fits))
        active_fits.remove(classifier)

    monkeypatch.setattr(trees.RandomForestClassifier, "fit", fake_fit)
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", 110)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    session.run_concurrently(
        spark, [partial(ForestSettings(n_estimators=200).fit, data)] * 3
    )
    assert len(concurrent_counts) == 6 and max(concurrent_counts) <= 2


@pytest.mark.parametrize(("rows_per_task", "n_tasks"), [(1000, 1), (110, 2)])
def test_fold_scoring_partition_count_scales_with_row_count(
    data, in_parts, monkeypatch, rows_per_task, n_tasks
):
    original_with_shares = trees._with_shares
    partition_counts = []

    def spy_with_shares(part, df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_with_shares(part, df, *args)

    monkeypatch.setattr(trees, "_with_shares", spy_with_shares)
    monkeypatch.setattr(trees, "FOREST_ROWS_PER_TASK", rows_per_task)
    repartitioned = replace(data, rows=session.materialize(data.rows.repartition(4)))
    [trials] = trees.validate(
        repartitioned, [ForestSettings(12, max_depth=1)], TUNING_FOLD
    )
    assert partition_counts == [n_tasks] * (2 * 3)
    assert [sum(trial.confusion) for trial in trials] == [200] * 3


def test_forest_of_typical_depth_reads_each_row_once_per_level(spark, data):
    rows_read = {}
    for depth in (2, 10):
        with rows_moved(spark) as row_counts:
            replace(FOREST_SETTINGS, max_depth=depth).fit(data)
        rows_read[depth] = row_counts["read"]
    assert 0 < rows_read[10] - rows_read[2] <= (10 - 2) * sum(data.class_counts)


def test_node_id_caching_does_not_change_forest_predictions(data, monkeypatch):
    uncached_probs = predict(FOREST_SETTINGS.fit(data), data.rows)[1]
    monkeypatch.setattr(trees, "DEEPEST_SENT", 0)
    assert (predict(FOREST_SETTINGS.fit(data), data.rows)[1] == uncached_probs).all()


@pytest.mark.parametrize(
    ("most_nodes", "depths_grown"), [(10_000, [6]), (0, [2, 4, 6])]
)
def test_grid_search_reuses_forest_across_depths_and_matches_standalone_scores(
    data, monkeypatch, most_nodes, depths_grown
):
    weighted = data.balanced()
    original_fit = trees.RandomForestClassifier.fit
    fitted_depths = []
    candidates = [replace(FOREST_SETTINGS, max_depth=depth) for depth in (2, 6, 4)]
    standalone = [
        trees.validate(weighted, [candidate], TUNING_FOLD)[0]
        for candidate in candidates
    ]

    def spy_fit(classifier, train_df):
        fitted_depths.append(classifier.getMaxDepth())
        return original_fit(classifier, train_df)

    def get_confusion_matrices(results):
        return [[trial.confusion for trial in trials] for trials in results]

    monkeypatch.setattr(trees.RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(trees, "MOST_NODES_TO_CUT", most_nodes, raising=False)
    assert get_confusion_matrices(
        trees.validate(weighted, candidates, TUNING_FOLD)
    ) == get_confusion_matrices(standalone)
    assert sorted(fitted_depths) == sorted(depths_grown * 3)


@pytest.mark.parametrize("leaf", [1, 10, 600])
def test_truncated_forest_matches_forest_fitted_to_same_depth(spark, data, leaf):
    deep_settings = ForestSettings(10, 15, min_samples_leaf=leaf)
    weighted = data.balanced()
    depths = (1, 7)
    for depth, truncated in zip(
        depths, trees.forest_tops(spark, deep_settings.fit_part(weighted), depths)
    ):
        fitted = replace(deep_settings, max_depth=depth).fit_part(weighted)
        assert (
            truncated.toDebugString.splitlines()[1:]
            == fitted.toDebugString.splitlines()[1:]
        )
        actual, expected = (
            trees.Forest(list(data.features), [part]) for part in (truncated, fitted)
        )
        assert predict(actual, data.rows)[1] == pytest.approx(
            predict(expected, data.rows)[1]
        )


@pytest.mark.parametrize(
    ("chosen", "sources"),
    [
        (ForestSettings(), [15, 15, 15, 0]),
        (ForestSettings(max_bins=128), [10, 10, 15, 0]),
        (ForestSettings(max_features="all"), [8, 10, 15, 0]),
        (BoostingSettings(), [8, 10, 15, 0]),
    ],
)
def test_deeper_part_is_reused_only_when_trees_are_guaranteed_identical(
    chosen, sources
):
    parts = [replace(chosen, max_depth=depth).parts(12)[0] for depth in (8, 10, 15, 0)]
    candidates = [replace(parts[0], max_depth=12, seed=1), *parts]
    assert [part.source_among(candidates).max_depth for part in parts] == sources
