"""Tests for quality rules, robust covariance and the classifier. Bad samples are corrupted prose."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import count

from caseloom.llm import jobs, jobs_sql, quality_classifier
from caseloom.llm.batches import to_list_array
from caseloom.llm.quality_classifier import FlatTrees, TreeSettings
from caseloom.llm.quality_rules import (
    QualitySettings,
    drop_low_quality,
    evaluate_quality,
)
from caseloom.llm.robust_covariance import (
    ConcentrationStep,
    estimate_group_covariances,
    mahalanobis_distance,
)
from caseloom.operators import joins
from caseloom.session import materialize, create_small_df
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    records,
    run_sql,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    get_physical_plan,
)

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=2, min_leaf_rows=1)


def shouted(text):
    return text.upper().replace(" ", "!! ")


def tabulated(text):
    return text.replace(" ", " | ")


def test_quality_metrics_match_hand_computed_values(spark):
    text = "a b c é#\n \na b c é#\n \n<x> a b\tc d\xa0e\na b c é# "
    [row] = records(
        evaluate_quality(create_documents_df(spark, [(1, text)])).drop("text_hash")
    )
    assert list(row.values()) == [1, 17, 24, 5, 1, 15, True, False, None]


def test_quality_metrics_match_sql_on_edge_cases(spark):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    indexed_table = documents_df.toArrow().set_column(
        0, "doc_id", [range(len(make_edge_case_rows()))]
    )
    expected = run_sql(
        f"{jobs_sql.BASE_QUALITY_COUNTS} ORDER BY doc_id", documents=indexed_table
    )
    result_df = evaluate_quality(with_conflicting_columns(documents_df))
    assert_same_rows(
        result_df.select(expected.column_names).toArrow(),
        expected.set_column(0, "doc_id", documents_df.toArrow()["doc_id"]),
    )
    assert result_df.filter("kept = base_failed OR distance IS NOT NULL").isEmpty()


def test_quality_rules_job_matches_sql_and_labels(spark, training_dir):
    result_df = materialize(jobs.apply_quality_rules(spark, training_dir))
    documents = pq.read_table(f"{training_dir}/documents.parquet")
    expected = run_sql(jobs_sql.BASE_QUALITY_COUNTS, documents=documents)
    assert_same_rows(result_df.drop("kept", "distance").toArrow(), expected)
    results_by_id = collect_by_key(result_df, "doc_id")
    for label in read_parquet_rows(training_dir, "labels"):
        result = results_by_id[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])


def test_detects_outliers_per_source_and_counts_duplicates_once(uncoalesced):
    rng = random.Random(3)

    def make_rows(n, source, transform=str):
        texts = (transform(generate_text(rng, rng.randint(80, 400))) for _ in range(n))
        return [(text, "en", source) for text in texts]

    inliers = [
        *make_rows(150, "books"),
        *make_rows(30, None, tabulated),
        *make_rows(3, "tiny"),
    ]
    outliers = [
        *make_rows(10, "books", tabulated),
        *make_rows(1, "books", shouted) * 200,
    ]
    outliers += [*make_rows(2, None), *make_rows(5, "tiny", shouted)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)]
    input_df = with_conflicting_columns(create_documents_df(uncoalesced, rows))
    filtered_df = drop_low_quality(
        input_df, QualitySettings(min_group=30, block_rows=60)
    )
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted(collect_column(filtered_df, "doc_id")) == list(range(len(inliers)))


@pytest.mark.parametrize("few_sources", [True, False])
def test_rows_with_equal_ids_and_texts_are_filtered_by_their_own_source(
    spark, monkeypatch, few_sources
):
    if not few_sources:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(80, 400)) for _ in range(40)]
    inliers = [(None, text, "en", "books") for text in texts]
    inliers += [(None, tabulated(text), "en", "tables") for text in texts]
    documents_df = create_documents_df(
        spark, [*inliers, (None, tabulated(texts[0]), "en", "books")]
    )
    filtered_df = drop_low_quality(documents_df, QualitySettings(min_group=30))
    assert ("hashpartitioning" not in get_physical_plan(filtered_df)) == few_sources
    assert to_sorted_tuples(filtered_df.drop("n_chars")) == to_sorted_tuples(inliers)


def test_block_estimate_uses_minimum_covariance_determinant_subset():
    points = np.random.default_rng(0).normal(size=(12, 2))
    points[:3] += [[9, 0], [8, 7], [0, -9]]
    best_subset = min(
        combinations(points, 9),
        key=lambda subset: np.linalg.det(np.cov(np.array(subset).T)),
    )
    estimate = ConcentrationStep((1e-6, 1e-6), support=0.75).of_block(points)
    assert estimate.center == pytest.approx(np.mean(best_subset, axis=0))


def test_multi_block_estimate_matches_single_block_estimate(uncoalesced):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 20_000)
    points = np.vstack([inliers, rng.normal([5, 6], 0.3, (3000, 2))])
    estimator = ConcentrationStep((1e-3, 1e-3))
    whitening = estimator.of_block(inliers).whitening.reshape(2, 2)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.05)

    columns = {
        "group": [7] * len(points),
        "row_hash": range(len(points)),
        "vector": to_list_array(points),
    }
    vectors_df = materialize(uncoalesced.createDataFrame(pa.table(columns)))
    sizes_df = vectors_df.groupBy("group").agg(count("*").alias("n_rows"))
    joined_df = vectors_df.join(
        estimate_group_covariances(vectors_df, sizes_df, estimator, block_rows=500),
        "group",
    )
    distances_df = joined_df.orderBy("row_hash").select(
        mahalanobis_distance("vector", 2).alias("d")
    )
    actual = np.array(collect_column(distances_df, "d"))
    reference = estimator.of_block(points)
    assert actual == pytest.approx(
        np.sqrt(reference.squared_distances(points)), rel=0.02, abs=0.02
    )
    assert actual[:20_000].max() < 6 < actual[20_000:].min()


def test_flat_trees_match_gbt_model_probabilities(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(0, 9, (400, 3)).astype(float)
    labels = (vectors[:, 0] > 6) | (vectors[:, 1] + vectors[:, 2] > 10)
    train_df = spark.createDataFrame(
        pa.table({"vector": to_list_array(vectors), "label": labels * 1.0})
    )
    train_df = train_df.coalesce(1).withColumn("features", array_to_vector("vector"))
    model = GBTClassifier(maxIter=4, maxDepth=3).fit(train_df)
    expected_df = model.transform(train_df).select(
        vector_to_array("probability")[1].alias("p")
    )
    FlatTrees.of(spark, model).save(spark, str(tmp_path))
    actual = FlatTrees.load(spark, str(tmp_path)).probabilities(vectors)
    assert actual == pytest.approx(collect_column(expected_df, "p"), abs=1e-12)


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], {0.5}),
        ([(3, 1), (3, 1), (4, 1), (None, 0), (5, None), (6, 7), (999, 0)], {0.75}),
        ([(0, 0), (1, 0), (1, 1), (50, 1), (-5, 1)], None),
    ],
    ids=["no labels", "one class", "two classes"],
)
def test_classifier_scores_all_edge_case_rows(spark, labels, scores):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    features_df = materialize(quality_classifier.compute_feature_vectors(documents_df))
    labels_df = with_conflicting_columns(
        create_small_df(spark, labels, "doc_id long, quality int")
    )
    trees = quality_classifier.fit(features_df, labels_df, SMALL_TREE_SETTINGS)
    actual = to_sorted_tuples(quality_classifier.score(features_df, trees))
    assert [row[0] for row in actual] == [
        row[0] for row in to_sorted_tuples(make_edge_case_rows())
    ]
    if scores:
        assert {round(score, 9) for _, score in actual} == scores
    else:
        assert 0 < dict(actual)[1] < 0.5 < dict(actual)[50] < 1


def test_fit_respects_max_training_rows(spark):
    features_df = materialize(
        quality_classifier.compute_feature_vectors(
            create_documents_df(spark, enumerate("abcdefghij"))
        )
    )
    labels_df = features_df.selectExpr("doc_id", "1 AS quality")
    trees = quality_classifier.fit(
        features_df, labels_df, TreeSettings(max_training_rows=3)
    )
    assert trees.probabilities(np.zeros((1, 8))) == pytest.approx([4 / 5])


def test_classifier_job_predicts_holdout_labels_without_leakage(
    spark, training_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = read_parquet_rows(training_dir, "labels")
    corrupted_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{training_dir}/documents.parquet")

    predictions = collect_by_key(jobs.score_quality(spark, str(tmp_path)), "doc_id")
    assert len(predictions) == len(read_parquet_rows(training_dir))
    for doc_id, row in predictions.items():
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            row["score"] >= 0.5,
        )
    holdout_labels = [row for row in labels if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [
                abs(predictions[row["doc_id"]]["score"] - row["quality"])
                for row in holdout_labels
            ]
        )
        < 0.05
    )
