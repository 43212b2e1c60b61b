from collections import Counter
from math import sqrt

import pytest

from caseloom.operators import splits
from caseloom.plans import cases_sql, features, features_sql
from caseloom.vocabulary import SEVERITIES
from tests.support import (
    CLUSTER_LIKE_CONF,
    collect_by_key,
    collect_column,
    run_sql,
    settings,
)


@pytest.fixture
def cases(spark):
    severity_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id % 3 = 0 THEN 'some' ELSE 'most' END"
    )
    return spark.range(6000).selectExpr(
        "id * 1024 AS report_id", f"{severity_expr} AS severity"
    )


def held_out(split_df):
    return set(collect_column(split_df.filter("is_test"), "report_id"))


def load_cases_with_known_severity(data_dir):
    rows = run_sql(features_sql.SPLIT_BY_IDS, data_dir).to_pylist()
    return [row for row in rows if row["severity"] in SEVERITIES]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stratified_split_holds_out_20_percent_per_severity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_by_key(features.stratified_split(spark, data_dir), "report_id")
    assert set(actual) == {
        row["report_id"] for row in load_cases_with_known_severity(data_dir)
    }
    for severity in SEVERITIES:
        is_test_flags = [
            row["is_test"] for row in actual.values() if row["severity"] == severity
        ]
        assert sum(is_test_flags) == round(len(is_test_flags) / 5)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fold_sizes_differ_by_at_most_one_per_severity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_by_key(features.stratified_folds(spark, data_dir), "report_id")
    assert set(actual) == {
        row["report_id"]
        for row in load_cases_with_known_severity(data_dir)
        if not row["is_test"]
    }
    for fold_col, n_folds in splits.N_FOLDS.items():
        counts = Counter((row["severity"], row[fold_col]) for row in actual.values())
        for severity in SEVERITIES:
            fold_sizes = [counts.pop((severity, fold), 0) for fold in range(n_folds)]
            assert max(fold_sizes) - min(fold_sizes) <= 1
        assert not counts


def test_splits_depend_on_seed_but_not_partitioning(spark, cases):
    holdout_ids = held_out(splits.stratified_split(cases, "severity"))
    folds = collect_by_key(splits.stratified_folds(cases, "severity"), "report_id")
    with settings(spark, CLUSTER_LIKE_CONF):
        repartitioned_df = cases.repartition(7)
        assert (
            held_out(splits.stratified_split(repartitioned_df, "severity"))
            == holdout_ids
        )
        assert (
            collect_by_key(
                splits.stratified_folds(repartitioned_df, "severity"), "report_id"
            )
            == folds
        )
    assert (
        len(held_out(splits.stratified_split(cases, "severity", seed=7)) & holdout_ids)
        < 350
    )


def test_holdout_is_uniform_across_id_ranges(cases):
    for split_df in (
        splits.stratified_split(cases, "severity"),
        splits.stable_split(cases),
    ):
        range_counts = Counter(
            report_id // (1024 * 1000) for report_id in held_out(split_df)
        )
        assert [range_counts[k] for k in range(6)] == pytest.approx([200] * 6, abs=50)


def test_stable_split_never_reassigns_cases(cases):
    initial_df = cases.filter("report_id < 2000000").selectExpr(
        "report_id", "'other' AS severity"
    )
    full_holdout_ids = held_out(splits.stable_split(cases))
    assert held_out(splits.stable_split(initial_df)) == {
        n for n in full_holdout_ids if n < 2_000_000
    }


def test_stable_holdout_is_about_20_percent_per_severity(spark, training_dir):
    actual = collect_by_key(features.stable_holdout(spark, training_dir), "report_id")
    assert set(actual) == set(
        run_sql(cases_sql.CASE_TABLE, training_dir)["report_id"].to_pylist()
    )
    for severity in SEVERITIES:
        is_test_flags = [
            row["is_test"] for row in actual.values() if row["severity"] == severity
        ]
        assert sum(is_test_flags) == pytest.approx(
            len(is_test_flags) / 5, abs=2 * sqrt(len(is_test_flags))
        )
