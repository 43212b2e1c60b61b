import pytest

from caseloom.operators import cleaning
from caseloom.operators.features import FillValues, age_group, build_feature_table
from caseloom.plans import features, features_sql
from caseloom.plans.inputs import load_split_cases
from caseloom.sources.stored import read_values
from caseloom.vocabulary import FEATURES, MEASURES
from tests import awkward_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    collect_by_key,
    collect_column,
    evaluate_column_function,
    run_sql,
)


def test_age_group_bins_are_right_closed(spark):
    ages = [0.0, 0.1, 18.0, 18.1, 40.0, 65.0, 65.1, 120.0, None]
    assert evaluate_column_function(spark, age_group, ages, "double") == [
        4,
        0,
        0,
        1,
        1,
        2,
        3,
        3,
        4,
    ]


def test_cleaning_reports_counts_and_is_idempotent(spark, awkward_dir, reported):
    cleaned_df = features.clean_cases(spark, awkward_dir)
    assert reported() == {"n_duplicates_removed": 2, "n_unlabelled": 1}
    assert_same_rows(cleaning.clean(cleaned_df).toArrow(), cleaned_df.toArrow())


def test_split_reports_row_counts(spark, awkward_dir, reported):
    features.split_by_ids(spark, awkward_dir)
    assert reported() == {
        "n_train": 6,
        "n_test": 4,
        "n_train_mild": 3,
        "n_train_moderate": 1,
        "n_train_severe": 1,
    }


def test_saved_fill_values_reproduce_feature_table(spark, awkward_dir, tmp_path):
    features_df = features.leak_free_features(spark, awkward_dir, str(tmp_path))
    fill_values = FillValues(**read_values(spark, str(tmp_path / "fill_values")))
    assert fill_values == FillValues(
        age=18.1, weight_kg=80.0, dosage_mg=50.0, high_dose_threshold=50.0
    )
    rebuilt_df = build_feature_table(
        load_split_cases(spark, awkward_dir), fill_values, "is_test"
    )
    assert_same_rows(rebuilt_df.toArrow(), features_df.toArrow())


def test_feature_table_requires_fitted_fill_values(spark, awkward_dir):
    with pytest.raises(ValueError, match="fit them"):
        build_feature_table(load_split_cases(spark, awkward_dir), None)


def test_holdout_values_do_not_leak_into_other_rows(spark, awkward_dir, tmp_path):
    def perturb_holdout_row(row):
        return (
            (*row[:2], 1.0, "Male", 299.0, "B", 9999.0, *row[7:])
            if row[1] == 8
            else row
        )

    add_rows(
        tmp_path,
        "trial_cases",
        [perturb_holdout_row(row) for row in awkward_tables.TRIAL_CASES],
    )
    add_rows(tmp_path, "holdout_ids", awkward_tables.HOLDOUT_IDS)
    before = collect_by_key(features.standard_scale(spark, awkward_dir), "report_id")
    after = collect_by_key(features.standard_scale(spark, str(tmp_path)), "report_id")
    assert [key for key in before if before[key] != pytest.approx(after[key])] == [8]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.standard_scale, features_sql.SCALED_FEATURES),
        (features.mutual_information_ranking, features_sql.MUTUAL_INFORMATION),
    ],
    ids=["scaling", "information"],
)
def test_numeric_feature_without_training_values_stays_null(spark, tmp_path, job, sql):
    rows = [
        row if row[1] == 8 else (*row[:2], None, *row[3:])
        for row in awkward_tables.TRIAL_CASES
    ]
    add_rows(tmp_path, "trial_cases", rows)
    add_rows(tmp_path, "holdout_ids", awkward_tables.HOLDOUT_IDS)
    assert_same_rows(job(spark, str(tmp_path)).toArrow(), run_sql(sql, tmp_path))


def test_mutual_information_selects_top_k_features(spark, sample_dir):
    selected_df = features.mutual_information_ranking(spark, sample_dir, keep=5)
    assert sorted(collect_column(selected_df, "rank")) == [1, 2, 3, 4, 5]


def test_features_exclude_target_leakage_columns():
    assert len(FEATURES) == 12
    assert not [name for name in FEATURES if "sever" in name or "serious" in name]


@pytest.mark.parametrize("tables", ["training_dir", "awkward_dir"])
def test_approximate_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    medians = collect_by_key(features.approx_train_medians(spark, data_dir), "feature")
    train_sql = (
        f"FROM ({features_sql.CLEAN_CASES}) ANTI JOIN holdout_ids USING (report_id)"
    )
    train_table = run_sql(train_sql, data_dir)
    assert set(medians) == set(MEASURES)
    for name, row in medians.items():
        values = train_table[name].drop_null().to_numpy()
        assert row["n_values"] == len(values)
        assert (values < row["approx_median"]).mean() <= 0.501
        assert (values > row["approx_median"]).mean() <= 0.501
