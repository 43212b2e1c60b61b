import pytest
from pyspark.sql.functions import spark_partition_id

from caseloom.operators import joins
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    rows_moved,
)


@pytest.fixture
def skewed(uncoalesced):
    return uncoalesced.range(3000).selectExpr(
        "IF(id < 2900, 0, nullif(id % 7, 6)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(uncoalesced, skewed, how):
    lookup_df = uncoalesced.range(4).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed, lookup_df, "key", "id", how)
    assert_same_rows(joined_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())
    assert (
        max(collect_column(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 1300
    )


@pytest.mark.parametrize("limit", [100, 10])
def test_lookup_is_broadcast_only_within_size_limit(
    uncoalesced, skewed, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.look_up(skewed, uncoalesced.range(4).toDF("key"), "key", "id")
    assert ("Broadcast" in get_physical_plan(joined_df)) == (limit == 100)


@pytest.mark.parametrize("n_words", [2**21, 1], ids=["roomy filter", "full filter"])
def test_filter_by_keys_is_exact_and_prefilters_before_shuffle(
    uncoalesced, monkeypatch, n_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", n_words)
    keys_df = uncoalesced.range(400).selectExpr("nullif(id % 200 * 7, 0) AS id")
    with rows_moved(uncoalesced) as row_counts:
        matched_ids = collect_column(
            joins.filter_by_keys(uncoalesced.range(20_000), keys_df), "id"
        )
    assert sorted(matched_ids) == list(range(7, 1400, 7))
    assert (row_counts["shuffled"] < 2000) == (n_words > 1)
