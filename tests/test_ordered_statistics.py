import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, floor

from caseloom.operators.distribution import Distribution
from caseloom.operators.running import (
    get_num_slices,
    with_quantile_slices,
    with_running_totals,
)
from caseloom.session import create_small_df
from tests.support import collect_by_key

_rng = random.Random(4)
SAMPLES = {
    "spread": [_rng.gauss(50, 30) for _ in range(2000)],
    "crowded": [75 + _rng.random() * 1e-9 for _ in range(2000)],
    "tied": _rng.choices([0.0, -0.0, 1.0, 1.0, 1.0, 5e-324, 1e300], k=2000),
    "odd_count": [None] + [_rng.uniform(-1e-5, 1e-5) for _ in range(1999)],
    "single": [None] * 1999 + [-7.0],
    "empty": [None] * 2000,
}
SORTED_SAMPLES = {
    name: sorted(v for v in values if v is not None) for name, values in SAMPLES.items()
}


@pytest.fixture
def distribution(spark):
    schema = ", ".join(f"{name} double" for name in SAMPLES)
    return Distribution(
        create_small_df(spark, list(zip(*SAMPLES.values())), schema), list(SAMPLES)
    )


def test_medians_are_exact(distribution):
    expected = {
        name: statistics.median(v) if v else None for name, v in SORTED_SAMPLES.items()
    }
    assert distribution.medians() == expected
    assert distribution.n_rows == 2000


def test_values_at_any_rank_are_exact(distribution):
    ranks = {
        name: range(1, len(values) + 1, 97) for name, values in SORTED_SAMPLES.items()
    }
    assert distribution.values_at(ranks) == {
        name: values[::97] for name, values in SORTED_SAMPLES.items()
    }


@pytest.mark.parametrize("own_slices", [False, True])
def test_running_totals_accumulate_across_slices(uncoalesced, own_slices):
    group_sizes = {"hot": 900, "small": 40, "lone": 1}
    rows = [
        (name, pos, pos % 7)
        for name, size in group_sizes.items()
        for pos in range(size)
    ]
    df = create_small_df(
        uncoalesced, rows, "name string, place int, amount int"
    ).repartition(5)
    slice_no = floor(-col("place") / 50) if own_slices else None
    totals_df = with_running_totals(
        df, ["name"], [desc("place")], {"sum": col("amount")}, slice_no
    )

    actual = collect_by_key(totals_df, "name", "place")
    assert len(actual) == len(rows)
    for name, size in group_sizes.items():
        descending_rows = [actual[name, pos] for pos in reversed(range(size))]
        expected = list(accumulate(row["amount"] for row in descending_rows))
        assert [row["sum"] for row in descending_rows] == expected
        assert {row["sum_total"] for row in descending_rows} == {expected[-1]}


def test_quantile_slices_are_ordered_and_balanced_on_skewed_data(uncoalesced):
    values = [0.0, *(0.5 + k * 1e-12 for k in range(2400)), 1.0]
    df = create_small_df(uncoalesced, [(value,) for value in values], "value double")
    actual = collect_by_key(with_quantile_slices(df, "value"), "value")
    slices = [actual[value]["slice_no"] for value in values]
    assert slices == sorted(slices)
    assert max(map(slices.count, set(slices))) < 2 * len(values) / get_num_slices(df)
    assert with_quantile_slices(df.filter("value > 1"), "value").isEmpty()
