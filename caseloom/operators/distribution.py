"""Compute exact medians and other order statistics without sorting or collecting the values.

Spark's exact ``percentile`` merges all distinct values in one task. Here each scan only builds a
histogram with a bounded number of buckets. The bucket containing a requested rank is subdivided
until the value at that rank is known, which takes one or two scans on measurement data.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, floor, log1p, signum

from caseloom.session import create_small_df

_RESOLUTION = 1024


class ValueRange(NamedTuple):
    """A histogram bucket of ``size`` values, with minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    size: int


class Distribution:
    """Per-column distributions of finite numeric values, excluding nulls.

    ``rows`` may be scanned more than once, so it should be materialized.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        doubles_df = rows.selectExpr(*(f"double({name}) AS {name}" for name in columns))
        self._values = doubles_df.unpivot([], None, "name", "value")
        value = col("value")
        log_bucket = signum(value) * floor(log1p(F.abs(value)) * _RESOLUTION)
        bucket_rows = _aggregate_ranges(self._values, log_bucket)
        self.n_rows = sum(row.size for row in bucket_rows) // len(columns)
        self._ranges: dict[str, list[ValueRange]] = {name: [] for name in columns}
        self._add([row for row in bucket_rows if row.low is not None])

    def n_values(self, column: str) -> int:
        return sum(bucket.size for bucket in self._ranges[column])

    def values_at(self, ranks: Mapping[str, Sequence[int]]) -> dict[str, list[float]]:
        """Return each column's values at the given ranks, where rank 1 is the minimum."""
        while True:
            matches = {
                name: [self._find(name, rank) for rank in ranks[name]] for name in ranks
            }
            unresolved = {
                (name, bucket)
                for name in matches
                for bucket, value in matches[name]
                if value is None
            }
            if not unresolved:
                return {name: [value for _, value in matches[name]] for name in matches}
            self._split(sorted(unresolved))

    def medians(self) -> dict[str, float | None]:
        """Return each column's median (mean of the middle two for even counts), None if empty."""
        counts = {name: self.n_values(name) for name in self._ranges}
        middle_ranks = {
            name: [(n + 1) // 2, n // 2 + 1] for name, n in counts.items() if n
        }
        middle_values = self.values_at(middle_ranks)
        return {
            name: sum(middle_values[name]) / 2 if n else None
            for name, n in counts.items()
        }

    def _find(self, column: str, rank: int) -> tuple[ValueRange, float | None]:
        """Return the bucket containing ``rank`` and the rank's value, or None if not yet known."""
        buckets = self._ranges[column]
        end_ranks = list(accumulate(bucket.size for bucket in buckets))
        index = bisect_left(end_ranks, rank)
        bucket = buckets[index]
        if bucket.low == bucket.high or rank == end_ranks[index]:
            return bucket, bucket.high
        return bucket, (
            bucket.low if rank == end_ranks[index] - bucket.size + 1 else None
        )

    def _split(self, buckets: list[tuple[str, ValueRange]]) -> None:
        """Subdivide the given buckets. There is at most one per requested rank."""
        bounds_df = create_small_df(
            self._values.sparkSession,
            [(name, bucket.low, bucket.high) for name, bucket in buckets],
            "name string, start double, stop double",
        )
        joined_df = self._values.join(broadcast(bounds_df), "name")
        in_range_df = joined_df.filter("value BETWEEN start AND stop")
        sub_bucket = expr(f"floor((value - start) / (stop - start) * {_RESOLUTION})")
        sub_bucket_rows = _aggregate_ranges(in_range_df, col("start"), sub_bucket)
        for name, bucket in buckets:
            self._ranges[name].remove(bucket)
        self._add(sub_bucket_rows)

    def _add(self, bucket_rows: list[Row]) -> None:
        for row in bucket_rows:
            self._ranges[row.name].append(ValueRange(row.low, row.high, row.size))
        for buckets in self._ranges.values():
            buckets.sort()


def _aggregate_ranges(values_df: DataFrame, *bucket_keys: Column) -> list[Row]:
    return (
        values_df.groupBy("name", *bucket_keys)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
        .select("name", "low", "high", "size")
        .collect()
    )
