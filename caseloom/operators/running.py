"""Running totals that scale to large or skewed groups.

A window partitioned by the group key sorts each group in one task, which fails when a single model,
day or class holds a third of all rows. This module splits the ordered rows into slices, sums each
slice independently, and brings only the per-slice totals of a group into a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from caseloom.session import get_shared_dir

# Slices are hash-partitioned, so several are needed per partition to balance the load.
_SLICES_PER_PARTITION = 8


def get_num_slices(df: DataFrame) -> int:
    """Return the number of slices needed to balance rows across the shuffle partitions."""
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_quantile_slices(df: DataFrame, column: str) -> DataFrame:
    """Add ``slice_no``, the quantile bucket of a non-null numeric ``column``, without a shuffle.

    Slices are roughly equal in size for any distribution, except that equal values always share a
    slice. ``df`` is scanned twice, so it should be materialized.
    """
    n_slices = get_num_slices(df)
    probabilities = [k / n_slices for k in range(1, n_slices)]
    bounds = set(df.approxQuantile(column, probabilities, 0.25 / n_slices) or [0.0])
    splits = [-math.inf, *sorted(bounds), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol="slice_no", handleInvalid="keep"
    )
    return bucketizer.transform(df)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Mapping[str, Column],
    slice_no: Column | None = None,
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and group total ``<name>_total`` per ``sums`` entry.

    ``group_cols`` must be non-null, and ``order_cols`` must have no ties within a group.
    ``slice_no`` must be numeric, non-decreasing in sort order, and evenly distributed. If omitted,
    slices are derived by range partitioning, which costs a shuffle and a checkpoint.
    """
    if slice_no is None:
        get_shared_dir(df.sparkSession)
        partitioned = df.repartitionByRange(*group_cols, *order_cols)
        # Range bounds are sampled, so checkpoint to give both consumers below the same slices.
        sliced = partitioned.withColumn("_slice", spark_partition_id()).checkpoint()
    else:
        sliced = df.withColumn("_slice", slice_no)
    slice_key = [*group_cols, "_slice"]

    slice_sums = sliced.groupBy(slice_key).agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_slice")
    slice_offsets = slice_sums.select(
        *slice_key,
        *((F.sum(name).over(offset_window) - col(name)).alias(name) for name in sums),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )

    slice_window = (
        Window.partitionBy(slice_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(sums[name]).over(slice_window) for name in sums
    }
    return (
        sliced.join(slice_offsets, slice_key).withColumns(running_totals).drop("_slice")
    )
