"""Clean structured cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by

from caseloom.functions.numbers import clip, nan_to_null
from caseloom.vocabulary import MEASURE_BOUNDS, UNKNOWN


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the entry with the lowest ``entry_id`` per report, add ``n_entries`` and null out NaNs.

    ``entry_id`` is unique, so per-column ``min_by`` takes all values from the same row and lets
    Spark prune unused columns from the scan and shuffle.
    """
    agg_exprs = [
        min_by(nan_to_null(name) if dtype == "double" else name, "entry_id").alias(name)
        for name, dtype in entries.dtypes
        if name not in ("report_id", "entry_id")
    ]
    return entries.groupBy("report_id").agg(*agg_exprs, count("*").alias("n_entries"))


def clip_measures(cases: DataFrame) -> DataFrame:
    """Clip the age, weight and dose columns, where present, to their plausible ranges."""
    measures = [name for name in cases.columns if name in MEASURE_BOUNDS]
    return cases.withColumns(
        {name: clip(col(name), *MEASURE_BOUNDS[name]) for name in measures}
    )


def drop_unlabelled(cases: DataFrame) -> DataFrame:
    return cases.filter("severity IS NOT NULL")


def clean(cases: DataFrame) -> DataFrame:
    """Drop unlabelled cases, fill missing categories and clip out-of-range values.

    Nothing here is learned from the data, so it is safe to run before the train/test split.
    """
    return clip_measures(drop_unlabelled(cases).fillna(UNKNOWN, ["gender", "route"]))
