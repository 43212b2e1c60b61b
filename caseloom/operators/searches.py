"""Aggregate and rank candidates from the grid search log, which has one row per fit."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnotnull,
    max_by,
    posexplode,
    split,
    stddev_pop,
    struct,
    when,
)

from caseloom.functions.codes import lookup
from caseloom.functions.numbers import nan_to_null
from caseloom.operators.running import with_running_totals

SEARCH_KEYS = ["search_id", "model_name"]
CANDIDATE_KEYS = [*SEARCH_KEYS, "params"]

# Mean scores are tied if they are equal after rounding to this many decimals.
_SCORE_DECIMALS = 9


def format_params(params: Mapping[str, object]) -> str:
    """Serialize hyperparameters in the log's ``name=value;name=value`` format."""
    return ";".join(f"{name}={value}" for name, value in params.items())


def summarise_candidates(fits: DataFrame) -> DataFrame:
    """Aggregate each candidate's latest fit per fold. Its scores are null if any fold failed."""
    all_folds_scored = count("score") == count("*")
    return (
        fits.groupBy(*CANDIDATE_KEYS, "fold")
        .agg(
            max_by(nan_to_null("score"), "fit_id").alias("score"),
            max_by(nan_to_null("fit_seconds"), "fit_id").alias("fit_seconds"),
            F.min("fit_id").alias("fit_id"),
        )
        .groupBy(CANDIDATE_KEYS)
        .agg(
            count("*").cast("int").alias("n_folds"),
            when(all_folds_scored, nan_to_null(avg("score"))).alias("mean_score"),
            when(all_folds_scored, nan_to_null(stddev_pop("score"))).alias("std_score"),
            avg("fit_seconds").alias("mean_fit_seconds"),
            F.min("fit_id").alias("first_fit_id"),
        )
    )


def _score_sort_key() -> Column:
    """Return the sort key for ranking candidates. A null mean score sorts lowest."""
    rounded = F.round("mean_score", _SCORE_DECIMALS)
    return struct(isnotnull("mean_score").alias("scored"), rounded.alias("score"))


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``rank``: 1 plus the number of better candidates in the search. Scales to any size."""
    keyed = candidates.withColumn("level", _score_sort_key())
    running_counts = with_running_totals(
        keyed.groupBy(*SEARCH_KEYS, "level").count(),
        SEARCH_KEYS,
        [desc("level")],
        {"as_good": col("count")},
    )
    ranks = running_counts.selectExpr(
        *SEARCH_KEYS, "level", "int(as_good - count + 1) AS rank"
    )
    return keyed.join(ranks, [*SEARCH_KEYS, "level"]).select(
        *candidates.columns, "rank"
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the best-scoring ``params`` per search, breaking ties by the earliest logged fit."""
    sort_key = struct(_score_sort_key(), bitwise_not("first_fit_id"))
    scored = candidates.filter("mean_score IS NOT NULL")
    return scored.groupBy(SEARCH_KEYS).agg(max_by("params", sort_key).alias("params"))


def resolve_settings(
    best_candidates: DataFrame,
    defaults: Mapping[str, Mapping[str, object]],
    forced: Mapping[str, Mapping[str, object]],
) -> DataFrame:
    """Return one row per setting. Precedence is ``forced``, the best candidate, ``defaults``."""

    def get_params(params_by_model: Mapping[str, Mapping[str, object]]) -> Column:
        serialized = {
            model: format_params(params) for model, params in params_by_model.items()
        }
        return lookup(col("model_name"), serialized)

    entries = split(
        concat_ws(";", get_params(defaults), "params", get_params(forced)), ";"
    )
    return (
        best_candidates.select(
            *SEARCH_KEYS, posexplode(entries).alias("place", "piece")
        )
        .filter(col("piece").contains("="))
        .withColumn("pair", split("piece", "=", 2))
        .groupBy(*SEARCH_KEYS, expr("pair[0] AS setting"))
        .agg(expr("max_by(pair[1], place) AS value"))
    )
