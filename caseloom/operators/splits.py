"""Train/test splits and cross-validation fold assignment.

Randomness comes from a seeded hash of ``report_id``, so assignments are independent of row order
and partitioning, and are deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, rint, xxhash64

from caseloom.operators.running import get_num_slices, with_running_totals
from caseloom.vocabulary import SEED

TEST_FRACTION = 0.2

# Fold column names and the number of folds for each.
CV_FOLD = "cv_fold"
TUNING_FOLD = "tuning_fold"
N_FOLDS = {CV_FOLD: 5, TUNING_FOLD: 3}


def _seeded_uniform(salt: str, seed: int) -> Column:
    """Return a uniform pseudo-random value in [0, 1] per report, independent across salts."""
    return xxhash64(lit(f"{salt}:{seed}"), "report_id") / 2.0**64 + 0.5


def _with_random_rank(cases: DataFrame, stratum: str, rand: Column) -> DataFrame:
    """Add ``place``, a pseudo-random rank from 1 to ``place_total`` within each stratum."""
    # The values are uniform, so equal-width ranges give balanced slices without sampling.
    slice_no = floor(rand * get_num_slices(cases))
    return with_running_totals(
        cases, [stratum], [rand, "report_id"], {"place": lit(1)}, slice_no
    )


def split_by_ids(cases: DataFrame, test_ids: DataFrame) -> DataFrame:
    """Add ``is_test``, true for reports in ``test_ids``. Duplicate test ids are ignored."""
    test_flags = (
        test_ids.select("report_id").distinct().withColumn("is_test", lit(True))
    )
    return cases.join(test_flags, "report_id", "left").fillna(False, ["is_test"])


def stratified_split(
    cases: DataFrame,
    stratum: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for ``test_fraction`` of each stratum, rounded to the nearest case."""
    ranked = _with_random_rank(cases, stratum, _seeded_uniform("split", seed))
    is_test = col("place") <= rint(col("place_total") * test_fraction)
    return ranked.select(*cases.columns, is_test.alias("is_test"))


def stratified_folds(cases: DataFrame, stratum: str, seed: int = SEED) -> DataFrame:
    """Add the fold columns. Within a stratum, fold sizes differ by at most 1."""
    ranked = _with_random_rank(cases, stratum, _seeded_uniform("folds", seed))
    fold_exprs = (
        f"int((place - 1) % {n_folds}) AS {name}" for name, n_folds in N_FOLDS.items()
    )
    return ranked.selectExpr(*cases.columns, *fold_exprs)


def stable_split(
    cases: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` for about ``test_fraction`` of cases by id hash, so it is stable per case."""
    return cases.withColumn("is_test", _seeded_uniform("split", seed) < test_fraction)
