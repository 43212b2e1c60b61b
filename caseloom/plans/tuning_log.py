"""Jobs that analyse ``tuning_fits``, the log of previous grid searches."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.models.families import FAMILIES
from caseloom.operators import searches
from caseloom.session import materialize, resolve_output_dir
from caseloom.sources.stored import publish_table
from caseloom.sources.tables import read_table


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.summarise_candidates(read_table(spark, data_dir, "tuning_fits"))


def tuning_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate fold scores, rank candidates per search, and write CSV partitioned by model."""
    candidates = materialize(_load_candidates(spark, data_dir).drop("first_fit_id"))
    ranked_df = materialize(searches.rank_candidates(candidates))
    sorted_df = ranked_df.orderBy("model_name", "search_id", "rank", "params")
    publish_table(
        sorted_df,
        resolve_output_dir(spark, output_dir),
        "csv",
        partition_by=["model_name"],
    )
    return ranked_df


def final_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search's hyperparameters with precedence: forced > best candidate > defaults."""
    return searches.resolve_settings(
        searches.select_best_candidates(_load_candidates(spark, data_dir)),
        defaults={family.name: family.defaults for family in FAMILIES},
        forced={family.name: family.forced for family in FAMILIES},
    )
