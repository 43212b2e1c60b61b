"""Transform raw documents into packed training sequences using the ``caseloom.llm`` operators.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns. Edge cases need no special handling: null or empty texts fail the quality rules,
duplicate rows form a single near-duplicate cluster, and an empty input produces an empty
output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from caseloom.llm import decontamination, line_dedup, packing, quality_rules, simhash
from caseloom.llm.jobs import PACKING_TOKENIZER
from caseloom.llm.pretokens import tokenizer_path
from caseloom.session import materialize_with_cleanup
from caseloom.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers by language and source."""
    return quality_rules.drop_low_quality(docs)


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left empty."""
    return line_dedup.drop_duplicate_lines(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    benchmark_df = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return segments with token IDs and checksums."""
    segments_df = packing.pack(
        docs, tokenizer_path(PACKING_TOKENIZER), sequence_length=1024
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_copied_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each result."""

    def apply_stages() -> DataFrame:
        docs = spark.read.parquet(table_path(sf_dir, "documents"))
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        for stage in filter_stages:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)
