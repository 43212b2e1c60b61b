"""Jobs that each apply one corpus operator to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract,
)

from caseloom.llm import (
    decontamination,
    licenses,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    url_filter,
)
from caseloom.llm.host_reputation import (
    MULTI_LABEL_SUFFIXES,
    ReputationSettings,
    read_suffix_list,
)
from caseloom.llm.license_catalogue import (
    builtin_digests,
    builtin_licenses,
    read_license_folder,
)
from caseloom.llm.pretokens import tokenizer_path
from caseloom.llm.warc_derivatives import build_derivatives
from caseloom.llm.warc_records import read_warc, write_warc
from caseloom.operators.joins import salted_join
from caseloom.session import materialize, resolve_output_dir
from caseloom.sources.stored import VersionedFolder
from caseloom.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def convert_web_archives(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert crawled WARC files to metadata and plain-text WARC files, and return their index."""
    derivatives = materialize(
        build_derivatives(read_warc(spark, archive_dir)).drop("source_id")
    )
    with VersionedFolder(
        spark, resolve_output_dir(spark, output_dir)
    ).new_version() as version:
        for warc_type in ("metadata", "conversion"):
            write_warc(
                derivatives.filter(col("warc_type") == warc_type),
                f"{version.path}/{warc_type}",
            )
    return derivatives.drop("record")


def score_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a quality classifier on two thirds of the labels, save it, and score every document."""
    features = materialize(
        quality_classifier.compute_feature_vectors(_table(spark, data_dir))
    )
    train_labels = _table(spark, data_dir, "labels").filter(~_is_held_out())
    model = quality_classifier.fit(features, train_labels)
    model.save(spark, resolve_output_dir(spark, model_dir))
    return quality_classifier.score(features, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) predicted"),
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark passage, with the item and the overlap."""
    benchmark = _table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(_table(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    token_limit: int = 2048,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed ``token_limit``."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(_table(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > token_limit)


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines seen in an earlier document."""
    return line_dedup.compute_line_edits(_table(spark, data_dir))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against fixed rules, then detect outliers by language and source."""
    return quality_rules.evaluate_quality(_table(spark, data_dir)).drop("text_hash")


def filter_page_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str] = URL_RULES,
    suffix_file: str | None = None,
) -> DataFrame:
    """Allow or block every page's URL by rule, falling back to its host's bad-page rate.

    A page's URL path ends in its document id. The page is bad if that document is labelled toxic or
    low quality.
    """
    pages = _table(spark, data_dir, "pages")
    raw_doc_id = regexp_extract(
        url_filter.url_path(col("url")), r"/([0-9]+)(/|\.html?)?$", 1
    )
    page_doc_ids = pages.select("url", raw_doc_id.try_cast("long").alias("doc_id"))
    is_bad = expr("bool_or(greatest(quality = 0, toxic = 1)) AS is_bad")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    outcomes = salted_join(page_doc_ids, labels, "doc_id", "url", "inner")
    suffixes = read_suffix_list(suffix_file) if suffix_file else MULTI_LABEL_SUFFIXES
    return url_filter.classify_urls(
        pages, outcomes, rules, ReputationSettings(long_suffixes=suffixes)
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    sequence_length: int = 1024,
) -> DataFrame:
    """Pack all documents into sequences, and return each segment with a token id checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    segments = packing.pack(_table(spark, data_dir), tokenizer, sequence_length)
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def scan_document_licenses(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Scan each document for a full-text licence match and for embedded licence notices."""
    known_licenses = builtin_licenses(spark)
    if license_dir:
        known_licenses = known_licenses.union(read_license_folder(spark, license_dir))
    return licenses.scan_licenses(
        _table(spark, data_dir), known_licenses, builtin_digests(spark)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = simhash.find_near_duplicate_groups(_table(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint, "component_id")
