"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules are applied first. Documents that pass are evaluated by the Mahalanobis distance of
their ``MEASURES`` from a minimum covariance determinant (MCD) estimate, which is robust to outliers.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from caseloom.llm.batches import (
    to_list_array,
    iter_chunks,
    select_texts_with_hash,
    map_chunks,
    sanitized_text,
)
from caseloom.llm.robust_covariance import (
    BLOCK_ROWS,
    ConcentrationStep,
    estimate_group_covariances,
    mahalanobis_distance,
)
from caseloom.llm.text_statistics import (
    MEASURES,
    compute_text_counts,
    build_measure_vectors,
)
from caseloom.operators.joins import look_up
from caseloom.session import materialize, materialize_with_cleanup

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum spread per metric: a deviation of this size is normal even for a low-variance source.
MIN_SPREADS = dict.fromkeys(MEASURES, 0.05) | {"dup_lines": 0.1, "repeat_words": 0.1}

# Grouping levels for outlier detection, from most to least specific.
_GROUPINGS = {
    "source_key": ("lang", "source"),
    "language_key": ("lang",),
    "corpus_key": (),
}


@dataclass(frozen=True)
class QualitySettings:
    """Base rule thresholds, the MCD support fraction and the maximum Mahalanobis distance.

    Prose statistics have much heavier tails than a normal distribution, so ``max_distance`` is well
    above the usual chi-squared cutoff. An estimate requires at least ``min_group`` distinct texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.7
    max_distance: float = 10.0
    min_group: int = 100
    block_rows: int = BLOCK_ROWS


def _group_key(grouping: str) -> Column:
    values = array(
        lit(grouping), *(col(name).cast("string") for name in _GROUPINGS[grouping])
    )
    return xxhash64(to_json(values)).alias(grouping)


def _compute_text_metrics(texts: pa.Array, settings: QualitySettings) -> dict:
    counts = compute_text_counts(texts)
    too_short = counts["n_words"] < settings.min_words
    too_repetitive = (
        100 * counts["n_repeat_words"] > settings.max_repeat_percent * counts["n_words"]
    )
    vectors = to_list_array(build_measure_vectors(counts))
    return counts | {"base_failed": too_short | too_repetitive, "vector": vectors}


def _compute_document_metrics(
    documents: DataFrame, settings: QualitySettings
) -> DataFrame:
    key_columns = "doc_id", "text_hash", *_GROUPINGS

    def compute_metrics(chunk: pa.RecordBatch) -> dict:
        return {name: chunk[name] for name in key_columns} | _compute_text_metrics(
            chunk["text"], settings
        )

    texts = select_texts_with_hash(documents, *map(_group_key, _GROUPINGS))
    long_fields = ", ".join(f"{name} long" for name in (*key_columns, *BASE_COUNTS))
    return map_chunks(
        texts,
        compute_metrics,
        f"{long_fields}, base_failed boolean, vector array<double>",
    )


def _estimates_by_source(metrics: DataFrame, settings: QualitySettings) -> DataFrame:
    """Map each ``source_key`` to the estimate for its most specific group with enough texts."""
    passed = metrics.filter("NOT base_failed").withColumnRenamed(
        "text_hash", "row_hash"
    )
    distinct_texts = materialize(
        passed.select(*_GROUPINGS, "row_hash", "vector").distinct()
    )
    members = distinct_texts.select(
        "*", posexplode(array(*_GROUPINGS)).alias("level", "group")
    )
    group_counts = members.groupBy("group").agg(count("*").alias("n_rows"))
    eligible_groups = materialize(
        group_counts.filter(col("n_rows") >= settings.min_group)
    )

    candidate_groups = members.select("source_key", "level", "group").distinct()
    group_by_source = materialize(
        look_up(candidate_groups, eligible_groups, "group", "source_key", "inner")
        .groupBy("source_key")
        .agg(*(min_by(name, "level").alias(name) for name in ("group", "n_rows")))
    )
    selected_groups = group_by_source.select("group", "n_rows").distinct()
    concentration_step = ConcentrationStep(
        tuple(MIN_SPREADS.values()), settings.support
    )
    estimates = estimate_group_covariances(
        members, selected_groups, concentration_step, settings.block_rows
    )
    return look_up(group_by_source, estimates, "group", "source_key").drop(
        "group", "n_rows"
    )


def _with_quality_flags(
    metrics: DataFrame, estimates: DataFrame, settings: QualitySettings
) -> DataFrame:
    is_inlier = coalesce(col("distance") <= settings.max_distance, lit(True))
    return (
        look_up(metrics, estimates, "source_key", "doc_id")
        .withColumn("distance", mahalanobis_distance("vector", len(MEASURES)))
        .withColumn("kept", ~col("base_failed") & is_inlier)
    )


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return quality metrics and flags for each row.

    The output has ``doc_id``, ``text_hash``, the ``BASE_COUNTS`` columns, ``base_failed``, ``kept``
    and ``distance``. The input must include ``lang`` and ``source``, where null is treated as its own
    value. Estimates are fitted on all distinct texts that pass the base rules. A source with too few
    texts falls back to its language, then to the whole corpus. If the corpus also has too few, the
    distance is null and only the base rules apply. A null or empty text has zero counts and fails
    the base rules.
    """
    metrics = materialize(_compute_document_metrics(documents, settings))
    estimates = materialize_with_cleanup(
        documents.sparkSession, lambda: _estimates_by_source(metrics, settings)
    )
    results = _with_quality_flags(metrics, estimates, settings)
    return results.select(
        "doc_id", "text_hash", *BASE_COUNTS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``.

    Metrics are recomputed map-side to avoid shuffling the texts for a join with the results.
    """

    @arrow_udf("base_failed boolean, vector array<double>")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(pa.record_batch({"text": texts}), "text")
        batches = [
            pa.record_batch(_compute_text_metrics(chunk["text"], settings))
            for chunk in chunks
        ]
        return (
            pa.concat_batches(batches)
            .select(["base_failed", "vector"])
            .to_struct_array()
        )

    estimates = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _estimates_by_source(
            materialize(_compute_document_metrics(documents, settings)), settings
        ),
    )
    # Mark the UDF nondeterministic so Spark does not inline it into the filter and evaluate it twice.
    metrics_struct = compute_metrics.asNondeterministic()(sanitized_text()).alias(
        "measures"
    )
    rows = documents.select(
        struct("*").alias("row"), _group_key("source_key"), metrics_struct
    )
    metrics = rows.select("row", "row.doc_id", "source_key", "measures.*")
    return (
        _with_quality_flags(metrics, estimates, settings).filter("kept").select("row.*")
    )
