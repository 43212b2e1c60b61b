"""Exact token counting with a two-tier map-side lookup. Counting requires no shuffle.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to the worker's cache, and only pre-tokens that miss both tiers are encoded.

An initial pass over all texts finds the frequent pre-tokens. Each of its tasks reads multiple
partitions and emits a single summary no larger than the table.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseloom.llm.batches import (
    as_bytes,
    iter_chunks,
    map_chunks,
    lengths_to_offsets,
    sanitized_text,
)
from caseloom.llm.pretokens import CachedEncoder, Vocabulary, pretokenize
from caseloom.session import ship_package

MAX_KEY_BYTES = 15
TABLE_SIZE = 1 << 17
# Cap the partitions per task to limit recomputation when an executor is lost.
PARTITIONS_PER_SUMMARY = 32
SUMMARIES_PER_MERGE = 32

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _pack_keys(pretokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's first 15 bytes and its length (capped at 16) into two 64-bit words."""
    lengths = pc.binary_length(pretokens).to_numpy()
    [joined] = as_bytes(
        pc.binary_join(pa.ListArray.from_arrays([0, len(lengths)], pretokens), b"")
    )
    uint64_view = np.ndarray(len(joined) + 9, "<u8", joined + bytes(16), strides=(1,))
    starts = lengths_to_offsets(lengths)[:-1]
    low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    high |= np.minimum(lengths, MAX_KEY_BYTES + 1).astype(np.uint64) << np.uint64(56)
    return np.stack([low, high])


@dataclass(frozen=True)
class LengthTable:
    """An open-addressing hash table mapping short pre-tokens to token counts (17 bytes per slot).

    Slots store the pre-token's bytes rather than a hash, so lookups have no false positives.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: list[bytes], lengths: np.ndarray) -> "LengthTable":
        """Build a table at load factor 0.5 from distinct pre-tokens of up to ``MAX_KEY_BYTES``."""
        n_slots = 2 * len(pretokens) + 1
        table = cls(np.zeros((2, n_slots), np.uint64), np.full(n_slots, -1, np.int8))
        keys = _pack_keys(pa.array(pretokens, pa.binary()))
        pending = np.arange(len(pretokens))
        slots = table._home_slots(keys)
        while len(pending):
            candidate_slots, first_indices = np.unique(slots, return_index=True)
            inserted = first_indices[table.lengths[candidate_slots] < 0]
            table.keys[:, slots[inserted]] = keys[:, pending[inserted]]
            table.lengths[slots[inserted]] = lengths[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % n_slots
        return table

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 on a miss."""
        keys = _pack_keys(pretokens)
        token_counts = np.full(len(pretokens), -1, np.int64)
        pending = np.arange(len(pretokens))
        slots = self._home_slots(keys)
        while len(pending):
            is_hit = (self.keys[:, slots] == keys[:, pending]).all(axis=0)
            token_counts[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (self.lengths[slots] >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.lengths)
        return token_counts

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = (
            keys[0] * _HASH_MULTIPLIERS[0] + keys[1] * _HASH_MULTIPLIERS[1]
        ) >> np.uint64(32)
        return ((hashes * np.uint64(len(self.lengths))) >> np.uint64(32)).astype(
            np.intp
        )


class PretokenCounts(NamedTuple):
    """Distinct pre-tokens with a lower bound on the frequency of each."""

    pretokens: pa.Array
    counts: np.ndarray


def summarise_heavy_hitters(
    partial_counts: Iterable[PretokenCounts], size: int
) -> PretokenCounts:
    """Build a Misra-Gries summary of at most ``size`` pre-tokens.

    Every pre-token with more than ``1 / (size + 1)`` of the total count is retained. Merging
    summaries preserves this guarantee.
    """
    summary = PretokenCounts(pa.array([], pa.binary()), np.zeros(0, np.int64))
    for partial in partial_counts:
        merged = pa.concat_arrays(
            [summary.pretokens, partial.pretokens]
        ).dictionary_encode()
        counts = np.zeros(len(merged.dictionary), np.int64)
        np.add.at(
            counts,
            merged.indices.to_numpy(),
            np.concatenate([summary.counts, partial.counts]),
        )
        if len(counts) > size:
            counts -= np.partition(counts, -size - 1)[-size - 1]
        summary = PretokenCounts(
            merged.dictionary.filter(counts > 0), counts[counts > 0]
        )
    return summary


def _iter_text_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[PretokenCounts]:
    for batch in filter(len, batches):
        for chunk in iter_chunks(batch, "text"):
            pretokens = pretokenize(chunk["text"])
            is_short = pc.binary_length(pretokens.distinct).to_numpy() <= MAX_KEY_BYTES
            yield PretokenCounts(
                pretokens.distinct.filter(is_short),
                np.bincount(pretokens.ids)[is_short],
            )


def _iter_summary_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[PretokenCounts]:
    for batch in batches:
        for pretokens, counts in zip(batch["pretokens"], batch["counts"]):
            yield PretokenCounts(pretokens.values, counts.values.to_numpy())


def find_frequent_pretokens(
    documents: DataFrame, size: int = TABLE_SIZE
) -> list[bytes]:
    """Find frequent short pre-tokens by tree aggregation with ``summarise_heavy_hitters``."""

    def summarise_partitions(
        df: DataFrame, iter_counts: Callable[..., Iterator[PretokenCounts]]
    ) -> DataFrame:
        def summarise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summary = summarise_heavy_hitters(iter_counts(batches), size)
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in summary
            ]
            yield pa.record_batch(columns, names=PretokenCounts._fields)

        return df.mapInArrow(
            summarise_batches, "pretokens array<binary>, counts array<long>"
        )

    ship_package(documents.sparkSession)
    texts = documents.select(sanitized_text())
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_summaries = max(
        n_cores, math.ceil(texts.rdd.getNumPartitions() / PARTITIONS_PER_SUMMARY)
    )
    summaries = summarise_partitions(texts.coalesce(n_summaries), _iter_text_counts)
    while n_summaries > SUMMARIES_PER_MERGE:
        n_summaries = math.ceil(n_summaries / SUMMARIES_PER_MERGE)
        summaries = summarise_partitions(
            summaries.repartition(n_summaries), _iter_summary_counts
        )
    collected_summaries = _iter_summary_counts(summaries.toArrow().to_batches())
    return as_bytes(summarise_heavy_hitters(collected_summaries, size).pretokens)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_size: int = TABLE_SIZE,
    frequent: list[bytes] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, without adding special tokens.

    Both counts are 0 for null or empty text. The lookup table holds at most ``table_size``
    pre-tokens. To skip the initial pass, set ``frequent`` to the ``find_frequent_pretokens`` result
    for a similar corpus. These two parameters only affect performance, never the counts.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    vocabulary = Vocabulary.read(tokenizer_path)
    frequent = (
        frequent[:table_size]
        if frequent
        else find_frequent_pretokens(documents, table_size)
    )
    table = LengthTable.of(
        frequent, CachedEncoder(vocabulary.definition).count(frequent)
    )
    broadcast_tiers = documents.sparkSession.sparkContext.broadcast((table, vocabulary))

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        lookup_table, fallback_vocabulary = broadcast_tiers.value
        pretokens = pretokenize(chunk["text"])
        lengths = lookup_table.look_up(pretokens.distinct)
        is_miss = lengths < 0
        lengths[is_miss] = fallback_vocabulary.encoder().count(
            as_bytes(pretokens.distinct.filter(is_miss))
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": pretokens.sum_by_text(lengths),
        }

    return map_chunks(
        texts, count_chunk_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
