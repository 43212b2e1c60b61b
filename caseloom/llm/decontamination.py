"""Detect benchmark passages in training documents, tolerating word substitutions.

Texts are split into lower-case alphanumeric tokens. A *spaced seed* hashes a window of tokens under
a mask that ignores some positions, so substitutions at those positions do not change it. Document
seeds are joined to benchmark item seeds, and every hit is verified against the surrounding tokens.

An overlap is ``MIN_MATCHING_TOKENS`` matching tokens within ``WINDOW`` aligned positions. Wherever
the mismatches fall in such a window, one of ``MASKS`` avoids them, so there are no false negatives.
An item shorter than a window is allowed the same mismatch ratio, and one shorter than every mask in
``MASKS`` must match exactly. Short items use shorter seeds, so the same guarantee holds for them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from caseloom.llm.batches import (
    as_bytes,
    to_list_array,
    iter_chunks,
    select_texts_with_hash,
    map_chunks,
    lengths_to_offsets,
    sanitized_text,
    flatten_non_empty,
    split_words,
)
from caseloom.llm.findings import join_findings
from caseloom.operators.joins import prefilter_by_key_hash, salted_join
from caseloom.session import materialize, materialize_with_cleanup, ship_package

WINDOW = 16
MIN_MATCHING_TOKENS = 13
MASKS = ("1111111", "1110100111", "111001010011", "11010001000111")

# The seed index is about 15 times the size of the benchmark text.
MAX_BROADCAST_TEXT_BYTES = 8 << 20


def _required_matches(size: int) -> int:
    """Return the number of matching tokens needed to overlap an item of ``size`` tokens."""
    if size < min(map(len, MASKS)):
        return size
    return min(
        size - size * (WINDOW - MIN_MATCHING_TOKENS) // WINDOW, MIN_MATCHING_TOKENS
    )


def _get_masks_for_size(size: int) -> tuple[str, ...]:
    """Return masks that cover every allowed substitution pattern in an item of ``size`` tokens.

    An item that requires ``MIN_MATCHING_TOKENS`` fills a whole window. In a shorter item, ``k``
    substitutions leave a run of at least ``size // (k + 1)`` matching tokens.
    """
    required = _required_matches(size)
    return (
        MASKS
        if required == MIN_MATCHING_TOKENS
        else ("1" * (size // (size - required + 1)),)
    )


def _get_required_masks(sizes: Iterable[int]) -> list[str]:
    """Return ``MASKS`` plus any shorter masks needed for items of the given sizes."""
    return sorted(
        {
            *MASKS,
            *(
                mask
                for size in set(sizes)
                if size
                for mask in _get_masks_for_size(size)
            ),
        }
    )


_SIZES = range(1, WINDOW + 1)
_REQUIRED_MATCHES_BY_SIZE = np.array([0, *map(_required_matches, _SIZES)])
_SIZES_BY_MASK = {
    mask: [size for size in _SIZES if mask in _get_masks_for_size(size)]
    for mask in _get_required_masks(_SIZES)
}
# Offsets from a seed's start that span every window that could contain the seed.
_CONTEXT_OFFSETS = np.arange(
    min(len(mask) - size for size in _SIZES for mask in _get_masks_for_size(size)),
    WINDOW,
)
_SKETCH_BITS = 6
_HIT_BATCH_SIZE = 4096
_TOKEN_SEPARATOR = r"[^\pL\pM\pN]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OVERLAP_SCHEMA = (
    "doc_id long, text_hash long, item_id long, n_equal int, n_substituted int, doc_start int, "
    "item_start int, item_tokens int"
)


class Overlap(NamedTuple):
    """A verified span from the first to the last matching token, with 0-based token positions."""

    n_equal: int
    n_substituted: int
    doc_start: int
    item_start: int
    item_tokens: int


@dataclass(frozen=True)
class Tokens:
    """Concatenated token hashes for a batch of texts, with the offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(texts)
        lowercased = pc.utf8_lower(words.distinct)
        tokens, word_offsets = flatten_non_empty(
            pc.split_pattern_regex(lowercased, _TOKEN_SEPARATOR)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes(tokens)), np.uint64)
        ordered_hashes = (
            pa.ListArray.from_arrays(word_offsets, hashes).take(words.ids).flatten()
        )
        return cls(
            ordered_hashes.to_numpy(),
            lengths_to_offsets(words.sum_by_text(np.diff(word_offsets))),
        )

    def __getitem__(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def seeds(self, mask: str) -> np.ndarray:
        """Return the seed starting at each position, including seeds that cross text boundaries."""
        seeds = np.full(
            max(len(self.hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64
        )
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds ^= self.hashes[offset : offset + len(seeds)]
            seeds *= _HASH_MULTIPLIER
        return seeds

    def locate(self, starts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` whose seeds lie within a single text, and their text indices."""
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + len(mask) <= self.offsets[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]

    def all_seeds(
        self, masks: list[str], as_items: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return every seed for ``masks``, with its text index and its position in that text.

        With ``as_items``, each text uses only the masks for its own size.
        """
        per_mask, sizes = [], self.window_sizes()
        for mask in masks:
            seeds = self.seeds(mask)
            starts, text_indices = self.locate(np.arange(len(seeds)), mask)
            if as_items:
                mask_applies = np.isin(sizes[text_indices], _SIZES_BY_MASK[mask])
                starts = starts[mask_applies]
                text_indices = text_indices[mask_applies]
            per_mask.append(
                (seeds[starts], text_indices, starts - self.offsets[text_indices])
            )
        seeds, text_indices, positions = map(np.concatenate, zip(*per_mask))
        return seeds, text_indices.astype(np.int32), positions.astype(np.int32)

    def window_sizes(self) -> np.ndarray:
        """Return each text's token count, capped at ``WINDOW``."""
        return np.minimum(np.diff(self.offsets), WINDOW)

    def n_needed(self) -> np.ndarray:
        """Return the number of matching tokens needed to overlap each text."""
        return _REQUIRED_MATCHES_BY_SIZE[self.window_sizes()]

    def around(self, starts: np.ndarray) -> np.ndarray:
        """Return a row of context tokens per start. Rows may extend into adjacent texts."""
        return self.hashes.take(starts[:, None] + _CONTEXT_OFFSETS, mode="clip")

    def sketches(self) -> np.ndarray:
        """Return a sketch of ``around`` per position: entry ``n`` packs bit ``n`` of each token."""
        bits = (
            self.hashes.astype(np.int32)[:, None]
            >> np.arange(_SKETCH_BITS, dtype=np.int32)
            & 1
        )
        padded = np.pad(bits, ((-_CONTEXT_OFFSETS[0], WINDOW), (0, 0)))
        return sum(padded[k : k + len(bits)] << k for k in range(len(_CONTEXT_OFFSETS)))


def verify(document: np.ndarray, item: np.ndarray, shift: int) -> Overlap | None:
    """Return the overlap, if any, when the item is aligned at document position ``shift``."""
    first = max(0, -shift)
    stop = min(len(item), len(document) - shift)
    is_equal = item[first:stop] == document[first + shift : stop + shift]
    window = np.ones(WINDOW, np.int32)
    meets_threshold = np.convolve(is_equal, window) >= _required_matches(len(item))
    positions = first + np.flatnonzero(
        is_equal & (np.convolve(meets_threshold, window, "valid") > 0)
    )
    if not len(positions):
        return None
    start = int(positions[0])
    span = int(positions[-1] - positions[0] + 1)
    return Overlap(
        len(positions), span - len(positions), start + shift, start, len(item)
    )


class SeedIndex:
    """The build side of a hash join on seeds: sorted seeds with a prefilter on their top bits."""

    def __init__(self, items: Tokens):
        self._masks = _get_required_masks(items.window_sizes().tolist())
        seeds, item_indices, positions = items.all_seeds(self._masks, as_items=True)
        order = np.argsort(seeds)
        self._items = items
        self._seeds = seeds[order]
        self._owners = item_indices[order]
        self._places = positions[order]
        n_bits = min(len(seeds).bit_length() + 5, 26)
        self._shift = np.uint64(64 - n_bits)
        self._may_have = np.zeros(1 << n_bits, bool)
        self._may_have[seeds >> self._shift] = True

    def overlaps(self, documents: Tokens) -> Iterator[tuple[int, int, Overlap]]:
        """Yield (document index, item index, largest overlap), breaking ties by smallest shift."""
        shifts_by_pair = defaultdict(set)
        for batch in self._alignments(documents):
            for doc_idx, item_idx, shift in batch.tolist():
                shifts_by_pair[doc_idx, item_idx].add(shift)
        for (doc_idx, item_idx), shifts in shifts_by_pair.items():
            results = (
                verify(documents[doc_idx], self._items[item_idx], s)
                for s in sorted(shifts)
            )
            if verified := [overlap for overlap in results if overlap]:
                yield doc_idx, item_idx, max(
                    verified, key=lambda overlap: overlap.n_equal
                )

    def are_clean(self, documents: Tokens) -> np.ndarray:
        """Return whether each document has no overlaps, verifying only up to its first overlap."""
        is_clean = np.ones(len(documents.offsets) - 1, bool)
        for batch in self._alignments(documents):
            for doc_idx, item_idx, shift in batch[is_clean[batch[:, 0]]].tolist():
                if is_clean[doc_idx] and verify(
                    documents[doc_idx], self._items[item_idx], shift
                ):
                    is_clean[doc_idx] = False
        return is_clean

    def _alignments(self, documents: Tokens) -> Iterator[np.ndarray]:
        """Yield batches of (document index, item index, shift) for hits with enough nearby matches.

        A common phrase shared by many items and documents produces many hits but no overlap. These
        false positives are filtered out here, one batch at a time. Tokens from an adjacent text may
        also be counted, which only passes extra candidates to ``verify``.
        """
        required_matches = self._items.n_needed()
        for mask in self._masks:
            for doc_indices, starts, entries in self._hits(documents, mask):
                item_indices = self._owners[entries]
                positions = self._places[entries]
                item_context = self._items.around(
                    self._items.offsets[item_indices] + positions
                )
                is_candidate = (documents.around(starts) == item_context).sum(
                    axis=1
                ) >= required_matches[item_indices]
                shifts = starts - documents.offsets[doc_indices] - positions
                yield np.column_stack([doc_indices, item_indices, shifts])[is_candidate]

    def _hits(self, documents: Tokens, mask: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of seed matches as (document indices, start positions, index entries)."""
        seeds = documents.seeds(mask)
        candidate_starts = np.flatnonzero(
            self._may_have[(seeds >> self._shift).view(np.int64)]
        )
        starts, doc_indices = documents.locate(candidate_starts, mask)
        first, stop = (
            self._seeds.searchsorted(seeds[starts], side) for side in ("left", "right")
        )
        hit_offsets = lengths_to_offsets(stop - first)
        for batch_start in range(0, hit_offsets[-1], _HIT_BATCH_SIZE):
            hit_indices = np.arange(
                batch_start, min(batch_start + _HIT_BATCH_SIZE, hit_offsets[-1])
            )
            probes = hit_offsets.searchsorted(hit_indices, "right") - 1
            yield doc_indices[probes], starts[probes], first[
                probes
            ] + hit_indices - hit_offsets[probes]


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), sanitized_text()).filter(
        "text != ''"
    )
    return items.distinct()


def _broadcast_index(items: DataFrame, max_bytes: int) -> Broadcast | None:
    """Broadcast the item ids and seed index, or return None if the texts exceed ``max_bytes``."""
    if (items.select(F.sum(octet_length("text"))).first()[0] or 0) > max_bytes:
        return None
    table = items.toArrow()
    index = SeedIndex(Tokens.of(table["text"].combine_chunks()))
    return items.sparkSession.sparkContext.broadcast(
        (table["item_id"].to_pylist(), index)
    )


def _find_overlaps_broadcast(texts: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def probe_index(chunk: pa.RecordBatch) -> list[tuple]:
        item_ids, index = broadcast_index.value
        doc_keys = list(
            zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        )
        overlaps = index.overlaps(Tokens.of(chunk["text"]))
        return [
            (*doc_keys[doc], item_ids[item], *overlap)
            for doc, item, overlap in overlaps
        ]

    return map_chunks(texts, probe_index, _OVERLAP_SCHEMA)


def _find_overlaps_shuffle(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Find overlaps for a benchmark of any size by joining on seeds and verifying candidate pairs.

    Each seed carries a sketch of its context tokens. A hit is kept only if the sketches allow an
    overlap, so texts that share only a common phrase rarely become a candidate pair.
    """

    def get_window_sizes(chunk: pa.RecordBatch) -> dict:
        return {"size": np.unique(Tokens.of(chunk["text"]).window_sizes())}

    def extract_seeds(masks: list[str], as_items: bool, chunk: pa.RecordBatch) -> dict:
        tokens = Tokens.of(chunk["text"])
        seeds, text_indices, positions = tokens.all_seeds(masks, as_items)
        return {
            "seed": seeds.view(np.int64),
            "text_hash": chunk["text_hash"].take(text_indices),
            "sketch": to_list_array(
                tokens.sketches()[tokens.offsets[text_indices] + positions]
            ),
            "n_needed": tokens.n_needed()[text_indices],
        }

    def build_seeds_df(
        df: DataFrame, masks: list[str], as_items: bool = False
    ) -> DataFrame:
        schema = "seed long, text_hash long, sketch array<int>, n_needed byte"
        extractor = partial(extract_seeds, masks, as_items)
        return map_chunks(df.select("text_hash", "text"), extractor, schema)

    def verify_pairs(chunk: pa.RecordBatch) -> list[tuple]:
        doc_tokens = Tokens.of(chunk["text"])
        item_tokens = Tokens.of(chunk["item_text"])
        pair_keys = zip(
            *(chunk[name].to_pylist() for name in ("doc_id", "text_hash", "item_id"))
        )
        rows = []
        for i, pair_key in enumerate(pair_keys):
            document, item = (
                Tokens(t[i], lengths_to_offsets([len(t[i])]))
                for t in (doc_tokens, item_tokens)
            )
            rows += [
                (*pair_key, *overlap)
                for *_, overlap in SeedIndex(item).overlaps(document)
            ]
        return rows

    def compute_overlaps() -> DataFrame:
        hashed_items = materialize(
            items.withColumn("text_hash", xxhash64("item_id", "text"))
        )
        sizes = (
            map_chunks(hashed_items.select("text"), get_window_sizes, "size long")
            .distinct()
            .collect()
        )
        masks = _get_required_masks(row["size"] for row in sizes)
        item_seeds = build_seeds_df(hashed_items, masks, as_items=True)
        seed_lookup = materialize(
            item_seeds.toDF("seed", "item", "theirs", "n_needed").distinct()
        )
        doc_seeds = prefilter_by_key_hash(
            build_seeds_df(texts, masks).drop("n_needed"), seed_lookup.select("seed")
        )
        hits = salted_join(
            materialize(doc_seeds.distinct()), seed_lookup, "seed", "text_hash", "inner"
        )
        mismatch_sql = " | ".join(
            f"(sketch[{n}] ^ theirs[{n}])" for n in range(_SKETCH_BITS)
        )
        filtered_hits = hits.filter(
            f"{len(_CONTEXT_OFFSETS)} - bit_count({mismatch_sql}) >= n_needed"
        )
        pairs = materialize(filtered_hits.select("text_hash", "item").distinct())
        item_texts = hashed_items.selectExpr(
            "text_hash AS item", "text AS item_text", "item_id"
        )
        candidates = salted_join(pairs, item_texts, "item", "text_hash", "inner")
        text_pairs = salted_join(texts, candidates, "text_hash", "doc_id", "inner")
        return map_chunks(text_pairs, verify_pairs, _OVERLAP_SCHEMA)

    return materialize_with_cleanup(texts.sparkSession, compute_overlaps)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    Each row has ``doc_id``, ``text_hash``, ``item_id`` and the fields of the pair's largest
    ``Overlap``. Clean documents are omitted, and duplicate benchmark rows count once. A benchmark
    of up to ``max_broadcast_bytes`` uses a map-side join and a larger one uses a shuffle join; the
    results are identical.
    """
    texts = select_texts_with_hash(documents)
    items = _deduplicate_items(benchmark)
    broadcast_index = _broadcast_index(items, max_broadcast_bytes)
    return (
        _find_overlaps_broadcast(texts, broadcast_index)
        if broadcast_index
        else _find_overlaps_shuffle(texts, items)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Runs as a filter if the index is broadcast."""
    items = _deduplicate_items(benchmark)
    broadcast_index = _broadcast_index(items, max_broadcast_bytes)
    if not broadcast_index:
        overlaps = _find_overlaps_shuffle(select_texts_with_hash(documents), items)
        return join_findings(documents, overlaps, "left_anti")

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        _, index = broadcast_index.value
        chunks = iter_chunks(pa.record_batch({"text": texts}), "text")
        return pa.array(
            np.concatenate(
                [index.are_clean(Tokens.of(chunk["text"])) for chunk in chunks]
            )
        )

    ship_package(documents.sparkSession)
    return documents.filter(is_clean(sanitized_text()))
