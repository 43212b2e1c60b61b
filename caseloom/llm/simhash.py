"""Near-duplicate detection using SimHash, with exact tiled comparison of fingerprints.

Fingerprints are sorted by popcount and split into tiles. Hamming distances between two tiles are
computed with XOR and popcount, unless their popcounts already differ by more than the radius.

Comparing a whole corpus this way would take quadratic time, so fingerprints are first hashed into
buckets of a fixed expected size. Multiple bit masks guarantee that every pair within the radius
shares at least one bucket. No match is missed, and the cost per document stays flat as the corpus
grows.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from caseloom.llm.batches import as_bytes, select_texts_with_hash, map_chunks
from caseloom.llm.components import connected_components, union_edges
from caseloom.llm.findings import join_findings
from caseloom.operators.joins import look_up, salted_join
from caseloom.session import materialize, materialize_with_cleanup

BITS = 64
SEED = 42
TILE_SIZE = 256
BUCKET_SIZE = 16_384

_SHINGLE_BATCH_SIZE = 60_000


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def bucket_masks(n_fingerprints: int, radius: int, bucket_size: int) -> list[int]:
    """Return bit masks such that two fingerprints within ``radius`` match under at least one.

    Of ``radius + k`` disjoint bit blocks, at least ``k`` must be identical. Each combination of
    ``k`` blocks forms a mask, with just enough bits to give buckets of about ``bucket_size``.
    """
    n_bits = math.ceil(math.log2(max(n_fingerprints / bucket_size, 1)))
    n_bits = min(n_bits, (BITS - radius) // 2)
    blocks_per_mask = next(
        k for k in count(1) if (radius + k) * math.ceil(n_bits / k) <= BITS
    )
    width = math.ceil(n_bits / blocks_per_mask)
    blocks = [
        ((1 << width) - 1) << (width * k) for k in range(radius + blocks_per_mask)
    ]
    return sorted({sum(subset) for subset in combinations(blocks, blocks_per_mask)})


def tile_pairs(
    left_popcounts: np.ndarray, right_popcounts: np.ndarray, radius: int
) -> Iterator[tuple[slice, slice]]:
    """Yield tile pairs with popcount ranges within ``radius``. Inputs must be sorted ascending."""
    for left_start in range(0, len(left_popcounts), TILE_SIZE):
        left_tile = slice(left_start, left_start + TILE_SIZE)
        min_popcount, max_popcount = map(int, left_popcounts[left_tile][[0, -1]])
        start, stop = np.searchsorted(
            right_popcounts, [min_popcount - radius, max_popcount + radius + 1]
        )
        for right_start in range(
            start - start % TILE_SIZE, stop if start < stop else 0, TILE_SIZE
        ):
            yield left_tile, slice(right_start, right_start + TILE_SIZE)


def _build_spanning_forest(table: pa.Table, radius: int) -> pa.Table:
    """Build a spanning forest of the matches between two bucket slices, or within one slice."""
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    slices = table["slice"].to_numpy()
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    order = np.lexsort((popcounts, slices))
    fingerprints = fingerprints[order]
    popcounts = popcounts[order]
    ids, nodes = np.unique(table["first_id"].to_numpy()[order], return_inverse=True)

    n_left = np.count_nonzero(slices == slices.min())
    is_single_slice = n_left == len(order)
    left = slice(n_left)
    right = slice(0 if is_single_slice else n_left, None)
    roots = np.arange(len(ids))
    for left_tile, right_tile in tile_pairs(popcounts[left], popcounts[right], radius):
        if is_single_slice and right_tile.start < left_tile.start:
            continue
        distances = np.bitwise_count(
            fingerprints[left][left_tile, None] ^ fingerprints[right][right_tile]
        )
        if distances.min() <= radius:
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            union_edges(
                roots,
                nodes[left][left_tile][left_idx],
                nodes[right][right_tile][right_idx],
            )
    non_roots = np.flatnonzero(roots != np.arange(len(ids)))
    return pa.table({"node": ids[non_roots], "parent": ids[roots[non_roots]]})


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``first_id`` edges connecting all distinct ``fingerprint`` pairs within ``radius``.

    To handle skew, such as a large group of near-duplicates, oversized buckets are split into
    slices and each pair of slices is compared in a separate task.
    """
    masks = np.array(
        bucket_masks(fingerprints.count(), radius, bucket_size), np.uint64
    ).view(np.int64)
    bucket_exprs = ", ".join(
        f"xxhash64({k}, fingerprint & {mask}L)" for k, mask in enumerate(masks)
    )
    bucketed = fingerprints.withColumn(
        "bucket", expr(f"explode(array({bucket_exprs}))")
    )

    n_slices = ceil(F.count("*") / (2 * bucket_size)).cast("int").alias("n_slices")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(n_slices).filter("n_slices > 1")
    )
    sliced = (
        look_up(bucketed, skewed_buckets, "bucket", "fingerprint")
        .fillna({"n_slices": 1})
        .withColumn("slice", pmod(F.hash("fingerprint"), "n_slices"))
        .withColumn("other", explode(sequence(lit(0), col("n_slices") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("n_slices", "other")
    )
    return sliced.groupBy("bucket", "low", "high").applyInArrow(
        lambda table: _build_spanning_forest(table, radius), "node long, parent long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and each component
    is identified by its minimum id. ASCII letters are lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words has fingerprint 0. A row with a null id adds no
    edges: it gets the component of an identical fingerprint, or null if there is none.
    ``bucket_size`` only affects performance.
    """
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"A shingle needs a word, and the radius must be from 0 to {BITS - 1}"
        )

    def compute_fingerprints(chunk: pa.RecordBatch) -> dict:
        hashes = [
            compute_simhash(text, shingle_words) for text in as_bytes(chunk["text"])
        ]
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "fingerprint": hashes,
        }

    def assign_components() -> DataFrame:
        first_ids = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id")
        )
        distinct_fingerprints = materialize(first_ids.dropna())
        roots = connected_components(
            find_near_duplicate_edges(distinct_fingerprints, radius, bucket_size)
        )
        return distinct_fingerprints.join(
            roots, col("first_id") == col("node"), "left"
        ).select("fingerprint", coalesce("root", "first_id").alias("component_id"))

    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = materialize(
        map_chunks(select_texts_with_hash(documents), compute_fingerprints, schema)
    )
    components = materialize_with_cleanup(documents.sparkSession, assign_components)
    with_components = salted_join(fingerprints, components, "fingerprint", "doc_id")
    return with_components.select(*fingerprints.columns, "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, deduplicating repeated rows."""
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    canonical_keys = (
        groups.filter("doc_id <=> component_id").groupBy("doc_id", "text_hash").count()
    )
    canonical_keys = materialize(canonical_keys)
    unique_keys = canonical_keys.filter("count = 1")
    duplicate_keys = canonical_keys.filter("count > 1")
    unique_documents = join_findings(documents, unique_keys, "left_semi")
    if duplicate_keys.isEmpty():
        return unique_documents
    duplicates = join_findings(documents, duplicate_keys, "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("row.doc_id", xxhash64("row.text")).agg(
        first("row").alias("row")
    )
    return unique_documents.union(deduplicated.select("row.*"))
