"""Tests for SimHash grouping against a brute-force pairwise reference implementation."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash

from caseloom.llm import jobs, simhash
from caseloom.llm.components import connected_components
from caseloom.session import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_column


def compute_reference_fingerprint(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, radius=4):
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            components[node := stack.pop()] = root
            neighbors = (
                n
                for n in fingerprints
                if (fingerprints[n] ^ fingerprints[node]).bit_count() <= radius
            )
            stack += (
                unvisited := [
                    neighbor for neighbor in neighbors if neighbor not in components
                ]
            )
            components |= dict.fromkeys(unvisited, root)
    return components


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def test_near_duplicate_job_matches_reference(spark, training_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_parquet_rows(training_dir)
    }
    components = compute_reference_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(
        jobs.group_near_duplicates(spark, training_dir)
    ) == to_sorted_tuples(expected)
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_groups_match_reference_on_edge_cases(uncoalesced):
    rows = [*make_edge_case_rows(), (None, "a text that only a row without an id has")]
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    root_by_fingerprint = {
        fingerprints[doc_id]: root
        for doc_id, root in compute_reference_components(fingerprints).items()
    }
    row_fingerprints = [
        (doc_id, fingerprints.get(doc_id) or compute_reference_fingerprint(text))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, to_signed_int64(value), root_by_fingerprint.get(value))
        for doc_id, value in row_fingerprints
    ]
    result_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(uncoalesced, rows))
    )
    assert to_sorted_tuples(result_df.drop("text_hash")) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("radius", "bucket_size"), [(4, 10_000), (4, 40), (7, 300)])
def test_tiling_bucketing_and_slicing_preserve_connectivity(
    uncoalesced, radius, bucket_size
):
    rng = random.Random(radius)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    values += [
        flip_random_bits(value, radius + extra_bits)
        for value in values
        for extra_bits in (0, 1)
    ]
    values += [flip_random_bits(values[0], rng.randint(1, 4)) for _ in range(450)]
    for _ in range(40):
        values.append(flip_random_bits(values[-1], radius))
    fingerprints = dict(zip(rng.sample(range(10**6), len(values)), set(values)))

    rows = [(to_signed_int64(value), doc_id) for doc_id, value in fingerprints.items()]
    fingerprints_df = create_small_df(
        uncoalesced, rows, "fingerprint long, first_id long"
    )
    result_df = connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, radius, bucket_size)
    )
    expected = compute_reference_components(fingerprints, radius).items()
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_connected_components_handles_fan_in_fan_out_and_path_graphs(uncoalesced):
    parent_edges = [(999, n) for n in range(999)]
    child_edges = [(n, 1000) for n in range(1001, 2000)]
    path_edges = [(n + 1, n) for n in range(2000, 2020)]
    edges_df = create_small_df(
        uncoalesced,
        parent_edges + child_edges + path_edges * 2,
        "node long, parent long",
    )
    expected = [(n, n - n % 1000) for n in range(2021) if n % 1000]
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("n_fingerprints", [1, 10**5, 10**8, 10**11])
def test_near_duplicates_share_a_bounded_size_bucket_at_any_scale(n_fingerprints):
    masks = simhash.bucket_masks(n_fingerprints, 4, 16_384)
    rng = random.Random(0)
    assert all(
        n_fingerprints / 2 ** mask.bit_count() <= 16_384 and mask < 2**64
        for mask in masks
    )
    for _ in range(3000):
        differing_bits = sum(
            1 << bit for bit in rng.sample(range(max(masks).bit_length() or 4), 4)
        )
        assert any(differing_bits & mask == 0 for mask in masks)


def test_skips_tile_pairs_when_popcount_gap_exceeds_radius():
    popcounts = np.repeat([10, 14, 19], simhash.TILE_SIZE)
    pairs = [
        (popcounts[a][0], popcounts[b][0])
        for a, b in simhash.tile_pairs(popcounts, popcounts, 4)
    ]
    assert pairs == [(10, 10), (10, 14), (14, 10), (14, 14), (19, 19)]


def test_deduplication_keeps_one_document_per_group(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 3000)
    short_text = generate_text(rng, 100)
    rows = [
        (7, long_text),
        (3, long_text.upper()),
        (9, long_text + " more"),
        (4, short_text),
        (4, short_text),
        (None, short_text),
    ]
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(collect_column(deduplicated_df, "doc_id")) == [3, 4]
