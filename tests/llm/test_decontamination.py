"""Test benchmark overlap detection against a brute-force reference. All items are synthetic."""

import random
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest
import regex

from caseloom.llm import decontamination, jobs
from caseloom.llm.decontamination import (
    MASKS,
    MIN_MATCHING_TOKENS,
    WINDOW,
    SeedIndex,
    Tokens,
    drop_contaminated,
    find_overlaps,
)
from caseloom.session import materialize, create_small_df
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_column, get_physical_plan

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [10**6, 0], ids=["broadcast", "shuffle"]
)

# Number of substitutions allowed by item length, for items of 1 to 16 tokens.
ALLOWED_BY_LENGTH = dict(enumerate([0] * 6 + [1] * 4 + [2] * 5 + [3], start=1))


def create_items_df(spark, rows):
    return create_small_df(spark, list(rows), "item_id long, text string")


def has_reference_overlap(document, item):
    doc_tokens, item_tokens = (
        regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in (document, item)
    )
    min_matches = (
        len(item_tokens) - ALLOWED_BY_LENGTH[len(item_tokens)]
        if len(item_tokens) < 16
        else 13
    )
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= offset + i < len(doc_tokens) and doc_tokens[offset + i] == token
            for i, token in enumerate(item_tokens)
        ]
        if any(
            sum(matches[i : i + 16]) >= min_matches for i in range(len(item_tokens))
        ):
            return True
    return False


def test_seed_masks_cover_all_allowed_substitution_patterns():
    for mismatches in combinations(range(WINDOW), WINDOW - MIN_MATCHING_TOKENS):
        assert any(
            all(bit == "0" or start + i not in mismatches for i, bit in enumerate(mask))
            for mask in MASKS
            for start in range(WINDOW - len(mask) + 1)
        )


@PARAMETRIZE_JOIN_STRATEGIES
def test_overlaps_match_reference_with_random_substitutions(uncoalesced, limit):
    rng = random.Random(4)
    items = [generate_text(rng, n_words) for n_words in (6, 7, 12, 13, 16, 25, 40)]
    texts = []
    for _ in range(150):
        words, substitution_rate = rng.choice(items).split(), rng.choice(
            [0, 0.1, 0.2, 0.4]
        )
        words = [
            f"other{i}" if rng.random() < substitution_rate else word
            for i, word in enumerate(words)
        ]
        prefix, suffix = (generate_text(rng, rng.choice([0, 10])) for _ in range(2))
        texts.append(" ".join([prefix, *words[rng.choice([0, 0, 3]) :], suffix]))

    docs_df = create_documents_df(uncoalesced, enumerate(texts))
    benchmark_df = create_items_df(uncoalesced, enumerate(items))
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_reference_overlap(text, item)
    }
    assert (
        set(
            collect_by_key(
                find_overlaps(docs_df, benchmark_df, limit), "doc_id", "item_id"
            )
        )
        == expected
    )
    assert 30 < len(expected) < 120
    clean_ids = collect_column(
        drop_contaminated(docs_df, benchmark_df, limit), "doc_id"
    )
    assert set(range(len(texts))) - set(clean_ids) == {doc_id for doc_id, _ in expected}


@pytest.mark.parametrize(("size", "allowed"), ALLOWED_BY_LENGTH.items())
def test_short_item_matches_only_within_substitution_limit(size, allowed):
    words = [f"w{i}" for i in range(size)]
    patterns = [
        mismatches
        for n in range(allowed + 2)
        for mismatches in combinations(range(size), n)
    ]
    variants = [
        ["x" if i in mismatches else word for i, word in enumerate(words)]
        for mismatches in patterns
    ]
    doc_tokens = Tokens.of(
        pa.array([" ".join(["before", *variant, "after"]) for variant in variants])
    )
    index = SeedIndex(Tokens.of(pa.array([" ".join(words)])))
    assert index.are_clean(doc_tokens).tolist() == [
        len(mismatches) > allowed for mismatches in patterns
    ]


def test_common_phrase_does_not_trigger_pairwise_verification():
    rng = random.Random(6)
    phrase = generate_text(rng, 9)
    instruction = generate_text(rng, 14)
    items = [
        f"{prefix} {generate_text(rng, 30)}"
        for prefix in (phrase, instruction)
        for _ in range(500)
    ]
    clean_texts = [
        f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}" for _ in range(20)
    ]
    index = SeedIndex(Tokens.of(pa.array(items)))
    doc_tokens = Tokens.of(pa.array([*clean_texts, items[499], instruction]))

    with mock.patch.object(
        decontamination, "verify", wraps=decontamination.verify
    ) as verify_spy:
        assert index.are_clean(doc_tokens).tolist() == [True] * 20 + [False] * 2
        assert verify_spy.call_count == 2
        pairs = {
            (doc_idx, item_idx) for doc_idx, item_idx, _ in index.overlaps(doc_tokens)
        }
        assert pairs == {(20, 499), *((21, item_idx) for item_idx in range(500, 1000))}
        assert verify_spy.call_count == 2 + len(pairs)


def test_common_phrase_produces_few_candidate_pairs_in_shuffle_join(
    uncoalesced, monkeypatch
):
    rng = random.Random(7)
    phrase = generate_text(rng, 9)
    items = [f"{phrase} {generate_text(rng, 20)}" for _ in range(100)]
    texts = [
        items[3],
        *(f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}" for _ in items),
    ]
    pair_counts = []

    def materialize_and_count_pairs(df):
        materialized_df = materialize(df)
        if materialized_df.columns == ["text_hash", "item"]:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_and_count_pairs)
    docs_df = create_documents_df(uncoalesced, enumerate(texts))
    overlaps_df = find_overlaps(
        docs_df, create_items_df(uncoalesced, enumerate(items)), max_broadcast_bytes=0
    )
    assert set(collect_by_key(overlaps_df, "doc_id", "item_id")) == {(0, 3)}
    assert 0 < sum(pair_counts) < len(texts) * len(items) / 100


@PARAMETRIZE_JOIN_STRATEGIES
def test_detects_known_overlaps_among_edge_case_rows(spark, limit):
    words = [f"w{i}" for i in range(20)]
    leaked_text = f'Two words:"{",".join(words[2:9]).upper()}\nchanged {" - ".join(words[10:])}" end'
    partial_rows = [(70, " ".join(words[:10])), (71, " ".join(words[10:]))]
    clean_rows = [*make_edge_case_rows(), *partial_rows]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*clean_rows, (60, leaked_text), (60, leaked_text), (None, leaked_text)],
        )
    )
    item = (1, " ".join(words))
    benchmark_df = create_items_df(
        spark, [item, item, (2, None), (3, ""), (None, "?!"), (4, "Two words")]
    )

    overlaps_df = find_overlaps(docs_df, benchmark_df, limit).drop("text_hash")
    long_item_overlaps = [(doc_id, 1, 17, 1, 2, 2, 20) for doc_id in (60, 60, None)]
    assert to_sorted_tuples(overlaps_df) == to_sorted_tuples(
        [
            *long_item_overlaps,
            *((doc_id, 4, 2, 0, 0, 0, 2) for doc_id in (4, 60, 60, None)),
        ]
    )
    clean_rows.remove((4, "Two WORDS"))
    clean_df = drop_contaminated(docs_df, benchmark_df, limit)
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(
        with_conflicting_columns(create_documents_df(spark, clean_rows))
    )
    assert ("Exchange" in get_physical_plan(clean_df)) == (limit == 0)


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, [(1, "a")]), create_items_df(spark, [])
    )
    assert collect_column(clean_df, "doc_id") == [1]


def test_job_finds_exactly_the_documents_containing_benchmark_items(
    spark, training_dir
):
    items = read_parquet_rows(training_dir, "benchmark")
    expected = {
        (row["doc_id"], item["item_id"])
        for row in read_parquet_rows(training_dir)
        for item in items
        if item["text"] in row["text"]
    }
    overlaps = collect_by_key(
        jobs.find_benchmark_overlaps(spark, training_dir), "doc_id", "item_id"
    )
    assert set(overlaps) == expected and len(expected) > 10
