import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm import jobs, patience
from caseloom.llm.line_dedup import (
    OverlapSettings,
    match_duplicate_lines,
    drop_duplicate_lines,
    compute_line_edits,
)
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def lines(seed, n_lines, n_words=20):
    return generate_text(random.Random(seed), n_lines * n_words, n_words).split("\n")


def get_removed_line_numbers(spark, docs, overlap_settings=OverlapSettings()):
    """Return removed line numbers per document; each is a list of lines with its index as ID."""
    docs_df = create_documents_df(spark, enumerate(map("\n".join, docs)))
    edits = collect_by_key(compute_line_edits(docs_df, overlap_settings), "doc_id")
    for doc_id, doc_lines in enumerate(docs):
        remaining_lines = [
            line
            for i, line in enumerate(doc_lines)
            if i not in edits[doc_id]["removed_lines"]
        ]
        assert edits[doc_id]["text"] == "\n".join(remaining_lines)
    return [edits[doc_id]["removed_lines"] for doc_id in range(len(docs))]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_is_ordered_and_maximal(left, right):
    matches = patience.align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (prev_i, prev_j), (i, j) in pairwise(
        [(-1, -1), *matches, (len(left), len(right))]
    ):
        assert (
            prev_i < i
            and prev_j < j
            and not set(left[prev_i + 1 : i]) & set(right[prev_j + 1 : j])
        )


def test_alignment_prefers_unique_lines_over_frequent_lines():
    assert patience.align("x}}}ab", "ab}}}y") == [(4, 0), (5, 1)]
    assert list(patience.find_common_blocks("abXcd", "abcYd")) == [
        range(2),
        range(3, 4),
        range(4, 5),
    ]


@pytest.mark.parametrize(
    ("later", "copied"),
    [
        ("cdXab", [0, 1, 3, 4]),
        ("abXab", [0, 1, 3, 4]),
        ("aXbXcd", [4, 5]),
        ("dcba", []),
    ],
    ids=["moved", "pasted twice", "too short", "reversed"],
)
def test_matches_duplicate_two_line_blocks(later, copied):
    assert (
        match_duplicate_lines(later, [1] * len(later), "abcd", min_block_words=2)
        == copied
    )


def test_removes_duplicate_blocks_only_from_later_documents(uncoalesced):
    first = lines(1, 6)
    second = lines(2, 3)
    unique_lines = lines(3, 9)
    short_lines = lines(4, 5, n_words=4)
    docs = [
        [*first, *short_lines],
        second,
        [unique_lines[0], *first[1:3], unique_lines[1], *second, ""],
        [unique_lines[2], f"  {first[4]}\r", " ", first[5].replace(" ", "\t")],
        [short_lines[0], unique_lines[3], *short_lines[2:]],
        [unique_lines[4], *short_lines[1:]],
        [unique_lines[5], first[0].upper()],
    ]
    assert get_removed_line_numbers(uncoalesced, docs) == [
        [],
        [],
        [1, 2, 4, 5, 6],
        [1, 3],
        [],
        [1, 2, 3, 4],
        [],
    ]


def test_removes_heavily_duplicated_banner_and_passage(uncoalesced):
    [banner], passage = lines(1, 1), lines(2, 11, n_words=5)
    fragment_docs = [[line, *lines(10 + i, 1)] for i, line in enumerate(passage)]
    banner_docs = [[banner, *lines(300 + i, 1)] for i in range(150)]
    passage_docs = [[*lines(100 + i, 1), *passage] for i in range(150)]
    removed_lines = get_removed_line_numbers(
        uncoalesced, fragment_docs + banner_docs + passage_docs
    )
    assert (
        removed_lines
        == [[]] * (11 + 1) + [[0]] * 149 + [[]] + [list(range(1, 12))] * 149
    )


@pytest.mark.parametrize("n_holders", [100, 101])
def test_removed_lines_are_independent_of_document_frequency(spark, n_holders):
    doc_lines, (head, tail), (first, middle, last) = (
        lines(1, 3, n_words=7),
        lines(2, 2),
        lines(3, 3),
    )
    exact_duplicates = [doc_lines] * n_holders
    near_duplicates = [[head, f"edit {i}", tail] for i in range(n_holders)]
    shared_line_docs = [
        [f"{i} {first}", middle, f"{last} {i}"] for i in range(n_holders)
    ]
    expected = [
        removed if i else []
        for removed in ([0, 1, 2], [0, 2], [1])
        for i in range(n_holders)
    ]
    assert (
        get_removed_line_numbers(
            spark, exact_duplicates + near_duplicates + shared_line_docs
        )
        == expected
    )


def test_removes_entire_block_when_its_prefix_first_appears_alone(spark):
    [banner], [short_line] = lines(1, 1), lines(2, 1, n_words=3)
    assert get_removed_line_numbers(
        spark, [[banner], [banner, short_line], [banner, short_line]]
    ) == [[], [0], [0, 1]]


def test_removes_text_below_min_block_size_only_if_whole_document_is_duplicate(spark):
    short_lines, [unique_line] = lines(1, 3, n_words=5), lines(2, 1)
    docs = [
        short_lines,
        [short_lines[0], "", *short_lines[1:]],
        short_lines[:2],
        [*short_lines, unique_line],
        ["one"],
        ["one"],
        [" "],
    ]
    assert get_removed_line_numbers(spark, [*docs, [" "]]) == [
        [],
        [0, 2, 3],
        [],
        [],
        [],
        [0],
        [],
        [],
    ]


def test_matches_block_despite_repeated_lines():
    assert match_duplicate_lines("ab", [1, 1], "aXabYb", min_block_words=2) == [0, 1]


@pytest.mark.parametrize("section_lines", [7, 512])
def test_removed_lines_are_independent_of_section_size(spark, section_lines):
    original_doc = lines(1, 400, n_words=2)
    unique_lines = lines(2, 90, n_words=2)
    later_doc = [
        *unique_lines[:45],
        *original_doc[200:390],
        *unique_lines[45:],
        *original_doc[3:11],
    ]
    removed_lines = get_removed_line_numbers(
        spark, [original_doc, later_doc], OverlapSettings(section_lines=section_lines)
    )
    assert removed_lines == [[], [*range(45, 235), *range(280, 288)]]


def test_edge_case_rows_are_unchanged(spark):
    edits_df = compute_line_edits(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert to_sorted_tuples(edits_df) == to_sorted_tuples(
        (*row, []) for row in make_edge_case_rows()
    )


def test_drops_emptied_documents_and_updates_lengths(spark):
    shared_text, [unique_line] = "\n".join(lines(1, 2)), lines(2, 1)
    rows = [
        (1, shared_text),
        (2, f"{shared_text}\n"),
        (3, f"{shared_text}\n{unique_line}"),
        (3, f"{shared_text}\n{unique_line}"),
        (4, None),
    ]
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected_df = with_conflicting_columns(
        create_documents_df(
            spark, [rows[0], (3, unique_line), (3, unique_line), rows[4]]
        )
    )
    assert (deduped_df.dtypes, to_sorted_tuples(deduped_df)) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df),
    )


def test_job_removes_all_duplicate_passages_and_keeps_first_occurrences(
    spark, training_dir
):
    edits = collect_by_key(
        jobs.deduplicate_document_lines(spark, training_dir), "doc_id"
    )
    seen, n_passages = set(), 0
    for row in sorted(read_parquet_rows(training_dir), key=lambda row: row["doc_id"]):
        doc_lines = [tuple(line.split()) for line in row["text"].encode().split(b"\n")]
        duplicate_indices = {i for i, words in enumerate(doc_lines) if words in seen}
        passage_indices = {i for i in duplicate_indices if len(doc_lines[i]) >= 50}
        assert (
            passage_indices
            <= set(edits.pop(row["doc_id"])["removed_lines"])
            <= duplicate_indices
        )
        seen.update(doc_lines)
        n_passages += len(passage_indices)
    assert n_passages > 100 and not edits
