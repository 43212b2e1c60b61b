"""Tests for token counting and packing against the tokenizer library's full-text encoding."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseloom.llm import jobs, packing, pretokens, token_counts
from caseloom.llm.batches import as_bytes
from caseloom.llm.token_counts import LengthTable, PretokenCounts, count_tokens
from tests.llm.corpus import (
    create_documents_df,
    encode_with_reference_tokenizer,
    to_sorted_tuples,
    make_edge_case_rows,
    records,
    read_parquet_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZs9é\u0301\xa0\x85\u1680\u2009\u2028\u205f\u3000\x1f漢😀Σ",
    "<|endoftext|>",
]


@cache
def both_encoders(name):
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), pretokens.CachedEncoder(Path(path).read_text())


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_pretokenization_preserves_token_ids(name, texts):
    tokenizer, cached_encoder = both_encoders(name)
    pretokenized = pretokens.pretokenize(pa.array(["skipped", *texts])[1:])
    encoded = cached_encoder.encode(
        as_bytes(pretokenized.distinct.take(pretokenized.ids))
    )
    for text, start, stop in zip(texts, pretokenized.offsets, pretokenized.offsets[1:]):
        ids = np.frombuffer(b"".join(encoded[start:stop]), cached_encoder.id_type)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cache_evicts_only_entries_unused_for_a_full_generation(monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_GENERATION_BYTES", 1)
    encoder = pretokens.CachedEncoder(Path(get_tokenizer_path(BYTE_BPE)).read_text())
    cache_misses = []
    encode_uncached = encoder.encode_afresh
    monkeypatch.setattr(
        encoder,
        "encode_afresh",
        lambda keys: cache_misses.extend(keys) or encode_uncached(keys),
    )
    for batch in ([b"a", b"b"], [b"a", b"c"], [b"a", b"b"]):
        assert encoder.encode(batch) == encode_uncached(batch)
    assert cache_misses == [b"a", b"b", b"c", b"b"]


def test_rejects_tokenizer_that_does_not_encode_words_independently(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        pretokens.Vocabulary.read(str(tmp_path / "other.json"))


def test_length_table_lookup_matches_only_stored_keys():
    keys = [str(number).encode() * (1 + number % 3) for number in range(5000)]
    keys = [*dict.fromkeys(keys), b"a", b"fifteen bytes.."]
    lengths = np.arange(len(keys)) % 16
    table = LengthTable.of(keys, lengths)
    missing_keys = [b"a\0", b"fifteen bytes...", b"fifteen bytes.", b"b"]
    assert table.look_up(pa.array(keys + missing_keys)).tolist() == [
        *lengths,
        -1,
        -1,
        -1,
        -1,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text("abcdefg"))), st.integers(0, 8))
def test_merged_heavy_hitter_summary_meets_size_and_error_bounds(partitions, size):
    def count_letters(letters):
        counts = Counter(letter.encode() for letter in letters)
        return PretokenCounts(
            pa.array(counts, pa.binary()), np.fromiter(counts.values(), np.int64)
        )

    summaries = (
        token_counts.summarise_heavy_hitters(map(count_letters, chunks), size)
        for chunks in partitions
    )
    summary = token_counts.summarise_heavy_hitters(summaries, size)
    estimated = dict(zip(as_bytes(summary.pretokens), summary.counts))
    exact = Counter(
        letter.encode() for chunks in partitions for letter in "".join(chunks)
    )
    assert len(estimated) <= size and set(estimated) <= set(exact)
    assert all(
        0 <= n - estimated.get(key, 0) <= exact.total() / (size + 1)
        for key, n in exact.items()
    )


def test_finds_pretoken_frequent_only_in_last_partition(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_MERGE", 2)
    texts = [" ".join(f"w{row}x{n}" for n in range(40)) for row in range(30)] + [
        " late" * 500
    ]
    documents_df = create_documents_df(spark, enumerate(texts)).repartitionByRange(
        7, "doc_id"
    )
    frequent = token_counts.find_frequent_pretokens(documents_df, size=5)
    assert frequent == [b" late"]
    counts_df = count_tokens(
        documents_df, get_tokenizer_path(BYTE_BPE), frequent=frequent
    ).drop("n_bytes")
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        enumerate(map(len, encode_with_reference_tokenizer(BYTE_BPE, texts)))
    )


@pytest.mark.parametrize(
    ("name", "table_size"), [(WORD_BPE, 0), (WORD_BPE, 50), (BYTE_BPE, 9999)]
)
def test_edge_case_token_counts_match_reference_for_any_table_size(
    spark, name, table_size
):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    counts_df = count_tokens(input_df, get_tokenizer_path(name), table_size)
    encoded = encode_with_reference_tokenizer(name, (text for _, text in rows))
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_count_job_matches_reference(spark, training_dir):
    rows = read_parquet_rows(training_dir)
    encoded = encode_with_reference_tokenizer(WORD_BPE, (row["text"] for row in rows))
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 2048)
        for row, ids in zip(rows, encoded)
    ]
    assert to_sorted_tuples(
        jobs.count_document_tokens(spark, training_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("sequence_length", [7, 1024])
def test_packed_sequences_match_concatenated_documents(spark, sequence_length):
    rows = make_edge_case_rows()
    input_df = with_conflicting_columns(create_documents_df(spark, rows))
    segments_df = packing.pack(
        input_df, get_tokenizer_path(BYTE_BPE), sequence_length, separator_id=50256
    )
    assert "Exchange" not in get_physical_plan(segments_df)

    encoded = [
        [*ids, 50256]
        for ids in encode_with_reference_tokenizer(BYTE_BPE, (text for _, text in rows))
    ]
    token_stream = [token for ids in encoded for token in ids]
    sequences = records(
        packing.assemble_sequences(segments_df, sequence_length, pad_id=9).orderBy(
            "sequence_id"
        )
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {len(row["ids"]) for row in sequences} == {4 * sequence_length}
    packed = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4").tolist()
    assert packed == token_stream + [9] * (-len(token_stream) % sequence_length)

    token_positions = [
        (segment["doc_id"], segment["start"] + offset)
        for row in sequences
        for segment in row["boundaries"]
        for offset in range(segment["length"])
    ]
    assert token_positions == [
        (doc_id, i) for (doc_id, _), ids in zip(rows, encoded) for i in range(len(ids))
    ]


def test_packing_job_fills_sequences_with_contiguous_segments(spark, sample_dir):
    rows = read_parquet_rows(sample_dir)
    encoded = encode_with_reference_tokenizer(BYTE_BPE, (row["text"] for row in rows))
    tokens_by_doc = {
        row["doc_id"]: np.array([*token_ids, 0], "<u4")
        for row, token_ids in zip(rows, encoded)
    }
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for segment in records(
        jobs.pack_documents(spark, sample_dir).orderBy("sequence_id", "offset")
    ):
        token_ids = tokens_by_doc[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            doc_offsets[segment["doc_id"]],
            len(token_ids),
        )
        assert segment["offset"] == sequence_offsets[segment["sequence_id"]]
        assert segment["ids_crc32"] == zlib.crc32(
            token_ids[segment["start"] :][: segment["length"]]
        )
        doc_offsets[segment["doc_id"]] += segment["length"]
        sequence_offsets[segment["sequence_id"]] += segment["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert set(list(sequence_offsets.values())[:-1]) == {1024}
