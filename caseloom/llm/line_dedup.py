"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

1. Hash each line and build the *keys* that start and end at it. A key covers a single line or, if
   that line is too short to indicate duplication, the smallest window of lines with enough words.
   Every line of a duplicate block is covered by a key. A text below the minimum is a single key.
2. Pair each document containing a key with the earliest document containing it. The pair count is
   linear in the number of lines rather than quadratic in group size, and a block is detected no
   matter how often it is duplicated.
3. Align each pair's line hashes with patience diff and remove the common blocks from the later
   document.

Only hashes are shuffled until the last step. Long documents are aligned in overlapping sections to
bound the cost per pair.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    length,
    sort_array,
    struct,
    when,
    zip_with,
)

from caseloom.llm.batches import (
    as_bytes,
    select_texts_with_hash,
    map_chunks,
    lengths_to_offsets,
)
from caseloom.llm.findings import join_findings
from caseloom.llm.patience import find_common_blocks
from caseloom.operators.joins import salted_join
from caseloom.session import materialize, materialize_with_cleanup

_SECTION_SCHEMA = (
    "section struct<doc_id: long, text_hash: long, start: int>, line_nos array<int>, "
    "hashes array<long>, n_words array<int>, "
    "keys array<struct<key: long, is_first_use: boolean>>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Deduplication settings. Common blocks with at least ``min_block_words`` words are removed."""

    min_block_words: int = 16
    section_lines: int = 512

    def __post_init__(self) -> None:
        if self.min_block_words < 1 or self.section_lines < 1:
            raise ValueError("Sizes must be positive")

    def words_needed(self, word_counts: Sequence[int]) -> int:
        """Return the minimum block size in words. Texts under ``min_block_words`` must match in full."""
        return max(1, min(self.min_block_words, sum(word_counts)))


def _get_key_spans(word_counts: Sequence[int], min_words: int) -> list[tuple[int, int]]:
    """Return the shortest spans of at least ``min_words`` words starting and ending at each line."""
    word_offsets = lengths_to_offsets(word_counts)
    stops = word_offsets.searchsorted(word_offsets + min_words)
    starts = word_offsets.searchsorted(word_offsets - min_words, "right") - 1
    spans = {*enumerate(stops.tolist()), *zip(starts.tolist(), count())}
    return sorted(
        (start, stop)
        for start, stop in spans
        if start >= 0 and stop <= len(word_counts)
    )


def _split_sections(text: bytes, settings: OverlapSettings) -> Iterator[tuple]:
    """Yield each section's start, lines and keys. Sections overlap so that no key is truncated."""
    lines = [
        (line_no, words)
        for line_no, line in enumerate(text.split(b"\n"))
        if (words := line.split())
    ]
    line_nos = [line_no for line_no, _ in lines]
    word_counts = [len(words) for _, words in lines]
    digests = b"".join(xxhash.xxh3_64_digest(b" ".join(words)) for _, words in lines)
    hashes = np.frombuffer(digests, np.int64)
    spans = _get_key_spans(word_counts, settings.words_needed(word_counts))

    seen_keys: set[int] = set()
    for start, section_spans in groupby(
        spans, lambda span: span[0] - span[0] % settings.section_lines
    ):
        section_keys = {
            xxhash.xxh3_64_intdigest(hashes[first:stop]) >> 1
            for first, stop in section_spans
        }
        keys = [(key, key not in seen_keys) for key in section_keys]
        seen_keys.update(section_keys)
        window = slice(start, start + settings.section_lines + settings.min_block_words)
        yield start, line_nos[window], hashes[window], word_counts[window], keys


def _find_candidate_pairs(sections: DataFrame) -> DataFrame:
    """Pair each ``section`` with the ``earlier`` sections in which its keys first occur."""
    occurrences = sections.select("section", inline("keys"))
    first_occurrences = (
        occurrences.filter("is_first_use")
        .groupBy("key")
        .agg(F.min("section").alias("earlier"), F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
        .select("key", "earlier")
    )
    pairs = salted_join(
        occurrences.select("key", "section"),
        first_occurrences,
        "key",
        "section",
        "inner",
    )
    return (
        pairs.filter("earlier.doc_id < section.doc_id")
        .select("section", "earlier")
        .distinct()
    )


def _find_shared_key_lines(
    later: Sequence[int],
    word_counts: Sequence[int],
    earlier: Sequence[int],
    min_words: int,
) -> set[int]:
    """Return the line indices in ``later`` covered by keys that occur anywhere in ``earlier``."""
    earlier_hashes = set(earlier)
    keys = [
        (start, tuple(later[start:stop]))
        for start, stop in _get_key_spans(word_counts, min_words)
    ]
    keys = [(start, key) for start, key in keys if earlier_hashes.issuperset(key)]
    key_sizes = {len(key) for _, key in keys}
    earlier_ngrams = {
        tuple(earlier[i : i + size]) for size in key_sizes for i in range(len(earlier))
    }
    return {
        start + i
        for start, key in keys
        if key in earlier_ngrams
        for i in range(len(key))
    }


def match_duplicate_lines(
    later: Sequence[int],
    word_counts: Sequence[int],
    earlier: Sequence[int],
    min_block_words: int,
) -> list[int]:
    """Return the line indices in ``later`` of blocks that match ``earlier`` and meet the minimum size.

    A diff preserves order on both sides, so it is rerun on the unaligned lines to detect moved or
    repeated blocks. Repeated lines can cause the diff to split a block into fragments below the
    minimum size, so any remaining common lines fall back to a key lookup.
    """
    unaligned, duplicate_indices = list(later), set()
    while blocks := list(find_common_blocks(unaligned, earlier)):
        large_blocks = [
            b for b in blocks if sum(word_counts[b.start : b.stop]) >= min_block_words
        ]
        duplicate_indices.update(*large_blocks)
        for block in large_blocks or blocks:
            unaligned[block.start : block.stop] = [None] * len(block)
    if not set(earlier).isdisjoint(
        line for i, line in enumerate(later) if i not in duplicate_indices
    ):
        duplicate_indices |= _find_shared_key_lines(
            later, word_counts, earlier, min_block_words
        )
    return sorted(duplicate_indices)


def find_duplicate_lines(
    documents: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and 0-based ``copied`` line numbers for affected documents."""

    def hash_lines(chunk: pa.RecordBatch) -> list[tuple]:
        doc_keys = zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        return [
            ((*doc_key, start), *content)
            for doc_key, text in zip(doc_keys, as_bytes(chunk["text"]))
            for start, *content in _split_sections(text, settings)
        ]

    def align_pairs(pairs: pa.RecordBatch) -> list[tuple]:
        results = []
        rows = zip(*(column.to_pylist() for column in pairs.columns))
        for section, line_nos, later, word_counts, earlier in rows:
            if indices := match_duplicate_lines(
                later, word_counts, earlier, settings.words_needed(word_counts)
            ):
                duplicate_line_nos = [line_nos[i] for i in indices]
                results.append(
                    (section["doc_id"], section["text_hash"], duplicate_line_nos)
                )
        return results

    def find_duplicates() -> DataFrame:
        texts = select_texts_with_hash(documents).filter("doc_id IS NOT NULL")
        sections = materialize(map_chunks(texts, hash_lines, _SECTION_SCHEMA))
        pairs = materialize(_find_candidate_pairs(sections))
        lines = sections.drop("keys").dropDuplicates(["section"])
        originals = lines.selectExpr("section AS earlier", "hashes AS earlier_hashes")
        joined = salted_join(pairs, originals, "earlier", "section", "inner").join(
            lines, "section"
        )
        joined = joined.select(
            "section", "line_nos", "hashes", "n_words", "earlier_hashes"
        )
        aligned = map_chunks(
            joined, align_pairs, "doc_id long, text_hash long, copied array<int>", None
        )
        lines_by_doc = aligned.withColumn("copied", explode("copied")).groupBy(
            "doc_id", "text_hash"
        )
        return lines_by_doc.agg(sort_array(collect_set("copied")).alias("copied"))

    return materialize_with_cleanup(documents.sparkSession, find_duplicates)


def _with_deduplicated_text(
    documents: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return each document as a ``row`` struct with its deduplicated ``text`` and ``removed_lines``."""
    joined = join_findings(
        documents, find_duplicate_lines(documents, settings), "left"
    ).select(
        struct("document.*").alias("row"),
        expr("IF(finding.copied IS NULL, NULL, split(document.text, '\\n')) AS lines"),
        coalesce("finding.copied", array()).alias("removed_lines"),
    )
    retained_blocks = zip_with(
        array_prepend("removed_lines", -1),
        array_append("removed_lines", F.size("lines")),
        lambda prev_removed, next_removed: F.slice(
            "lines", prev_removed + 2, next_removed - prev_removed - 1
        ),
    )
    deduplicated_text = array_join(flatten(retained_blocks), "\n")
    text = when(col("lines").isNull(), col("row.text")).otherwise(deduplicated_text)
    return joined.select("row", text.alias("text"), "removed_lines")


def compute_line_edits(
    documents: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``removed_lines`` for each row.

    Each document is compared against the original text of documents with lower IDs. Rows with the
    same ID are never deduplicated against each other, and rows with a null ID are excluded from
    matching. Lines match if their words do; blank lines are ignored and preserved. A text with no
    duplicate lines, including a null text, is returned unchanged.
    """
    return _with_deduplicated_text(documents, settings).select(
        "row.doc_id", "text", "removed_lines"
    )


def drop_duplicate_lines(
    documents: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Apply the edits from ``compute_line_edits`` and drop edited documents with no words left.

    If an ``n_chars`` column is present, it is recomputed for the edited rows.
    """
    is_edited = F.size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        n_chars = length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_edited, n_chars).otherwise(col("row.n_chars"))
        )
    has_words = col("text").rlike(r"[^\x20\x09-\x0D]")
    deduplicated = _with_deduplicated_text(documents, settings).filter(
        ~is_edited | has_words
    )
    return deduplicated.select(row.alias("row")).select("row.*")
