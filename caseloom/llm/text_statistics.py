"""Text statistics used by the quality rules and the quality classifier."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from caseloom.llm.batches import Parts, as_bytes, sum_segments, split_words

SYMBOLS = "[#*$%&|<>]"
# Punctuation that commonly precedes or follows a word in prose.
PROSE_PUNCTUATION = ".,;:?!'\"()«»„“”‘’¿¡"
REPEAT_WINDOW = 3

COUNTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_upper_words": "words with an upper-case letter and no lower-case one",
    "n_plain_words": "words of letters only, apart from PROSE_PUNCTUATION around them",
}
MEASURES = (
    "length",
    "word_length",
    "line_length",
    "symbols",
    "dup_lines",
    "repeat_words",
    "upper_words",
    "odd_words",
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every statistic in ``COUNTS`` for each text."""
    words = split_words(texts)
    n_lines, n_distinct_lines = np.array(
        [_count_lines(text) for text in as_bytes(texts)]
    ).T
    trimmed_words = pc.utf8_trim(words.distinct, PROSE_PUNCTUATION)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.sum_by_text(pc.utf8_length(words.distinct)),
        "n_symbols": words.sum_by_text(
            pc.count_substring_regex(words.distinct, SYMBOLS)
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_upper_words": words.sum_by_text(pc.utf8_is_upper(words.distinct)),
        "n_plain_words": words.sum_by_text(pc.utf8_is_alpha(trimmed_words)),
    }


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _count_repeat_words(words: Parts) -> np.ndarray:
    text_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = text_indices[starts].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= (ngram_hashes >> np.uint64(32)) ^ words.ids[
            starts + offset
        ].astype(np.uint64)
    duplicate_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    in_duplicate_ngram = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        in_duplicate_ngram[duplicate_starts + offset] = True
    return sum_segments(in_duplicate_ngram, words.offsets)


def build_measure_vectors(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build one feature vector of ``MEASURES`` per text. Values are finite even for empty texts.

    Lengths are log-transformed and ratios are square-root-transformed to make both roughly normal.
    """
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = np.maximum(counts["n_lines"], 1)
    lengths = [
        n_words,
        np.maximum(counts["word_chars"], 1) / n_words,
        n_words / n_lines,
    ]
    ratios = [
        counts["n_symbols"] / n_words,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        counts["n_upper_words"] / n_words,
        (counts["n_words"] - counts["n_plain_words"]) / n_words,
    ]
    return np.column_stack([*np.log(lengths), *np.sqrt(ratios)])
