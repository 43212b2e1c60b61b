"""Recognising licences by the digest of their canonical form, with built-in expressions only.

The canonical form drops what the SPDX matching guidelines call insubstantial: letter case, white
space, punctuation and comment marks, list numbers, copyright lines and variant spellings. Any other
change gives another digest, so a licence with an altered clause is never taken for the original.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    substring_index,
    transform,
    when,
)

from caseloom.llm.batches import select_texts_with_hash, sanitized_text
from caseloom.operators.joins import look_up
from caseloom.session import materialize

# Stems that mean the same, as they look without white space and punctuation: variant, canonical.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LEADING_SYMBOLS = r"[^\p{L}\p{N}©(]*+"
# "Copyright" also starts wrapped lines of licence terms, so a sign, a year or a placeholder must
# follow it; "(c)" also numbers list items, so a year must. A long line is more than a notice.
_COPYRIGHT_LINE = (
    r"(?:©|copyright[\s:]*+(?:©|\(c\)|\d{4}|[<\[{])|\(c\)\s*+\d{4}).{0,200}+$"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s++(?=\D)"
_IGNORED_PREFIX = f"(?s)^{_LEADING_SYMBOLS}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
# What follows this line in a licence is advice on applying it, which copies often leave out.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _normalize_lines(text: Column) -> Column:
    """Each line's letters and digits; nothing for a copyright line."""

    def squash(line: Column) -> Column:
        return regexp_replace(
            regexp_replace(line, _IGNORED_PREFIX, ""), r"[^\p{L}\p{N}]+", ""
        )

    unified = _replace_all(lower(text), {"&": "and", "\r": "\n"})
    return transform(split(unified, "\n"), squash)


def _digest(squashed: Column) -> Column:
    """Null for a text of which nothing is left."""
    return when(squashed != "", sha2(_replace_all(squashed, EQUIVALENT_SPELLINGS), 256))


def canonical_digest(text: Column) -> Column:
    """The SHA-256 of an entire text's canonical form; null if that is empty."""
    return _digest(array_join(_normalize_lines(text), ""))


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """``license_id`` and ``digest`` of each text: whole, and cut at the end of its terms."""
    terms = substring_index(sanitized_text(), _END_OF_TERMS, 1)
    with_end_line = left(sanitized_text(), length(terms) + len(_END_OF_TERMS))
    wording = explode(array_distinct(array(sanitized_text(), with_end_line, terms)))
    wordings = licenses.select("license_id", wording.alias("text"))
    return wordings.select(
        "license_id", canonical_digest(col("text")).alias("digest")
    ).dropna()


def scan_licenses(
    documents: DataFrame, licenses: DataFrame, more_digests: DataFrame | None = None
) -> DataFrame:
    """``doc_id``, ``digest``, ``license_id`` and ``notices`` for every document.

    ``license_id`` is the licence, from ``licenses`` (``license_id``, ``text``), that the entire
    text is, or null. Each line is looked up as an entire text too, and ``notices`` lists the
    licences found that way, sorted. A text with nothing but ignored characters has a null digest
    and matches nothing. Rows with the same id and text give one row.

    ``more_digests`` adds licences by their ``license_digests`` alone. Of licences with the same
    wording, the first by name is given.
    """
    known = compute_license_digests(licenses)
    if more_digests is not None:
        known = known.union(more_digests.select(known.columns))
    known = materialize(
        known.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    )

    lines = select_texts_with_hash(documents).withColumn(
        "lines", _normalize_lines(col("text"))
    )
    entire_then_lines = concat(array(array_join("lines", "")), "lines")
    units = lines.select(
        "doc_id", "text_hash", posexplode(entire_then_lines).alias("at", "unit")
    )
    digests = units.withColumn("digest", _digest(col("unit"))).drop("unit")

    matched = look_up(digests, known, "digest", "doc_id")
    return (
        matched.filter("at = 0 OR license_id IS NOT NULL")
        .groupBy("doc_id", "text_hash")
        .agg(
            expr("min(digest) FILTER (WHERE at = 0) AS digest"),
            expr("min(license_id) FILTER (WHERE at = 0) AS license_id"),
            expr(
                "sort_array(collect_set(license_id) FILTER (WHERE at > 0)) AS notices"
            ),
        )
        .drop("text_hash")
    )
