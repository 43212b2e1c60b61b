"""Parse the ``$``-delimited lines of extract files.

A field that starts with a double quote is quoted up to its closing quote or the end of the line.
The enclosing quotes are removed; inside them, ``$`` is literal and ``""`` is an escaped quote.
Any other quote is literal text. Spark's CSV reader handles unescaped quotes differently and does
not support a different header per file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from caseloom.functions.literals import constant_array
from caseloom.functions.text import strip

# Strings that represent a missing value in the source files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'\$((?:"{_QUOTED_TEXT}"?+)?+[^$]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and take a fast path."""
    raw_fields = regexp_extract_all(concat(lit("$"), line), lit(_FIELD), 1)
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, r"\$"))


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_header(line: Column) -> Column:
    """Parse a header into trimmed, lowercase column names. An empty line gives an empty array."""
    names = transform(split_fields(line), lambda field: lower(strip(field)))
    return when(line != "", names).otherwise(array())


def null_if_missing(text: Column, column_name: str) -> Column:
    """Replace missing-value markers with null, except NA (Namibia) in the country column."""
    exempt_marker = "NA" if column_name == "occr_country" else None
    markers = constant_array(
        [marker for marker in MISSING_MARKERS if marker != exempt_marker]
    )
    return when(~array_contains(markers, text), text)


def parse_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits as a bigint, returning null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
