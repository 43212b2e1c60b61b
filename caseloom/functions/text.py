"""Text cleaning that handles all Unicode whitespace; Spark's ``trim`` only removes spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    substring,
    when,
)

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Check whether ``text`` contains a non-whitespace character. Null input returns null."""
    return regexp_like(text, lit(f"[^{SPACE}]"))


def strip_if_padded(text: Column) -> Column:
    """Strip whitespace, with a fast path for the common case of unpadded values.

    Intended for plain column references holding short strings.
    """
    first = F.ascii(text)
    last = F.ascii(substring(text, -1, 1))
    is_unpadded = first.between(ord("!"), ord("~")) & last.between(ord("!"), ord("~"))
    return when(is_unpadded, text).otherwise(strip(text))


def comparable_name(text: Column) -> Column:
    """Trim and lowercase a product or reaction name. A blank name becomes an empty string."""
    return lower(strip_if_padded(text))


def first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if it is empty or nothing matches."""
    return nullif(regexp_extract(text, pattern, group), lit(""))
