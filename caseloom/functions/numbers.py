"""Parse, clip, round and format numbers. Missing values are always null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    concat,
    format_string,
    get,
    isnan,
    length,
    lit,
    lower,
    nanvl,
    nullif,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    transform,
    when,
)

from caseloom.functions.text import SPACE, first_match

_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    A plain cast is too lenient: it parses ``7d`` as 7 and accepts ``inf`` and ``NaN``.
    """
    return inf_to_null(
        first_match(text, rf"\A{SPACE}*+({_DECIMAL}){SPACE}*+\z").cast("double")
    )


def inf_to_null(number: Column) -> Column:
    """Replace positive and negative infinity with null."""
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def nan_to_null(number: Column | str) -> Column:
    return nanvl(number, lit(None))


def clip(number: Column, low: float, high: float) -> Column:
    """Clip a number to ``[low, high]``.

    Null and NaN return null, whereas ``greatest`` and ``least`` would return a bound.
    """
    return (
        when(number.between(low, high), number)
        .when(number < low, low)
        .when(~isnan(number) & (number > high), high)
    )


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even, using the slow decimal-based ``bround`` only near a tie.

    Equivalent to ``bround`` for numbers of moderate magnitude.
    """
    scaled = number * 10**decimals
    nearest = rint(scaled) + 0.0  # Adding 0.0 normalizes -0.0 to 0.0.
    is_unambiguous = F.abs(scaled - nearest) < 0.499
    return when(is_unambiguous, nearest / 10**decimals).otherwise(
        bround(number, decimals)
    )


def decimal_text(number: Column) -> Column:
    """Format ``number`` as its shortest round-trip decimal with no exponent, e.g. 68.0, 0.0001."""
    text = number.cast("string")
    positional = transform(
        array(_format_shortest_scientific(F.abs(number))), _scientific_to_positional
    )[0]
    sign = when(number < 0, "-").otherwise("")
    return when(text.contains("E"), concat(sign, positional)).otherwise(text)


def _format_shortest_scientific(number: Column) -> Column:
    """Format ``number`` in scientific notation with the fewest digits that round-trip.

    The JVM's default formatting emits extra digits for large numbers.
    """
    precisions = (1, 15, 16, 17)
    candidates = array(
        *(format_string(f"%.{digits - 1}e", number) for digits in precisions)
    )
    lossless = F.filter(candidates, lambda text: text.cast("double") == number)
    return coalesce(get(lossless, 0), lower(number.cast("string")))


def _scientific_to_positional(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    n_int_digits = substring_index(scientific, "e", -1).cast("int") + 1
    n_digits = length(digits)
    return (
        when(
            n_int_digits <= 0,
            concat(lit("0."), repeat(lit("0"), -n_int_digits), digits),
        )
        .when(
            n_int_digits >= n_digits, concat(rpad(digits, n_int_digits, "0"), lit(".0"))
        )
        .otherwise(overlay(digits, lit("."), n_int_digits + 1, lit(0)))
    )
