import math
import random
import struct
import sys
from decimal import Decimal

import pytest

from caseloom.functions import codes, numbers, text
from tests.support import evaluate_column_function


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }
    assert set(text.WHITESPACE) == expected


def test_name_normalization_trims_and_lowercases(spark):
    names = [f"{text.WHITESPACE}É b{text.WHITESPACE}", text.WHITESPACE, "", None]
    assert evaluate_column_function(spark, text.comparable_name, names) == [
        "é b",
        "",
        "",
        None,
    ]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {
        "68": 68.0,
        "\xa0-4\t": -4.0,
        "+.5": 0.5,
        "5.": 5.0,
        "6.5E1": 65.0,
        "1e-999": 0.0,
    }
    invalid = [
        "7d",
        "1f",
        "inf",
        "NaN",
        "61,5",
        "0x1p3",
        "1e999",
        "1e",
        ".",
        "",
        "1 2",
        "٣",
        None,
    ]
    actual = evaluate_column_function(spark, numbers.parse_decimal, [*valid, *invalid])
    assert actual == [*valid.values(), *(None for _ in invalid)]


def test_clip_returns_null_for_null_and_nan(spark):
    values = [-3.0, math.inf, 7.0, None, math.nan]
    actual = evaluate_column_function(
        spark, lambda x: numbers.clip(x, 0.0, 120.0), values, "double"
    )
    assert actual == [0.0, 120.0, 7.0, None, None]


def test_round_half_even_matches_decimal_rounding(spark):
    rng = random.Random(3)
    values = [n / 200_000 for n in range(3000)] + [rng.random() for _ in range(3000)]
    expected = [float(round(Decimal(repr(value)), 4)) for value in values]
    assert (
        evaluate_column_function(
            spark, lambda x: numbers.round_half_even(x, 4), values, "double"
        )
        == expected
    )


def test_decimal_text_is_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    ages = [
        n * factor for factor in codes.YEARS_PER_UNIT.values() for n in range(-20, 1000)
    ]
    small_values = [rng.random() * 10 ** -rng.randrange(3, 12) for _ in range(2000)]
    values = [
        *ages,
        *small_values,
        -0.0,
        1e7,
        12345678.5,
        2e23,
        1e23,
        2.82879384806159e17,
        5e-324,
        1e308,
    ]
    fixed_point = [format(Decimal(repr(value)), "f") for value in values]
    expected = [digits if "." in digits else f"{digits}.0" for digits in fixed_point]
    assert (
        evaluate_column_function(spark, numbers.decimal_text, values, "double")
        == expected
    )


def test_decimal_text_round_trips_random_doubles(spark):
    rng = random.Random(2)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000))
    values = [value for value in random_doubles if value == value]
    assert (
        list(
            map(
                float,
                evaluate_column_function(spark, numbers.decimal_text, values, "double"),
            )
        )
        == values
    )


def test_ages_are_converted_to_years(spark):
    raw_ages = [
        ("68", "YR"),
        ("6", "DEC"),
        ("18", "MON"),
        ("52", "WK"),
        ("365", "DY"),
        ("8760", " hr "),
    ]
    raw_ages += [("40", None), ("40", "XX"), ("abc", "YR")]
    expected = [68, 60, 1.5, 1, 1, 1, 40, 40, None]
    assert evaluate_column_function(
        spark, codes.age_in_years, raw_ages
    ) == pytest.approx(expected)


def test_only_pounds_are_converted_to_kilograms(spark):
    raw_weights = [
        ("150", "LBS"),
        ("70", "KG"),
        ("5000", "GMS"),
        ("60", None),
        ("x", "LBS"),
    ]
    expected = [68.0388, 70, 5000, 60, None]
    assert evaluate_column_function(
        spark, codes.weight_in_kilograms, raw_weights
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("translate", "expected"),
    [
        (
            codes.gender_of,
            {"M": "Male", "F": "Female", "NS": "Unknown", "m": "Unknown"},
        ),
        (
            codes.standard_route,
            {" Oral ": "Oral", "topical": "Topical", "IV": "Unknown"},
        ),
        (
            codes.outcome_severity,
            {"DE": 2, "LT": 2, "HO": 2, "DS": 1, "CA": 1, "de": 0, None: 0},
        ),
        (
            codes.severity_code,
            {"Mild": 0, "Moderate": 1, "Severe": 2, "severe": None, None: None},
        ),
    ],
)
def test_code_mappings(spark, translate, expected):
    assert evaluate_column_function(spark, translate, list(expected)) == list(
        expected.values()
    )
