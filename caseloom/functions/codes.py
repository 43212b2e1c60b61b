"""Map the codes used in report extracts to standard units and labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, try_element_at, upper

from caseloom.functions.literals import constant_array, constant_map
from caseloom.functions.numbers import parse_decimal
from caseloom.functions.text import strip_if_padded
from caseloom.vocabulary import MILD, MODERATE, ROUTES, SEVERE, SEVERITIES, UNKNOWN

# Conversion factors to years and kilograms. Unrecognized units use a factor of 1.
YEARS_PER_UNIT = {
    "YR": 1.0,
    "DEC": 10.0,
    "MON": 1 / 12,
    "WK": 1 / 52,
    "DY": 1 / 365,
    "HR": 1 / 8760,
}
KILOGRAMS_PER_UNIT = {"KG": 1.0, "LBS": 0.453592}

# Sex codes: male, female, unknown, not specified.
SEX_TO_GENDER = {"M": "Male", "F": "Female", "UNK": UNKNOWN, "NS": UNKNOWN}

# Outcome codes: death, life-threatening, hospitalization, disability, congenital anomaly, other,
# required intervention.
OUTCOME_TO_SEVERITY = {
    "DE": SEVERE,
    "LT": SEVERE,
    "HO": SEVERE,
    "DS": MODERATE,
    "CA": MODERATE,
    "OT": MILD,
    "RI": MILD,
}
SEVERE_OUTCOMES = tuple(
    code for code, level in OUTCOME_TO_SEVERITY.items() if level == SEVERE
)

CODE_TO_ROUTE = {route.upper(): route for route in ROUTES if route != UNKNOWN}


def lookup(key: Column, mapping: Mapping, default: object = None) -> Column:
    """Return ``mapping[key]``, or ``default`` if the key is null or missing."""
    return coalesce(try_element_at(constant_map(mapping), key), lit(default))


def index_of(text: Column, names: Sequence[str], default: int | None = None) -> Column:
    """Return the zero-based index of ``text`` in ``names`` (exact match), or ``default``."""
    return lookup(text, {name: index for index, name in enumerate(names)}, default)


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a code for comparison."""
    return upper(strip_if_padded(text))


def age_in_years(age: Column, unit: Column) -> Column:
    return parse_decimal(age) * lookup(normalize_code(unit), YEARS_PER_UNIT, 1.0)


def weight_in_kilograms(weight: Column, unit: Column) -> Column:
    return parse_decimal(weight) * lookup(normalize_code(unit), KILOGRAMS_PER_UNIT, 1.0)


def gender_of(sex: Column) -> Column:
    return lookup(sex, SEX_TO_GENDER, UNKNOWN)


def standard_route(route: Column) -> Column:
    return lookup(normalize_code(route), CODE_TO_ROUTE, UNKNOWN)


def outcome_severity(outcome: Column) -> Column:
    """Map an outcome code to a severity code by exact match, defaulting to Mild."""
    return lookup(outcome, OUTCOME_TO_SEVERITY, MILD)


def severity_code(name: Column) -> Column:
    """Encode Mild, Moderate and Severe as 0, 1 and 2; null if there is no exact match."""
    return index_of(name, SEVERITIES)


def severity_name(code: Column) -> Column:
    return get(constant_array(SEVERITIES), code)
