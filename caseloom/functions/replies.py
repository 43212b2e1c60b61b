"""Validate and parse JSON responses from an LLM. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    rint,
    substr,
    transform,
    when,
    xxhash64,
)

from caseloom.functions.numbers import inf_to_null, parse_decimal
from caseloom.functions.text import strip
from caseloom.vocabulary import NOTE_FIELDS

OK = "ok"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ``from_json`` returns the same text for the string "5" and the number 5. To distinguish them,
# every JSON string, including keys, is prefixed with this marker before parsing.
_STRING_MARKER = "~"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def clean_reply(reply: Column | str) -> Column:
    """Strip code fences, trailing backticks and surrounding whitespace from a response."""
    stripped = strip(regexp_replace(reply, "```(?:json)?", ""))
    return strip(regexp_replace(stripped, r"`+\z", ""))


def get_response_status(http_status: Column, content: Column) -> Column:
    """Return ``ok`` for a successful call with a non-empty JSON object, else the failure reason."""
    return (
        when(http_status.isNull(), "no_response")
        .when(http_status >= 400, "http_error")
        .when(content.isNull(), "no_content")
        .when(~_is_single_json_value(content), "bad_json")
        .when(~content.startswith("{"), "not_object")
        .when(~content.contains('"'), "empty_object")
        .otherwise(OK)
    )


def parse_json_object(content: Column) -> Column:
    """Parse a cleaned response into the note field struct used by ``extract_response_fields``."""
    marked_json = regexp_replace(content, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    schema = ", ".join(f"`{_STRING_MARKER}{name}` string" for name in NOTE_FIELDS)
    return from_json(marked_json, schema, _STRICT_JSON_OPTIONS)


def extract_response_fields(parsed: Column) -> dict[str, Column]:
    """Extract the typed note fields. A type mismatch sets only the affected field to null."""
    parsers = {
        "double": _parse_double,
        "int": _parse_int,
        "string": _parse_string,
        "array<string>": _parse_string_array,
    }
    return {
        name: parsers[dtype](parsed[_STRING_MARKER + name])
        for name, dtype in NOTE_FIELDS.items()
    }


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` is exactly one valid JSON value.

    Spark ignores anything after the first value, so the text is wrapped in an array with a sentinel
    that must parse as the second element. The sentinel is the text's own hash, which in practice
    cannot appear in the text.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1).eqNullSafe(
        sentinel
    )


def _parse_string(value: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def _parse_double(value: Column) -> Column:
    is_json_number = F.ascii(value) <= ord("9")
    return (
        when(is_json_number, inf_to_null(value.try_cast("double")))
        .when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .otherwise(parse_decimal(_parse_string(value)))
    )


def _parse_int(value: Column) -> Column:
    number = _parse_double(value)
    return when(number == rint(number), number.try_cast("int"))


def _parse_string_array(value: Column) -> Column:
    elements = from_json(when(value.startswith("["), value), "array<string>")
    return F.filter(transform(elements, _parse_string), isnotnull)
