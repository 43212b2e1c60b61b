"""Literal expressions. Collections are built as SQL because ``F.lit`` calls the JVM per element."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_double(number: float) -> str:
    """Render a double as SQL without losing precision. Infinities are supported."""
    return f"CAST('{float(number)!r}' AS DOUBLE)"


def _sql_scalar(value: str | int | float) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return sql_double(value) if isinstance(value, float) else str(value)


def constant_array(values: Sequence) -> Column:
    return expr(f"array({', '.join(map(_sql_scalar, values))})")


def constant_map(mapping: Mapping) -> Column:
    items = (_sql_scalar(item) for entry in mapping.items() for item in entry)
    return expr(f"map({', '.join(items)})")
