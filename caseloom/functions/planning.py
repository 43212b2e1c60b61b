"""Optimizer workaround for predicate pushdown that duplicates expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse the column instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do this with the output of a generator.
    """
    return explode(array(value))
