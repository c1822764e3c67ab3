"""Helpers for controlling when expensive expressions are evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    A filter on a generator's output cannot be pushed down, so the value is emitted through ``explode``.
    """
    return F.explode(F.array(expr))
