"""Helper functions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Inside a lambda or a CASE branch, Spark re-evaluates an expression each time it is referenced.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def lower_median_of(values: Column) -> Column:
    """Return the ceil(n/2)-th smallest element of an array with no nulls, or null if empty."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))
