"""Statistics over short numeric arrays, such as the baseline of one time bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    floor,
    get,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)


def array_mean(values: Column) -> Column:
    """Return the mean, or null for an empty array.

    Summing offsets from the first element keeps the result exact when all values are equal.
    """
    first_value = get(values, 0)
    offset_sum = aggregate(values, lit(0.0), lambda acc, x: acc + (x - first_value))
    return first_value + try_divide(offset_sum, size(values))


def array_sd(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation around ``mean``, or null for fewer than two values."""
    sum_of_squares = aggregate(
        values, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return when(size(values) > 1, sqrt(sum_of_squares / (size(values) - 1)))


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array, or null if it is empty."""
    position = (size(values) - 1) * quantile
    lower = get(values, floor(position).cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return lower + (position - floor(position)) * (upper - lower)
