"""Numeric helpers that handle edge cases differently from Spark's defaults."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def total(column: Column | str) -> Column:
    """Sum the non-null values of a column, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", dividend, divisor)
