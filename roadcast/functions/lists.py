"""Helpers for building array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, when


def conditional_array(entries: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of the values from the (condition, value) pairs whose condition is true.

    Unlike `array_compact`, this keeps the conditions eligible for codegen.
    """
    return concat(
        *[
            when(condition, array(value)).otherwise(array())
            for condition, value in entries
        ]
    )
