"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from roadcast.operators.rows import unique_column_name

# A set of this many 64-bit keys takes about 50 MB as a hash table.
BROADCAST_KEYS = 1_000_000


def text_or_empty(text: Column | str) -> Column:
    """Convert null text to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` uses it inside a loop over an array."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names.

    The struct is passed through `explode` so that the optimiser cannot inline its expensive
    expression into each field or into a downstream filter.
    """
    temp_name = unique_column_name(df.columns, "record")
    exploded_df = df.withColumn(temp_name, explode(array(struct_col)))
    fields = exploded_df.schema[temp_name].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join to a materialised column of 64-bit keys, broadcasting it only if small."""
    key_name = unique_column_name(df.columns, "wanted_key")
    lookup_df = keys_df.toDF(key_name)
    if keys_df.count() <= BROADCAST_KEYS:
        lookup_df = broadcast(lookup_df)
    return df.join(lookup_df, key == col(key_name), how)


def wrap_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a struct of the full row, which passes through operators unchanged."""
    return df.select(struct("*").alias("carried_row"), *columns)


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows wrapped by `wrap_rows`."""
    return df.select("carried_row.*")
