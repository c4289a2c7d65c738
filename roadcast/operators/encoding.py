"""One-hot and label encoding, with categories always in Unicode code point order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_repeat,
    col,
    explode,
    lit,
    when,
)

from roadcast.operators.joins import lookup_join
from roadcast.operators.ordering import with_global_index


def one_hot(index: Column, size: int) -> Column:
    """Return a one-hot array of length `size`, or all zeros if `index` is null or out of range."""
    encoded = array_insert(array_repeat(lit(0), max(size - 1, 0)), index + 1, 1)
    return when(index.between(0, size - 1), encoded).otherwise(
        array_repeat(lit(0), size)
    )


def build_label_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value as `label` with a 0-based `code`, at any cardinality."""
    labels_df = df.select(
        explode(array_compact(array(column))).alias("label")
    ).distinct()
    return with_global_index(labels_df, ["label"], "code").withColumn(
        "code", col("code").cast("int")
    )


def encode_labels(
    df: DataFrame, dictionary_df: DataFrame, label_col: str, code_col: str
) -> DataFrame:
    """Add `code_col` by looking up `label_col` in a dictionary; unknown labels map to null."""
    return lookup_join(
        df,
        dictionary_df.withColumnsRenamed({"label": label_col, "code": code_col}),
        [label_col],
    )


def decode_labels(
    df: DataFrame, dictionary_df: DataFrame, code_col: str, label_col: str
) -> DataFrame:
    """Add `label_col` by looking up `code_col` in a dictionary; unknown codes map to null."""
    return lookup_join(
        df,
        dictionary_df.withColumnsRenamed({"label": label_col, "code": code_col}),
        [code_col],
    )
