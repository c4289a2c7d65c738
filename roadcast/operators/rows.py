"""Helpers for filtering, deduplicating, aggregating and distributing rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, max_by, struct


def cpu_bound_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work.

    Adaptive query execution sizes partitions by bytes and would run such work on only a few cores.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def unique_column_name(columns: Sequence[str], name: str) -> str:
    """Return a temporary column name that does not collide with any of `columns`."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def compute_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent Spark from inlining expensive expressions into later filters and join conditions.

    The columns pass through a single-row generator, which blocks predicate pushdown on them.
    Column pruning and predicate pushdown still apply to the other columns.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(df.columns)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given parsed columns, parsing them only once."""
    return compute_once(df, columns).dropna(subset=list(columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` value.

    Uses an aggregation, so the versions of a hot key are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(df.columns)


def with_subtotals(
    aggregated_df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Roll up rows already aggregated by `keys` to each prefix of the keys.

    `depth` is the number of grouping keys for a row. Unlike `rollup`, this returns a grand total
    even for empty input, and does not replicate the raw rows.
    """
    level_dfs = [
        aggregated_df.groupBy(*keys[:depth])
        .agg(*measures)
        .withColumn("depth", lit(depth))
        for depth in range(len(keys), -1, -1)
    ]
    return reduce(
        lambda acc, level_df: acc.unionByName(level_df, allowMissingColumns=True),
        level_dfs,
    )


def explode_labeled_rows(
    label_col: str, values_by_label: dict[str, dict[str, Column]]
) -> Column:
    """Generate one row per entry, with its label in `label_col` followed by its named values."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *[value.alias(name) for name, value in values.items()]
        )
        for label, values in values_by_label.items()
    ]
    return inline(array(*structs))
