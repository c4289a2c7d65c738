"""Skew-resistant joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadcast.operators.rows import (
    drop_missing,
    cpu_bound_task_count,
    unique_column_name,
)
from roadcast.sources.scratch import materialize

HOT_KEY_SHARE = 0.005
# Salts are hash-partitioned, so even a few tasks need many salts to be evenly loaded.
MIN_SALTS = 128


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Compare the size of a stored table with `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        size_bytes <= materialized_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting maps and variants to strings as Spark cannot hash them directly."""
    columns = [
        df[name].cast("string") if "map<" in dtype or "variant" in dtype else df[name]
        for name, dtype in df.dtypes
    ]
    return xxhash64(*columns)


def _with_round_robin_index(df: DataFrame) -> DataFrame:
    """Append a sequential index within each partition, numbering duplicate rows consecutively.

    Sorting first keeps the index deterministic across task retries, regardless of input order.
    """
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return renamed_df.sortWithinPartitions(_row_hash(renamed_df)).select(
        "*", monotonically_increasing_id()
    )


def salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Shuffle join, salting hot keys to spread their rows, even duplicates, across all tasks.

    A single shuffle-free pass finds at most 1 / `HOT_KEY_SHARE` hot keys, and only their rows in
    `lookup_df` are replicated. The join keys must have the same types on both sides, and `how` must
    not keep unmatched rows of `lookup_df`.
    """
    key_hash = xxhash64(*on)
    num_salts = max(cpu_bound_task_count(facts_df.sparkSession), MIN_SALTS)
    is_hot = key_hash.isin(
        facts_df.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_replicas = when(is_hot, num_salts).otherwise(1).cast("long")
    salt_col = unique_column_name([*facts_df.columns, *lookup_df.columns], "salt")
    salted_df = (
        _with_round_robin_index(facts_df)
        .toDF(*facts_df.columns, salt_col)
        .withColumn(salt_col, pmod(salt_col, num_replicas))
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_replicas - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    `lookup_df` must be read from files, at most filtered or deduplicated, so that its size
    statistic is a measured upper bound rather than an estimate.
    """
    if fits_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), list(on), how)
    return salted_join(facts_df, lookup_df, on, how)


def asof_join(
    events_df: DataFrame,
    observations_df: DataFrame,
    by: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Add the struct `match`: the latest observation at or before each event, within `tolerance`.

    Both DataFrames need a timestamp `ts` in whole seconds, unique per series in the observations.
    Distinct event timestamps are unioned with the observations and partitioned by day, which avoids
    a range join and bounds each window partition by the number of seconds in a day.
    """
    ts = col("ts")
    value_cols = [name for name in observations_df.columns if name not in by]
    covered_days = sequence(ts.cast("date"), (ts + tolerance).cast("date"))
    candidates_df = observations_df.select(
        *by,
        "ts",
        explode(covered_days).alias("day"),
        struct(*value_cols).alias("offer"),
    )
    event_times_df = drop_missing(events_df.select(*by, "ts"), [*by, "ts"]).distinct()
    event_keys_df = event_times_df.withColumn("day", ts.cast("date"))

    is_event = col("offer").isNull()
    day_window = Window.partitionBy(*by, "day").orderBy("ts", is_event)
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matches_df = (
        candidates_df.unionByName(event_keys_df, allowMissingColumns=True)
        .withColumn("match", last("offer", ignorenulls=True).over(running_window))
        .filter(is_event & (ts - tolerance <= col("match.ts")))
        .select(*by, "ts", "match")
    )
    return lookup_join(events_df, materialize(matches_df), [*by, "ts"])
