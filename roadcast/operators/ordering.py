"""Row indexing and lookback operators for ordered series of any length.

A window partitioned by series sends a whole series to one task. These operators avoid that: rows
are indexed using range partitioning, and lookbacks then run in overlapping blocks of bounded size.

An *indexed* DataFrame has `idx`, the zero-based position of a row in its series, and `series_rows`,
the length of that series. `by` lists the columns that identify a series, and `order_by` the columns
that uniquely order its rows.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from roadcast.sources.scratch import materialize

BLOCK_ROWS = 2048


def _range_partition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort into similarly sized range partitions; `_place` is consecutive within each `_range`."""
    sort_cols = [asc_nulls_last(key) for key in keys]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def _summarize_series_ranges(sorted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the first row ID and the row count per series and range partition."""
    return sorted_df.groupBy(*by, "_range").agg(
        F.min("_place").alias("first_place"), count("*").alias("rows")
    )


def with_series_index(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Index the rows of each series by `order_by`, nulls last. `by` columns must not be null."""
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    series_window = Window.partitionBy(*by)
    rows_before = F.sum("rows").over(series_window.orderBy("_range")) - col("rows")
    # One long is a far cheaper join key than several columns. Row ID bounds keep the match exact.
    join_key = xxhash64(*by, "_range")
    range_stats_df = _summarize_series_ranges(sorted_df, by)
    for name in by:
        range_stats_df = range_stats_df.filter(col(name).isNotNull())
    offsets_df = range_stats_df.select(
        join_key.alias("_stretch"),
        col("first_place").alias("_first"),
        (col("first_place") + col("rows") - 1).alias("_last"),
        (rows_before - col("first_place")).alias("_offset"),
        F.sum("rows").over(series_window).alias("series_rows"),
    )
    idx = (col("_place") + col("_offset")).alias("idx")
    in_bounds = col("_place").between(col("_first"), col("_last"))
    # Materialized offsets have a known size, so Spark broadcasts them when they are small enough.
    joined_df = sorted_df.join(
        materialize(offsets_df), (join_key == col("_stretch")) & in_bounds, "left"
    )
    return joined_df.select(*df.columns, idx, "series_rows")


def with_global_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based global row index as `index_col`, sorted by `order_by` with nulls last."""
    sorted_df = _range_partition_and_sort(df, order_by)
    # Collects only one row per shuffle partition, regardless of table size.
    range_stats = _summarize_series_ranges(sorted_df, []).toArrow().sort_by("_range")
    row_counts = range_stats["rows"].to_numpy()
    first_row_ids = range_stats["first_place"].to_numpy()
    offsets = pa.table(
        {
            "_range": range_stats["_range"],
            "_offset": np.cumsum(row_counts) - row_counts - first_row_ids,
        }
    )
    joined_df = sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return joined_df.select(
        *df.columns, (col("_place") + col("_offset")).alias(index_col)
    )


def first_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each series, with their `idx`.

    The limit is first applied per partition, so a whole series is never shuffled to one task. Spark
    does this automatically for small limits.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*by, "_task").orderBy(*order_by)
        )
        ranked_df = df.withColumn("_task", spark_partition_id()).withColumn(
            "idx", local_rank
        )
        df = ranked_df.filter(col("idx") <= limit).drop("_task")
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    head_df = df.withColumn("idx", rank).filter(col("idx") <= limit)
    return head_df.withColumn("idx", col("idx") - 1)


def last_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the last `limit` rows of each series, reindexed as a standalone series."""
    tail_df = first_rows(df, by, [desc(name) for name in order_by], limit)
    row_count = count("*").over(Window.partitionBy(*by))
    return tail_df.withColumns(
        {"idx": row_count - 1 - col("idx"), "series_rows": row_count}
    )


def last_rows_if_enough(indexed_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the last `num_rows` rows of each series, reindexed from 0. Drop shorter series."""
    start_idx = col("series_rows") - num_rows
    tail_df = indexed_df.filter((start_idx >= 0) & (col("idx") >= start_idx))
    return tail_df.withColumns(
        {"idx": col("idx") - start_idx, "series_rows": lit(num_rows)}
    )


def split_into_overlapping_blocks(
    indexed_df: DataFrame, overlap: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Split series into blocks, each prefixed with copies of the preceding `overlap` rows.

    Adds `block`, and `is_context` to flag the copied rows.
    """
    source_block = floor(col("idx") / block_rows)
    last_block = floor(least(col("idx") + overlap, col("series_rows") - 1) / block_rows)
    exploded_df = indexed_df.withColumn(
        "block", explode(sequence(source_block, last_block))
    )
    return exploded_df.withColumn("is_context", col("block") != source_block)


def block_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over each block from `split_into_overlapping_blocks`, ordered by `idx`."""
    return Window.partitionBy(*by, "block").orderBy("idx")


def with_previous(
    indexed_df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    lag: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the struct `previous` with the values of `columns` from `lag` rows earlier.

    Rows without such a predecessor are dropped.
    """
    previous = F.lag(struct(*columns), lag).over(block_window(by))
    lagged_df = split_into_overlapping_blocks(indexed_df, lag, block_rows).withColumn(
        "previous", previous
    )
    filtered_df = lagged_df.filter(~col("is_context") & col("previous").isNotNull())
    return filtered_df.drop("block", "is_context")


def with_earlier_minimum(
    df: DataFrame,
    by: Sequence[str],
    position_col: str,
    value_col: str,
    block_span: int = 65_536,
) -> DataFrame:
    """Add `earlier_minimum`, the minimum of `value_col` over all preceding rows in the series.

    Rows are ordered by `position_col`, an integer that is unique within a series and may have gaps.
    The running minimum is computed within blocks of positions and, separately, across block minima.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    blocks_df = df.withColumn("block", floor(col(position_col) / block_span))
    block_min_df = blocks_df.groupBy(*by, "block").agg(
        F.min(value_col).alias("carried")
    )
    cross_block_window = (
        Window.partitionBy(*by).orderBy("block").rowsBetween(*preceding_frame)
    )
    prefix_min_df = block_min_df.withColumn(
        "carried", F.min("carried").over(cross_block_window)
    )
    in_block_window = (
        Window.partitionBy(*by, "block")
        .orderBy(position_col)
        .rowsBetween(*preceding_frame)
    )
    earlier_min = least(F.min(value_col).over(in_block_window), "carried").alias(
        "earlier_minimum"
    )
    return blocks_df.join(prefix_min_df, [*by, "block"]).select(
        *df.columns, earlier_min
    )


def with_running_totals(
    materialized_df: DataFrame,
    by: Sequence[str],
    block_col: str,
    order_col: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running total per series, including the current row, for each entry in `totals`.

    Each series must be split into blocks of bounded size, ordered by `block_col` and then by
    `order_col`. Running totals are computed within blocks and, separately, across block totals.
    `materialized_df` is read twice.
    """
    block_keys = [*by, block_col]
    cross_block_window = Window.partitionBy(*by).orderBy(block_col)
    block_totals_df = materialized_df.groupBy(*block_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    prefix_sums = [
        (F.sum(name).over(cross_block_window) - col(name)).alias(name)
        for name in totals
    ]
    offsets_df = materialize(
        block_totals_df.select(*block_keys, struct(*prefix_sums).alias("_carried"))
    )
    in_block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(value).over(in_block_window) + col("_carried")[name]
        for name, value in totals.items()
    }
    return (
        materialized_df.join(offsets_df, block_keys)
        .withColumns(running_totals)
        .drop("_carried")
    )


def cumulative_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Apply `with_running_totals` to series of any length, sorted ascending by `order_by`."""
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    return with_running_totals(sorted_df, by, "_range", "_place", totals).drop(
        "_range", "_place"
    )
