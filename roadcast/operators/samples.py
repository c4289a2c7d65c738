"""Build sequence model samples from indexed series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from roadcast.operators.ordering import (
    BLOCK_ROWS,
    block_window,
    last_rows_if_enough,
    split_into_overlapping_blocks,
)

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for sequence length, train/test split and batching.

    Every row with `sequence_length` predecessors is a sample. The earliest `train_fraction` of a
    series' samples form the training set and the rest the test set. Each split is divided into
    consecutive batches of `batch_size`.
    """

    sequence_length: int = 24
    train_fraction: float = 0.8
    batch_size: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.batch_size) < 1
            or not 0 < self.train_fraction < 1
        ):
            raise ValueError(
                f"Sizes must be positive and the fraction between 0 and 1: {self}"
            )

    def first_test_idx(self) -> Column:
        """Return the index of the first test sample in each row's series."""
        num_samples = greatest(col("series_rows") - self.sequence_length, lit(0))
        return self.sequence_length + leading_row_count(
            num_samples, self.train_fraction
        )

    def test_rows(self, indexed_df: DataFrame, context: int = 0) -> DataFrame:
        """Return the test samples and the `context` rows immediately before them."""
        return indexed_df.filter(col("idx") >= self.first_test_idx() - context)

    def label(self, indexed_df: DataFrame) -> DataFrame:
        """Filter to sample rows and add `sample_no`, `split_name` and `batch_no`."""
        idx = col("idx")
        test_start = self.first_test_idx()
        split_start = when(idx < test_start, self.sequence_length).otherwise(test_start)
        return indexed_df.filter(idx >= self.sequence_length).withColumns(
            {
                "sample_no": idx - self.sequence_length,
                "split_name": when(idx < test_start, TRAIN).otherwise(TEST),
                "batch_no": floor((idx - split_start) / self.batch_size),
            }
        )


def leading_row_count(total_rows: Column, fraction: float) -> Column:
    """Count the rows in the first `fraction` of a series, using exact decimal arithmetic."""
    return floor(total_rows * lit(fraction).cast("decimal(10, 9)")).cast("long")


def with_history(
    indexed_df: DataFrame,
    by: Sequence[str],
    vector_col: str,
    length: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `x`, the `vector_col` values of up to `length` preceding rows, oldest first."""
    history = collect_list(vector_col).over(block_window(by).rowsBetween(-length, -1))
    history_df = split_into_overlapping_blocks(
        indexed_df, length, block_rows
    ).withColumn("x", history)
    return history_df.filter(~col("is_context")).drop("block", "is_context")


def last_window(
    indexed_df: DataFrame, by: Sequence[str], vector: Column, length: int
) -> DataFrame:
    """Collect the last `length` vectors of each series into `x`, oldest first.

    Shorter series are dropped. `first_ts` and `last_ts` are the earliest and latest timestamps of
    the collected rows.
    """
    sorted_structs = sort_array(collect_list(struct("idx", vector.alias("vector"))))
    return (
        last_rows_if_enough(indexed_df, length)
        .groupBy(*by)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            sorted_structs.vector.alias("x"),
        )
    )
