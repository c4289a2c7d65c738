"""Tests that block-based series operators match plain window functions for any block boundaries."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    lag,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    spark_partition_id,
)

from roadcast.jobs import slot_features
from roadcast.operators import ordering
from roadcast.operators.samples import SamplingSettings, leading_row_count, with_history
from roadcast.plans import slots
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    spark_setting,
    write_table,
)

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="module")
def rows(spark):
    """Return series of 1, 3, 40 and 300 rows in which most time values are tied or null."""
    rng = Random(1)
    stations = [1] * 300 + [2] * 40 + [3] * 3 + [4]
    records = [
        (station, rng.choice([None, 5, 5, rng.randrange(99)]), line_no, rng.random())
        for line_no, station in enumerate(rng.sample(stations, len(stations)))
    ]
    return spark.createDataFrame(
        records, "station int, time int, line int, value double"
    )


@pytest.fixture(scope="module")
def numbered(spark, rows):
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, False):
        return ordering.with_series_index(rows, ["station"], ["time", "line"])


def ordered_window(*partition_cols):
    return Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("time"), "line")


def test_series_index_matches_row_number_across_range_partitions(rows, numbered):
    expected_cols = {
        "idx": row_number().over(ordered_window("station")) - 1,
        "series_rows": count("*").over(Window.partitionBy("station")),
    }
    assert_same_rows(numbered, rows.withColumns(expected_cols))


def test_long_series_is_split_across_partitions(numbered):
    sizes = (
        numbered.filter("station = 1").groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in sizes) <= 150


def test_global_index_matches_row_number_across_range_partitions(spark, rows):
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, False):
        actual_df = ordering.with_global_index(rows, ["time", "line"], "place")
    assert_same_rows(
        actual_df, rows.withColumn("place", row_number().over(ordered_window()) - 1)
    )


@pytest.mark.parametrize(("steps", "block_rows"), [(1, 7), (7, 7), (20, 3)])
def test_with_previous_matches_lag_across_block_boundaries(numbered, steps, block_rows):
    actual_df = ordering.with_previous(
        numbered, ["station"], ["value"], steps, block_rows
    )
    expected_df = numbered.select(
        "line", lag("value", steps).over(ordered_window("station")).alias("value")
    )
    assert_same_rows(actual_df.select("line", "previous.value"), expected_df.dropna())


@pytest.mark.parametrize("block_rows", [4, 50])
def test_history_windows_span_block_boundaries(numbered, block_rows):
    history = collect_list("value").over(ordered_window("station").rowsBetween(-6, -1))
    actual_df = with_history(numbered, ["station"], "value", 6, block_rows)
    assert_same_rows(actual_df, numbered.withColumn("x", history))


def test_minimum_of_preceding_rows_spans_block_boundaries(rows):
    window = (
        Window.partitionBy("station")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = ordering.with_earlier_minimum(
        rows, ["station"], "line", "value", block_span=9
    )
    assert_same_rows(
        actual_df, rows.withColumn("earlier_minimum", F.min("value").over(window))
    )


def test_last_rows_applies_limit_before_shuffle(rows):
    assert "row_number(), 5, Partial" in get_physical_plan(
        ordering.last_rows(rows, ["station"], ["line"], 5)
    )


def test_leading_row_count_avoids_floating_point_error(spark):
    assert (
        spark.range(100, 101).select(leading_row_count(col("id"), 0.29)).first()[0]
        == 29
    )


def test_sampling_settings_reject_train_fraction_of_one():
    with pytest.raises(ValueError, match="fraction"):
        SamplingSettings(train_fraction=1.0)


def test_high_cardinality_one_hot_encoding_uses_single_join(spark, tmp_path):
    rows = [
        (n, 1, "1/1/2022", "0:00", 70.0, 80.0, 30.0, f"c{n:05}", slots.DAY, 0, 0, 0, 0)
        for n in range(12_000)
    ]
    data_dir = write_table(tmp_path, "training_slots", rows)
    encoded_df = slot_features.condition_one_hot(spark, data_dir).filter(
        "slot_id IN (0, 1, 11999)"
    )
    assert get_physical_plan(encoded_df).count("Join") == 1
    assert [
        (len(row[1]), np.flatnonzero(row[1]).tolist(), row[2])
        for row in to_sorted_rows(encoded_df)
    ] == [
        (11_999, [], None),
        (11_999, [0], "cond_c00001"),
        (11_999, [11_998], "cond_c11999"),
    ]
    sample = (
        slot_features.accident_feature_matrix(spark, data_dir)
        .filter("slot_id = 5000")
        .first()
    )
    assert (len(sample.features), np.flatnonzero(sample.features).tolist()) == (
        7 + 11_999,
        [7 + 4999],
    )


def test_large_limit_is_applied_per_partition_first(spark):
    limited_df = ordering.first_rows(
        spark.range(9000).withColumn("station", lit(1)), ["station"], ["id"], 1200
    )
    assert get_physical_plan(limited_df).count("Window [") == 2
    assert to_sorted_rows(limited_df) == [(n, 1, n) for n in range(1200)]


def test_cumulative_sums_span_range_partitions(spark):
    df = spark.range(500).withColumn("station", least(col("id") % 5, lit(1)))
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, False):
        actual_df = ordering.cumulative_sums(
            df, ["station"], ["id"], {"total": col("id")}
        )
    expected_total = F.sum("id").over(Window.partitionBy("station").orderBy("id"))
    assert_same_rows(
        actual_df, df.select("station", "id", expected_total.alias("total"))
    )


def test_offsets_are_joined_on_single_bigint_key(spark):
    df = spark.range(50).select((col("id") % 3).cast("string").alias("name"), "id")
    indexed_df = ordering.with_series_index(df, ["name"], ["id"])
    assert re.search(
        r"BroadcastMode\(List\(input\[0, bigint, \w+\]\)", get_physical_plan(indexed_df)
    )


def test_series_index_is_correct_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: pmod(F.hash(*cols), lit(2)))
    df = spark.range(200).select(nullif(col("id") % 10, lit(0)).alias("series"), "id")
    indexed_df = ordering.with_series_index(df, ["series"], ["id"])
    assert sorted(indexed_df.select("id", "idx", "series_rows").collect()) == [
        (n, n // 10, 20) if n % 10 else (n, None, None) for n in range(200)
    ]
