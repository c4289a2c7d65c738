"""Tests that rows per task stay bounded as a table grows. All readings are synthetic."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from roadcast.jobs import weather
from roadcast.sources import tables
from tests.support import assert_same_rows, get_expected_result, reading, write_table

TASK_ROWS, ROWS = 100, 1600


@pytest.fixture
def many_readings(tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", TASK_ROWS, raising=False)
    start = datetime(2024, 1, 1)
    corrected_at = datetime(2024, 2, 1)
    readings = [
        reading(n, 1, start + timedelta(minutes=n), n % 90 or "--", 80, 30, "Fair")
        for n in range(ROWS)
    ]
    corrections = [(ROWS + row[0], *row[1:-1], corrected_at) for row in readings[:10]]
    data_dir = tmp_path / "data"
    rows = readings + readings[:20] + corrections
    for name in tables.SCHEMAS:
        write_table(data_dir, name, [])
    # Write one file per core to mimic the scan parallelism of a large table.
    for part in range(4):
        write_table(data_dir, "weather_readings", rows[part::4], f"part-{part}")
    return str(data_dir)


def test_partition_settings_only_increase_and_are_restored_on_exit(spark):
    def get_partition_settings():
        keys = "spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"
        return [spark.conf.get(key) for key in keys]

    original_settings = get_partition_settings()
    with tables.tasks_sized_for(spark.range(5)):
        assert get_partition_settings() == original_settings
    with pytest.raises(InterruptedError), tables.tasks_sized_for(
        spark.range(9 * tables.TASK_ROWS)
    ):
        assert get_partition_settings() == ["9", "9"]
        raise InterruptedError
    assert get_partition_settings() == original_settings


def test_upsert_keeps_partition_sizes_bounded(spark, many_readings):
    merged_df = weather.weather_upsert(spark, many_readings)
    assert_same_rows(merged_df, get_expected_result("weather_upsert", many_readings))
    sizes = merged_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in sizes) < 2 * TASK_ROWS


def test_validation_keeps_partition_sizes_bounded(spark, many_readings, tmp_path):
    errors_df = weather.weather_strict_validation(spark, many_readings, str(tmp_path))
    assert_same_rows(
        errors_df, get_expected_result("weather_strict_validation", many_readings)
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in (tmp_path / "clean").rglob("part-*")
    ]
    assert sum(row_counts) == ROWS + 10 - errors_df.count()
    assert max(row_counts) < 2 * TASK_ROWS
