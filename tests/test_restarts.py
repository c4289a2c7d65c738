"""Tests for failure recovery and idempotency when jobs are interrupted, resumed or rerun."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit

from roadcast.jobs import pages, roads, weather
from roadcast.sources import files, snapshots
from roadcast.sources.scratch import materialize, stores_only_result
from roadcast.sources.snapshots import MergeTable, Partitioning, SnapshotTable
from tests.awkward import START, make_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    get_expected_result,
    to_sorted_rows,
    spark_setting,
    write_table,
)


def page(page_id, day, temperature):
    html = f"<table><tr><td>1:00</td>{f'<td>{temperature}</td>' * 9}</tr></table>"
    return page_id, 1, day, START, html if temperature else None


def read_temperatures(output_dir):
    return sorted(row["temperature_F"] for row in read_csv_rows(output_dir / "lines"))


def test_extraction_skips_completed_days_and_retries_failed_days(spark, tmp_path):
    january, march, july = (date(2024, month, 1) for month in (1, 3, 7))
    data_dir = write_table(
        tmp_path,
        "weather_pages",
        [page(1, january, 70), page(2, march, None), page(3, july, 72)],
    )
    pages.weather_scrape_to_csv(spark, data_dir, data_dir, last_day=date(2024, 6, 30))
    assert read_temperatures(tmp_path) == ["70"]

    # Simulate the partial output left by a crash during the second batch.
    partial_file = tmp_path / "lines" / "batch=1" / "station_id=1" / "part-0.csv"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("date,time,temperature_F\n7/1/2024,1:00,7")
    (tmp_path / "lines" / "batch=1" / "_ledger" / "days").mkdir(parents=True)
    write_table(
        data_dir,
        "weather_pages",
        [page(4, january, 99), page(5, march, 71)],
        "refetched",
    )
    pages.weather_scrape_to_csv(spark, data_dir, data_dir, resume=True)
    assert read_temperatures(tmp_path) == ["70", "71", "72"]

    files_before = set(tmp_path.rglob("*.csv"))
    assert pages.weather_scrape_to_csv(spark, data_dir, data_dir, resume=True).isEmpty()
    assert set(tmp_path.rglob("*.csv")) == files_before

    pages.weather_scrape_to_csv(spark, data_dir, data_dir, last_day=march)
    assert read_temperatures(tmp_path) == ["71", "99"]


def test_saved_highways_are_reused_only_if_complete(
    spark, awkward_data, empty_data, tmp_path
):
    partial_file = tmp_path / "highways.geojson" / "part-0.txt"
    partial_file.parent.mkdir()
    partial_file.write_text('{"type": "Feat')
    expected = get_expected_result("road_network_build", awkward_data)
    assert len(expected)
    assert_same_rows(
        roads.road_network_build(spark, awkward_data, str(tmp_path)), expected
    )
    assert_same_rows(
        roads.road_network_build(spark, empty_data, str(tmp_path), ["9"]), expected
    )


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99, "stopped").isNull())
        )
    assert to_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_merge_writes_only_affected_keys_and_compacts_small_layers(
    spark, tmp_path, monkeypatch
):
    def keep_max_value(combined_df):
        return combined_df.groupBy("id").agg(F.max("value").alias("value"))

    monkeypatch.setattr(snapshots, "MAX_LAYERS", 3)
    df = spark.range(40_000).withColumn("value", lit(0))
    partitioning = Partitioning.by_bucket("id", 4)
    table = MergeTable(spark, str(tmp_path), df.schema, ["id"], partitioning)
    table.merge(df, keep_max_value)
    stale_table = SnapshotTable(spark, str(tmp_path))
    before = set(table.read().inputFiles())
    for value, expected in ((2, 2), (1, 2), (3, 3)):
        assert to_sorted_rows(
            table.merge(spark.range(1).withColumn("value", lit(value)), keep_max_value)
        ) == [(0, expected)]
    after = set(table.read().inputFiles())
    assert (
        before < after
        and len(after - before) == 1
        and len(table.superseded_folders()) == 3
    )
    assert table.read().agg(count("*"), F.sum("value")).first() == (40_000, 3)
    assert stale_table.read().agg(count("*"), F.sum("value")).first() == (40_000, 0)

    with pytest.raises(FileExistsError):
        stale_table.replace(df)
    with pytest.raises(ValueError, match="partitioned by 4 buckets"):
        MergeTable(
            spark, str(tmp_path), df.schema, ["id"], Partitioning.by_bucket("id", 5)
        )


def test_precedence_overrides_write_order_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    def make_batch(num_keys, fetched):
        return spark.range(num_keys).withColumn("fetched", lit(fetched))

    monkeypatch.setattr(snapshots, "MAX_LAYERS", 3)
    args = (
        spark,
        str(tmp_path),
        make_batch(1, 0).schema,
        ["id"],
        Partitioning.by_bucket("id", 1),
    )
    table = MergeTable(*args, precedence=["fetched"])
    table.put(make_batch(10_000, 5))
    for num_keys, fetched, expected in (
        (2, 4, [5, 5]),
        (1, 6, [6, 5]),
        (2, 3, [6, 5]),
        (1, 6, [6, 5]),
    ):
        table.put(make_batch(num_keys, fetched))
        snapshot_df = SnapshotTable(spark, str(tmp_path)).read()
        assert to_sorted_rows(snapshot_df.filter("id < 2")) == list(enumerate(expected))
    assert len(table.superseded_folders()) == 3
    with pytest.raises(ValueError, match="ranks its rows by"):
        MergeTable(*args)


def test_upsert_handles_interrupted_commit_and_out_of_order_batches(
    spark, awkward_data, tmp_path, monkeypatch
):
    april_rows = [
        row for row in make_edge_case_tables()["weather_readings"] if row[-1].month == 4
    ]
    data_dir = write_table(tmp_path, "weather_readings", april_rows)
    initial_snapshot = weather.weather_upsert(spark, data_dir, data_dir).toArrow()

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_bytes", interrupt_commit)
        weather.weather_upsert(spark, awkward_data, data_dir)
    assert_same_rows(
        SnapshotTable(spark, f"{data_dir}/current_readings").read(), initial_snapshot
    )
    assert_same_rows(
        weather.weather_upsert(spark, awkward_data, data_dir),
        get_expected_result("weather_upsert", awkward_data),
    )


def test_upsert_quarantine_accumulates_without_duplicates(spark, tmp_path):
    for batch_id in (1, 2, 2):
        invalid_row = (batch_id, 1, "never", "noon", *[None] * 5, START)
        data_dir = write_table(
            tmp_path / str(batch_id), "weather_readings", [invalid_row]
        )
        weather.weather_upsert(spark, data_dir, str(tmp_path))
    rejected_df = SnapshotTable(spark, f"{tmp_path}/quarantine/untimed_readings").read()
    assert [row[0] for row in to_sorted_rows(rejected_df)] == [1, 2]


def test_skewed_station_is_written_by_multiple_tasks_in_order(spark, tmp_path):
    daily_pages = [
        page(n, date(2024, 1, 1) + timedelta(n), 100 + n) for n in range(180)
    ]
    data_dir = write_table(tmp_path, "weather_pages", daily_pages)
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        pages.weather_scrape_to_csv(spark, data_dir, data_dir)
    assert (
        max(len(path.read_text().splitlines()) for path in tmp_path.rglob("*.csv")) < 60
    )
    assert [
        int(row["temperature_F"]) for row in read_csv_rows(tmp_path / "lines")
    ] == list(range(100, 280))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_step_deletes_only_its_own_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    temp_files = []

    @stores_only_result
    def double_ids(df):
        doubled_df = materialize(df.select(col("id") * 2))
        temp_files.extend(doubled_df.inputFiles())
        return doubled_df

    assert (
        to_sorted_rows(double_ids(input_df)) == [(0,), (2,), (4,)]
        and input_df.count() == 3
    )
    assert temp_files and not any(
        Path(path.removeprefix("file:")).exists() for path in temp_files
    )
