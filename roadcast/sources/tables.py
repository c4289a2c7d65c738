"""Schemas and readers for the raw Parquet tables, and a plain Parquet writer."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadcast.sources import files

SCHEMAS = {
    "weather_readings": (
        "reading_id bigint, station_id bigint, obs_date string, obs_time string, "
        "temperature_f string, humidity_pct string, wind_speed string, pressure_in string, "
        "condition_text string, fetched_at timestamp_ntz"
    ),
    "weather_pages": (
        "page_id bigint, station_id bigint, page_date date, fetched_at timestamp_ntz, html string"
    ),
    "accidents": (
        "accident_id bigint, accident_date string, accident_time string, road string, "
        "province string, lat double, lon double, vehicles bigint, wheels_lt4 bigint, "
        "wheels_eq4 bigint, wheels_gt4 bigint, station_id bigint"
    ),
    "training_slots": (
        "slot_id bigint, station_id bigint, slot_date string, slot_time string, "
        "temperature_f double, humidity_pct double, pressure_in double, condition_text string, "
        "day_night string, accident bigint, acc_lt4 bigint, acc_eq4 bigint, acc_gt4 bigint"
    ),
    "traffic_counts": (
        "sheet_id bigint, road string, wheels_eq4 bigint, wheels_gt4 bigint, wheels_lt4 bigint"
    ),
    "traffic_slots": (
        "road string, slot_date string, total_lt4 bigint, total_eq4 bigint, total_gt4 bigint"
    ),
    "road_nodes": "node_id bigint, lon double, lat double",
    "road_ways": "way_id bigint, road_ref string, highway string, node_ids array<bigint>",
    "road_features": "feature_id bigint, feature_json string",
    "provinces": "province_id bigint, province string, boundary array<array<double>>",
    "training_logs": (
        "run_id bigint, metric_tag string, epoch_no int, metric_value double, "
        "logged_at timestamp_ntz"
    ),
    "saved_models": (
        "model_name string, "
        "input_names array<string>, input_min array<double>, input_max array<double>, "
        "output_names array<string>, output_min array<double>, output_max array<double>, "
        "layers array<struct<"
        "w_input: array<array<double>>, w_hidden: array<array<double>>, bias: array<double>>>, "
        "head_weights array<array<double>>, head_bias array<double>"
    ),
}

# Tables whose rows are far more expensive to parse than to shuffle.
_PARSE_HEAVY_TABLES = {
    "weather_readings",
    "weather_pages",
    "training_slots",
    "road_features",
}

# Target number of narrow rows per task when sorting or deduplicating.
TASK_ROWS = 300_000
_PARTITION_COUNT_CONF_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column (an ID) if it would leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def estimate_task_count(stored: DataFrame) -> int:
    """Return the number of tasks needed to process a stored table at `TASK_ROWS` rows per task."""
    return math.ceil(stored.count() / TASK_ROWS)


@contextmanager
def tasks_sized_for(stored: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle partition counts to at least `estimate_task_count`.

    Spark sizes scans by compressed bytes and shuffles by a fixed count, which can put millions of
    narrow rows in one task. Unlike a repartition, this still allows partial aggregation of a hot
    key before the shuffle. The session configuration is restored on exit.
    """
    conf = stored.sparkSession.conf
    num_tasks = estimate_task_count(stored)
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    keys_to_override = [
        key
        for key in _PARTITION_COUNT_CONF_KEYS
        if int(conf.get(key) or parallelism) < num_tasks
    ]
    original_conf = {key: conf.get(key, None) for key in keys_to_override}
    try:
        for key in keys_to_override:
            conf.set(key, num_tasks)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_scan(df) if name in _PARSE_HEAVY_TABLES else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    return reader.parquet(path)


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table, overwriting any existing data, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
