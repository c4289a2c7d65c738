"""CSV ingestion jobs.

All input is read before anything is written, so a rejected file leaves the existing table intact.
Records with the wrong field count or an unparseable number are written to `quarantine/`. Set
`multi_line` if quoted values contain line breaks.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadcast.plans import accidents, traffic, weather
from roadcast.sources import csv_files
from roadcast.sources.csv_files import as_raw_table, read_csv
from roadcast.sources.outputs import resolve_output_folder, save_output, save_raw_table
from roadcast.sources.tables import tasks_sized_for

logger = logging.getLogger(__name__)


def _quarantine_invalid_records(
    csv_df: DataFrame, output_dir: str | None, table: str
) -> DataFrame:
    """Quarantine malformed records and return the valid ones."""
    quarantine_dir = (
        f"{resolve_output_folder(csv_df.sparkSession, output_dir)}/quarantine"
    )
    csv_df = csv_files.store_records(csv_df)
    malformed_df = csv_df.filter(csv_files.is_faulty()).select("origin.*")
    if count := save_output(malformed_df, quarantine_dir, f"{table}_records").count():
        logger.warning("%d CSV records are malformed; see %s", count, quarantine_dir)
    return csv_df.filter(~csv_files.is_faulty())


def import_csv(
    spark: SparkSession,
    csv_dir: str,
    table: str,
    output_dir: str,
    station_id: int = 1,
    multi_line: bool = False,
) -> DataFrame:
    """Import CSV files into a data directory as a new raw table for downstream jobs.

    `table` is accidents, weather_readings, training_slots, traffic_counts or traffic_slots. Files
    without a station column are assigned to `station_id`.
    """
    if table not in csv_files.LAYOUTS:
        raise ValueError(
            f"CSV files can fill only these tables: {', '.join(csv_files.LAYOUTS)}"
        )
    csv_df = read_csv(spark, csv_dir, csv_files.LAYOUTS[table], multi_line)
    raw_df = as_raw_table(
        _quarantine_invalid_records(csv_df, output_dir, table), table, station_id
    )
    return save_raw_table(raw_df.hint("rebalance"), output_dir, table)


def load_accident_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load accident files with Thai headers into `typed_accidents`, including suspect records."""
    csv_df = read_csv(spark, csv_dir, csv_files.ACCIDENT_FILE, multi_line)
    raw_df = as_raw_table(
        _quarantine_invalid_records(csv_df, output_dir, "accidents"), "accidents"
    )
    typed_df = accidents.accident_listing(raw_df)
    return save_output(typed_df.hint("rebalance"), output_dir, "typed_accidents")


def load_weather_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    station_id: int = 1,
    multi_line: bool = False,
) -> DataFrame:
    """Load weather files, with or without units, into `typed_weather`, partitioned by `obs_day`."""
    csv_df = read_csv(spark, csv_dir, csv_files.WEATHER_FILE, multi_line)
    valid_df = _quarantine_invalid_records(csv_df, output_dir, "weather_readings")
    readings_df = (
        weather.parse_readings(as_raw_table(valid_df, "weather_readings", station_id))
        .drop("fetched_at")
        .distinct()
        .withColumn("obs_day", col("ts").cast("date"))
        .hint("rebalance", "obs_day")
    )
    with tasks_sized_for(valid_df):
        saved_df = save_output(
            readings_df, output_dir, "typed_weather", partition_by="obs_day"
        )
    return saved_df.drop("obs_day")


def traffic_file_totals(
    spark: SparkSession, csv_dir: str, multi_line: bool = False
) -> DataFrame:
    """Sum the counts of each vehicle class present in the traffic files, warning if there are none.

    A malformed record fails the job, because partial totals would be misleading.
    """
    csv_df = read_csv(spark, csv_dir, csv_files.TRAFFIC_FILE, multi_line)
    return traffic.sum_available_classes(csv_files.refuse_faulty(csv_df))
