"""Readers for the preprocessed inputs shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadcast.plans import accidents, road_map, slots, weather
from roadcast.plans.weather import STATION_KEY, VARIABLES
from roadcast.sources import files
from roadcast.sources.tables import read_table, table_path

STORED_SERIES = "weather_series"


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accidents with parsed dates and times."""
    return accidents.typed_accidents(read_table(spark, data_dir, "accidents"))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather readings."""
    return read_table(spark, data_dir, "weather_readings")


def read_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = VARIABLES
) -> DataFrame:
    """Read each station's cleaned weather time series, indexed in chronological order.

    If there are no raw readings, use the series written by `weather_series_index` when available.
    """
    series_path = table_path(data_dir, STORED_SERIES)
    has_raw = files.exists(spark, table_path(data_dir, "weather_readings"))
    if not has_raw and files.is_complete(spark, series_path):
        return spark.read.parquet(series_path).select(
            *STATION_KEY, "ts", *columns, "idx", "series_rows"
        )
    return weather.build_indexed_series(read_readings(spark, data_dir), columns)


def read_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all training slots with parsed timestamps."""
    return slots.typed_slots(read_table(spark, data_dir, "training_slots"))


def read_usable_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training slots that are valid for the accident model, indexed per station."""
    return slots.get_valid_slots(read_slots(spark, data_dir))


def read_road_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid features of the saved road map."""
    return road_map.typed_roads(read_table(spark, data_dir, "road_features"))
