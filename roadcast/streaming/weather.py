"""Streaming jobs for weather readings and pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadcast.models.sequence_model import SequenceModel
from roadcast.operators.ordering import last_rows
from roadcast.operators.rows import latest_per_key
from roadcast.operators.samples import SamplingSettings
from roadcast.plans import pages, weather, weather_features, weather_summaries
from roadcast.plans.weather import OBSERVATION_COLUMNS, STATION_KEY, VERSION_COLUMNS
from roadcast.sources.outputs import resolve_output_folder
from roadcast.sources.snapshots import MergeTable
from roadcast.sources.tables import stream_table, repartition_small_scan
from roadcast.streaming.runner import StreamSettings, run_stream

_FORECAST_SCHEMA = (
    "station_id bigint, ts timestamp_ntz, "
    "temperature_pred double, humidity_pred double, pressure_pred double"
)


def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    first_day: date = pages.FIRST_DAY,
    last_day: date = pages.LAST_DAY,
) -> DataFrame:
    """Upsert pages into the `observations` table, keeping the latest page per station and day.

    Each stored day has a sentinel row with a null `row_no`, so that a page without observations
    still takes precedence over an older page that arrives late.
    """
    folder = resolve_output_folder(spark, output_dir)
    stream = stream_table(spark, data_dir, "weather_pages", settings.files_per_batch)
    stream = pages.filter_by_period(stream, first_day, last_day)
    schema = pages.extract_typed_observations(stream).schema
    partitioning = settings.by_period("page_date")
    table = MergeTable(
        spark,
        f"{folder}/observations",
        schema,
        pages.STATION_DAY_KEY,
        partitioning,
        pages.PAGE_VERSION_COLUMNS,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.put(
            pages.get_latest_page_observations(
                pages.extract_typed_observations(repartition_small_scan(batch_df))
            )
        )

    run_stream(stream, upsert_batch, folder, settings)
    return table.read().filter(col("row_no").isNotNull()).drop("fetched_at")


def stream_latest_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each station's latest complete reading into the `latest_weather` table."""
    folder = resolve_output_folder(spark, output_dir)
    stream = stream_table(spark, data_dir, "weather_readings", settings.files_per_batch)
    schema = weather.get_complete_readings(stream).schema
    partitioning = settings.by_bucket("station_id")
    precedence = ["ts", *VERSION_COLUMNS]
    table = MergeTable(
        spark, f"{folder}/latest_weather", schema, STATION_KEY, partitioning, precedence
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        readings = weather.get_complete_readings(repartition_small_scan(batch_df))
        table.put(latest_per_key(readings, STATION_KEY, precedence))

    run_stream(stream, upsert_batch, folder, settings)
    return table.read().select(*STATION_KEY, "reading_id", "ts", *OBSERVATION_COLUMNS)


def stream_daily_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain daily summaries of deduplicated readings in the `daily_weather` table.

    Duplicates may arrive arbitrarily late, so past readings are stored in the `readings` table
    rather than in executor state. Each batch recomputes the summaries for the affected station
    days.
    """

    def parse_readings(raw_df: DataFrame) -> DataFrame:
        return weather.get_timestamped_readings(raw_df).withColumn(
            "obs_day", col("ts").cast("date")
        )

    folder = resolve_output_folder(spark, output_dir)
    stream = stream_table(spark, data_dir, "weather_readings", settings.files_per_batch)
    readings = parse_readings(stream)
    station_day_key = [*STATION_KEY, "obs_day"]
    partitioning = settings.by_period("obs_day")
    readings_table = MergeTable(
        spark,
        f"{folder}/readings",
        readings.schema,
        [*station_day_key, "reading_id"],
        partitioning,
    )
    schema = weather_summaries.compute_daily_summaries(readings).schema
    daily_table = MergeTable(
        spark, f"{folder}/daily_weather", schema, station_day_key, partitioning
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        new_readings = readings_table.put(
            parse_readings(repartition_small_scan(batch_df)).distinct()
        )
        daily_table.put(
            weather_summaries.compute_daily_summaries(
                readings_table.rows_for(new_readings.select(station_day_key))
            )
        )

    run_stream(stream, upsert_batch, folder, settings)
    return daily_table.read()


def stream_next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    model_dir: str | None = None,
    sequence_length: int = SamplingSettings.sequence_length,
) -> DataFrame:
    """Maintain the saved weather model's next-hour forecast per station in the `forecasts` table.

    The `recent_readings` table holds each station's latest `sequence_length` readings. An older
    reading can never re-enter that window, so no other state is needed.
    """
    model = SequenceModel.load(
        spark, model_dir or data_dir, weather_features.MODEL_NAME
    )
    if model is None:
        return spark.createDataFrame([], _FORECAST_SCHEMA)
    folder = resolve_output_folder(spark, output_dir)
    partitioning = settings.by_bucket("station_id")
    stream = stream_table(spark, data_dir, "weather_readings", settings.files_per_batch)
    schema = weather.get_complete_readings(stream).schema
    recent_table = MergeTable(
        spark, f"{folder}/recent_readings", schema, STATION_KEY, partitioning
    )
    forecast_schema = StructType.fromDDL(_FORECAST_SCHEMA)
    forecasts_table = MergeTable(
        spark, f"{folder}/forecasts", forecast_schema, STATION_KEY, partitioning
    )

    def get_latest_sequences(readings: DataFrame) -> DataFrame:
        return last_rows(readings, STATION_KEY, ["ts"], sequence_length)

    def resolve_recent_readings(readings: DataFrame) -> DataFrame:
        return get_latest_sequences(weather.current_readings(readings)).select(
            readings.columns
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        updated_readings = recent_table.merge(
            weather.get_complete_readings(repartition_small_scan(batch_df)),
            resolve_recent_readings,
        )
        forecasts = weather_features.forecast_recursively(
            model, get_latest_sequences(updated_readings), sequence_length, steps=1
        )
        forecasts_table.put(
            forecasts.select(
                *STATION_KEY, "ts", *weather_features.prediction_columns(model)
            )
        )

    run_stream(stream, upsert_batch, folder, settings)
    return forecasts_table.read()
