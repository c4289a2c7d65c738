"""Jobs that validate, store and summarise weather readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from roadcast.functions.times import period_start
from roadcast.jobs._inputs import STORED_SERIES, read_readings
from roadcast.operators.samples import SamplingSettings, last_window
from roadcast.plans import weather, weather_summaries
from roadcast.plans.weather import (
    OBSERVATION_COLUMNS,
    STATION_KEY,
    VARIABLES,
    VERSION_COLUMNS,
)
from roadcast.sources.outputs import (
    resolve_output_folder,
    quarantine_invalid_rows,
    save_output,
)
from roadcast.sources.scratch import materialize
from roadcast.sources.snapshots import MergeTable, Partitioning
from roadcast.sources.tables import tasks_sized_for


def weather_strict_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List all missing or malformed model input values and quarantine the affected readings.

    With `strict`, any malformed value fails the job before anything is written.
    """
    raw_df = read_readings(spark, data_dir)
    validated_df = weather.with_validation_errors(raw_df)
    is_malformed = col("fault") == "malformed"
    with tasks_sized_for(raw_df):
        if strict and (
            malformed_row := weather.explode_validation_errors(validated_df)
            .filter(is_malformed)
            .first()
        ):
            raise ValueError(f"Malformed weather value: {malformed_row.asDict()}")
        return weather.explode_validation_errors(
            quarantine_invalid_rows(validated_df, output_dir, "weather_readings")
        )


def weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "week",
) -> DataFrame:
    """Upsert each monthly batch of readings into the snapshot table `current_readings`.

    Each upsert appends its deduplicated rows to their partitions (by 'day', 'week' or 'month'),
    superseding versions fetched earlier. It is idempotent and reads existing rows only for
    compaction. Rows without a valid timestamp accumulate across runs in the snapshot table
    `quarantine/untimed_readings`.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_df = read_readings(spark, data_dir)
    fetch_partitioning = Partitioning.by_period("fetched_at", "month")
    quarantine_table = MergeTable(
        spark,
        f"{folder}/quarantine/untimed_readings",
        raw_df.schema,
        ["reading_id"],
        fetch_partitioning,
    )
    timestamped_df = weather.get_timestamped_readings(raw_df)
    ts_partitioning = Partitioning.by_period("ts", period)
    target_table = MergeTable(
        spark,
        f"{folder}/current_readings",
        timestamped_df.schema,
        [*STATION_KEY, "ts"],
        ts_partitioning,
        VERSION_COLUMNS,
    )
    with tasks_sized_for(raw_df):
        quarantine_table.put(weather.find_invalid_timestamp_rows(raw_df))
        staged_df = materialize(
            timestamped_df.withColumn("month", period_start("fetched_at", "month")),
            "month",
        )
        for (month,) in sorted(staged_df.select("month").distinct().collect()):
            target_table.put(
                weather.current_readings(
                    staged_df.filter(col("month") == month).drop("month")
                )
            )
    return target_table.read()


def weather_series_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a cleaned, sorted and indexed series per station, the input to all weather models.

    If `output_dir` is set, the series is saved there. Jobs that train or score on full series can
    then use that directory as their `data_dir` to skip parsing and sorting.
    """
    columns = ["reading_id", *OBSERVATION_COLUMNS]
    series_df = weather.build_indexed_series(read_readings(spark, data_dir), columns)
    if output_dir:
        series_df = save_output(series_df, output_dir, STORED_SERIES)
    return series_df.select(*STATION_KEY, "idx", "ts", *columns)


def weather_hourly_series(
    spark: SparkSession,
    data_dir: str,
    max_gap_hours: int = weather_summaries.MAX_INTERPOLATED_HOURS,
) -> DataFrame:
    """Resample each station's readings hourly and interpolate gaps of up to `max_gap_hours`."""
    series_df = weather.build_clean_series(
        read_readings(spark, data_dir), OBSERVATION_COLUMNS
    )
    return weather_summaries.resample_hourly(series_df, max_gap_hours)


def weather_day_profile(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    variables: Sequence[str] = VARIABLES,
) -> DataFrame:
    """Return each station's cleaned readings for `day`, defaulting to that station's first day."""
    return weather_summaries.get_day_profile(
        read_readings(spark, data_dir), day, variables
    )


def weather_available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which each station has weather data."""
    return weather_summaries.list_available_dates(read_readings(spark, data_dir))


def weather_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first and last date, latest timestamp and forecast start."""
    return weather_summaries.get_time_bounds(read_readings(spark, data_dir))


def weather_head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last `rows` readings of each station's series."""
    return weather_summaries.get_head_and_tail(
        weather.build_clean_series(read_readings(spark, data_dir)), rows
    )


def weather_last_window(
    spark: SparkSession, data_dir: str, length: int = SamplingSettings.sequence_length
) -> DataFrame:
    """Return each station's last `length` readings as the input sequence for its forecast."""
    tail_df = weather.get_series_tail(read_readings(spark, data_dir), length)
    return last_window(tail_df, STATION_KEY, array(*VARIABLES), length)


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each weather condition was observed at each station."""
    return weather_summaries.count_conditions(read_readings(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour in each series, since the models assume one row per hour."""
    return weather_summaries.find_gaps(read_readings(spark, data_dir))


def weather_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per station, to help detect faulty sensors and outliers."""
    return weather_summaries.compute_variable_stats(read_readings(spark, data_dir))
