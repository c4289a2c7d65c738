"""Streaming jobs for accident reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadcast.operators.joins import lookup_join
from roadcast.plans import accident_weather, accidents, weather
from roadcast.plans.accident_weather import SLOT
from roadcast.sources.outputs import resolve_output_folder
from roadcast.sources.scratch import materialize, stores_only_result
from roadcast.sources.snapshots import MergeTable
from roadcast.sources.tables import stream_table, repartition_small_scan
from roadcast.streaming.runner import StreamSettings, run_stream

_ROAD_MONTH_KEY = ["road", "month_no"]
_REPORT_COLUMNS = ["accident_id", *SLOT]
_MATCHED_WEATHER_COLUMNS = ["reading_id", *weather.OBSERVATION_COLUMNS]


def stream_monthly_vehicles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain accident and vehicle counts per road and calendar month in `monthly_vehicles`.

    Running totals are held in Spark's checkpointed aggregation state, so each report is counted
    exactly once.
    """
    folder = resolve_output_folder(spark, output_dir)
    reports = stream_table(spark, data_dir, "accidents", settings.files_per_batch)
    totals = accidents.aggregate_by_calendar_month(accidents.typed_accidents(reports))
    # Counts increase monotonically, so the highest count is the most recent.
    partitioning = settings.by_bucket("road")
    precedence = ["accidents"]
    table = MergeTable(
        spark,
        f"{folder}/monthly_vehicles",
        totals.schema,
        _ROAD_MONTH_KEY,
        partitioning,
        precedence,
    )
    run_stream(totals, table.put, folder, settings)
    return table.read()


def _parse_slotted_readings(events: DataFrame) -> DataFrame:
    complete_df = weather.get_complete_readings(
        events.filter(col("reading_id").isNotNull())
    )
    return accident_weather.with_slot(complete_df)


def _parse_slotted_reports(events: DataFrame) -> DataFrame:
    typed_df = accidents.typed_accidents(events.filter(col("accident_id").isNotNull()))
    return accident_weather.slotted_accidents(typed_df).select(_REPORT_COLUMNS)


@stores_only_result
def _join_slot_weather(reports: DataFrame, slots: MergeTable) -> DataFrame:
    reports = materialize(reports.distinct())
    slot_weather = materialize(
        slots.rows_for(reports.select(SLOT)).select(*SLOT, *_MATCHED_WEATHER_COLUMNS)
    )
    return lookup_join(reports, slot_weather, SLOT).select(
        *_REPORT_COLUMNS, *_MATCHED_WEATHER_COLUMNS
    )


def stream_accident_weather_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the `matches` table, which joins each accident to its half-hour slot's weather.

    Either side may arrive first, and late readings update earlier matches, which Spark's
    append-only stream-stream join cannot do. Both streams are therefore unioned into one query
    that maintains the `slot_weather` table and recomputes the join for the affected slots.
    """
    folder = resolve_output_folder(spark, output_dir)
    partitioning = settings.by_period("slot_start")
    reports, readings = (
        stream_table(spark, data_dir, name, settings.files_per_batch)
        for name in ("accidents", "weather_readings")
    )
    events = reports.unionByName(readings, allowMissingColumns=True)
    slots_table = MergeTable(
        spark,
        f"{folder}/slot_weather",
        _parse_slotted_readings(events).schema,
        SLOT,
        partitioning,
    )
    schema = StructType(
        [
            *_parse_slotted_reports(events).schema,
            *_parse_slotted_readings(events).select(_MATCHED_WEATHER_COLUMNS).schema,
        ]
    )
    matches_table = MergeTable(
        spark, f"{folder}/matches", schema, _REPORT_COLUMNS, partitioning
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        new_readings = _parse_slotted_readings(
            repartition_small_scan(batch_df.select(readings.columns))
        )
        updated_slots = slots_table.merge(new_readings, accident_weather.slot_weather)
        affected_reports = matches_table.rows_for(updated_slots.select(SLOT)).select(
            _REPORT_COLUMNS
        )
        matches_table.put(
            _join_slot_weather(
                affected_reports.union(_parse_slotted_reports(batch_df)), slots_table
            )
        )

    run_stream(events, upsert_batch, folder, settings)
    return matches_table.read()
