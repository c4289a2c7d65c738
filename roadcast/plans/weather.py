"""Parse, validate and deduplicate weather readings into the series used by all weather models.

Rows with the same `reading_id` are duplicates. A correction is another row for the same station and
timestamp; the most recently fetched row is kept, with ties broken by the highest ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, lower, struct, when

from roadcast.functions import times
from roadcast.functions.lists import conditional_array
from roadcast.functions.text import clean_label, parse_number, strip_units, trim
from roadcast.operators.ordering import last_rows, with_series_index
from roadcast.operators.rows import compute_once, drop_missing, latest_per_key

STATION_KEY = ["station_id"]
VARIABLES = ("temperature_f", "humidity_pct", "pressure_in")
OBSERVATION_COLUMNS = (*VARIABLES, "condition_text")
VERSION_COLUMNS = ("fetched_at", "reading_id")

# Allowed unit suffixes for each measurement column.
UNITS = {
    "temperature_f": ("°F",),
    "humidity_pct": ("%",),
    "wind_speed": ("km/h", "mph"),
    "pressure_in": ("in",),
}


def parse_reading_date() -> Column:
    """Parse a raw row's month-first date, returning null if it is invalid."""
    return times.parse_date(col("obs_date"), times.DateOrder.MONTH_FIRST)


def parse_reading_timestamp() -> Column:
    """Parse a raw row's timestamp, returning null if its date or time is invalid."""
    return times.combine_date_time(parse_reading_date(), col("obs_time"))


def parse_measurements() -> dict[str, Column]:
    """Parse each measurement column as a number without its unit; invalid values become null."""
    return {name: parse_number(col(name), units) for name, units in UNITS.items()}


def parse_readings(raw: DataFrame) -> DataFrame:
    """Parse all raw rows, with nulls for invalid values and the wind speed unit in `wind_unit`."""
    wind_units = [
        when(col("wind_speed").contains(unit), unit) for unit in UNITS["wind_speed"]
    ]
    parsed = {
        **parse_measurements(),
        "ts": parse_reading_timestamp(),
        "wind_unit": coalesce(*wind_units),
        "condition_text": clean_label(col("condition_text")),
    }
    return raw.withColumns(parsed).select(
        "reading_id",
        "station_id",
        "ts",
        "temperature_f",
        "humidity_pct",
        "wind_speed",
        "wind_unit",
        "pressure_in",
        "condition_text",
        "fetched_at",
    )


def get_timestamped_readings(raw: DataFrame) -> DataFrame:
    """Return parsed readings with a valid timestamp, regardless of their other values."""
    columns = ["station_id", "ts", "reading_id", "fetched_at", *OBSERVATION_COLUMNS]
    return drop_missing(parse_readings(raw).select(columns), ["ts"])


def find_invalid_timestamp_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct raw rows whose timestamp cannot be parsed."""
    rows = compute_once(raw.withColumn("ts", parse_reading_timestamp()), ["ts"])
    return rows.filter(col("ts").isNull()).drop("ts").distinct()


def get_complete_readings(raw: DataFrame) -> DataFrame:
    """Return parsed readings with a valid timestamp, temperature, humidity and pressure."""
    return drop_missing(get_timestamped_readings(raw), VARIABLES)


def current_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the latest version per station and timestamp."""
    return latest_per_key(readings, [*STATION_KEY, "ts"], VERSION_COLUMNS)


def build_clean_series(raw: DataFrame, columns: Sequence[str] = VARIABLES) -> DataFrame:
    """Keep the latest complete reading per station and timestamp, shuffling only needed columns."""
    projection = dict.fromkeys([*STATION_KEY, "ts", *VERSION_COLUMNS, *columns])
    return current_readings(get_complete_readings(raw).select(*projection)).select(
        *STATION_KEY, "ts", *columns
    )


def build_indexed_series(
    raw: DataFrame, columns: Sequence[str] = VARIABLES
) -> DataFrame:
    """Index each station's clean series in timestamp order. Time gaps are not filled."""
    return with_series_index(build_clean_series(raw, columns), STATION_KEY, ["ts"])


def get_series_tail(
    raw: DataFrame, count: int, columns: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the last `count` rows of each clean series, indexed, without a full sort."""
    return last_rows(build_clean_series(raw, columns), STATION_KEY, ["ts"], count)


def with_validation_errors(raw: DataFrame) -> DataFrame:
    """Return distinct raw rows with `faults`, an error for each unparseable field the models need.

    An error is 'missing' for null, blank or `nan`, and 'malformed' for any other text.
    """
    measurements = parse_measurements()
    fields = {
        "obs_date": parse_reading_date(),
        "obs_time": times.parse_clock(col("obs_time")),
    }
    fields |= {name: measurements[name] for name in VARIABLES}

    def build_error(name: str) -> Column:
        normalized = lower(trim(strip_units(col(name), UNITS.get(name, ()))))
        kind = when(~normalized.isin("", "nan"), "malformed").otherwise("missing")
        return struct(
            lit(name).alias("field_name"),
            kind.alias("fault"),
            col(name).alias("raw_text"),
        )

    parsed = struct(*[value.alias(name) for name, value in fields.items()])
    rows = compute_once(raw.distinct().withColumn("parsed", parsed), ["parsed"])
    errors = conditional_array(
        (col("parsed")[name].isNull(), build_error(name)) for name in fields
    )
    return rows.select(*raw.columns, errors.alias("faults"))


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per error found by `with_validation_errors`."""
    errors = validated.select("reading_id", *STATION_KEY, inline("faults"))
    return errors.select("reading_id", "field_name", *STATION_KEY, "fault", "raw_text")
