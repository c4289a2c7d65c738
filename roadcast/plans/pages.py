"""Extract observations from stored daily weather pages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode, rank, size, when

from roadcast.functions import markup, times
from roadcast.functions.text import clean_label, strip_units
from roadcast.operators.rows import compute_once, latest_per_key
from roadcast.plans.weather import STATION_KEY, UNITS, parse_measurements

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 31)
STATION_DAY_KEY = [*STATION_KEY, "page_date"]
PAGE_VERSION_COLUMNS = ("fetched_at", "page_id")
OBSERVATION_CELLS = 10

# Zero-based cell index of each field in an observation row.
CELL_POSITIONS = {
    "obs_time": 0,
    "temperature_f": 1,
    "humidity_pct": 3,
    "wind_speed": 5,
    "pressure_in": 7,
    "condition_text": 9,
}


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with `rows`, its table body rows, to avoid shuffling the raw HTML.

    Fetches that returned no page are dropped.
    """
    fetched_df = pages_df.filter(col("html").isNotNull())
    parsed_df = fetched_df.withColumn("rows", markup.body_rows(col("html"))).drop(
        "html"
    )
    return compute_once(parsed_df, ["rows"])


def filter_by_period(pages_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Keep rows with a `page_date` between `first_day` and `last_day`, inclusive."""
    return pages_df.filter(col("page_date").between(first_day, last_day))


def get_latest_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest fetched page per station and day, breaking ties by highest `page_id`."""
    return latest_per_key(parsed_df, STATION_DAY_KEY, PAGE_VERSION_COLUMNS)


def extract_wide_rows(
    parsed_df: DataFrame, keep_cols: Sequence[str], min_cells: int = OBSERVATION_CELLS
) -> DataFrame:
    """Extract `cells` from body rows with at least `min_cells`; `row_no` counts all body rows."""
    rows_df = parsed_df.select(*keep_cols, posexplode("rows").alias("row_no", "cells"))
    wide_rows_df = rows_df.filter(size("cells") >= min_cells)
    return wide_rows_df.withColumn("cells", markup.extract_cell_texts(col("cells")))


def extract_observations(
    parsed_df: DataFrame, keep_cols: Sequence[str] = STATION_DAY_KEY
) -> DataFrame:
    """Extract observations from parsed pages as strings, stripping space-separated units."""

    def extract_field(name: str, position: int) -> Column:
        unit_suffixes = [f" {unit}" for unit in UNITS.get(name, ())]
        return clean_label(strip_units(col("cells")[position], unit_suffixes)).alias(
            name
        )

    fields = [
        extract_field(name, position) for name, position in CELL_POSITIONS.items()
    ]
    obs_date = times.format_month_first_date(col("page_date")).alias("obs_date")
    return extract_wide_rows(parsed_df, keep_cols).select(
        *keep_cols, obs_date, "row_no", *fields
    )


def extract_typed_observations(pages_df: DataFrame) -> DataFrame:
    """Extract observations with parsed timestamps and measurements; invalid values become null.

    Each page also gets a marker row with a null `row_no`, so empty pages are still represented.
    """
    keys = [*STATION_DAY_KEY, *PAGE_VERSION_COLUMNS]
    ts = times.combine_date_time(col("page_date"), col("obs_time"))
    typed_df = extract_observations(parse_pages(pages_df), keys).withColumns(
        {"ts": ts, **parse_measurements()}
    )
    markers_df = pages_df.filter(col("html").isNotNull()).select(keys)
    return typed_df.unionByName(markers_df, allowMissingColumns=True).select(
        *STATION_DAY_KEY,
        "row_no",
        "page_id",
        "ts",
        *UNITS,
        "condition_text",
        "fetched_at",
    )


def get_latest_page_observations(typed_df: DataFrame) -> DataFrame:
    """Return distinct `extract_typed_observations` rows from the latest page per station and day.

    Spark applies the rank limit in every task before the shuffle, so refetches cause no skew.
    """
    latest_window = Window.partitionBy(*STATION_DAY_KEY).orderBy(
        *map(desc, PAGE_VERSION_COLUMNS)
    )
    ranked_df = typed_df.withColumn("rank", rank().over(latest_window))
    return ranked_df.filter(col("rank") == 1).drop("rank").distinct()


def count_page_rows(parsed_df: DataFrame) -> DataFrame:
    """Replace the `rows` of parsed pages with `body_rows` and `observation_rows` counts."""
    observation_rows = F.filter("rows", lambda cells: size(cells) >= OBSERVATION_CELLS)
    counts = {"body_rows": size("rows"), "observation_rows": size(observation_rows)}
    return parsed_df.withColumns(counts).drop("rows")


def compute_daily_status(
    pages_df: DataFrame, row_counts_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Mark each day in the period as 'ok', 'empty' or 'failed' for every station in `pages_df`.

    `row_counts_df` is the `count_page_rows` output for each day's selected page, if there is one.
    """
    stations_df = pages_df.select(*STATION_KEY).distinct()
    date_spine_df = stations_df.withColumn(
        "page_date", times.explode_date_range(first_day, last_day)
    )
    daily_df = date_spine_df.join(row_counts_df, STATION_DAY_KEY, "left").fillna(
        0, ["body_rows", "observation_rows"]
    )
    status = (
        when(col("page_id").isNull(), "failed")
        .when(col("body_rows") == 0, "empty")
        .otherwise("ok")
        .alias("status")
    )
    return daily_df.select(
        *STATION_DAY_KEY, status, "page_id", "body_rows", "observation_rows"
    )
