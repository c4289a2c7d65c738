"""Jobs that process stored daily weather pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from roadcast.functions.numbers import total
from roadcast.jobs._extraction import DAYS_PER_BATCH, ExtractionOutput
from roadcast.plans import pages, weather
from roadcast.plans.pages import FIRST_DAY, LAST_DAY
from roadcast.sources.outputs import resolve_output_folder
from roadcast.sources.tables import read_table


def html_table_rows(
    spark: SparkSession, data_dir: str, min_cells: int = pages.OBSERVATION_CELLS
) -> DataFrame:
    """Extract cell text from the stored pages' table rows that have at least `min_cells` cells."""
    parsed_df = pages.parse_pages(read_table(spark, data_dir, "weather_pages"))
    return pages.extract_wide_rows(parsed_df, ["page_id"], min_cells)


def scrape_day_status(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report whether the scrape succeeded, returned no data or failed for each station and day."""
    pages_df = read_table(spark, data_dir, "weather_pages")
    counts_df = pages.count_page_rows(
        pages.parse_pages(pages.filter_by_period(pages_df, first_day, last_day))
    )
    return pages.compute_daily_status(
        pages_df, pages.get_latest_pages(counts_df), first_day, last_day
    )


def weather_scrape_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    resume: bool = False,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Extract the stored pages in a date range to weather CSV files, partitioned by station.

    A rerun overwrites the previous output; with `resume` it appends only the missing days.
    Returns the observations written by this run.
    """
    pages_df = read_table(spark, data_dir, "weather_pages")
    extraction = ExtractionOutput(
        spark, resolve_output_folder(spark, output_dir), resume
    )
    return extraction.extract(pages_df, first_day, last_day, days_per_batch).drop(
        "page_date"
    )


def weather_scrape_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    pause_after: date = date(2024, 6, 30),
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Extract a date range in two incremental runs and count the output rows per station and day."""
    output_root = resolve_output_folder(spark, output_dir)
    for end in (pause_after, last_day):
        weather_scrape_to_csv(spark, data_dir, output_root, first_day, end, resume=True)
    csv_df = ExtractionOutput(spark, output_root).lines()
    return csv_df.groupBy(
        "station_id", weather.parse_reading_date().alias("page_date")
    ).agg(
        count("*").alias("line_count"),
        total(weather.parse_measurements()["temperature_f"]).alias("temperature_sum"),
    )
