"""Extract stored weather pages to CSV files in resumable batches."""

import logging
from collections.abc import Iterator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from roadcast.operators.joins import fits_broadcast, lookup_join
from roadcast.plans import pages
from roadcast.plans.pages import STATION_DAY_KEY
from roadcast.plans.weather import STATION_KEY
from roadcast.sources import csv_files, files
from roadcast.sources.outputs import save_output
from roadcast.sources.scratch import materialize
from roadcast.sources.tables import save_table

logger = logging.getLogger(__name__)

DAYS_PER_BATCH = 184

_LEDGER_PATH = "_ledger/days"
_LEDGER_SCHEMA = "station_id bigint, page_date date, page_id bigint, body_rows int, observation_rows int"


def _split_date_range(
    first_day: date, last_day: date, days: int
) -> Iterator[tuple[date, date]]:
    if first_day > last_day:
        raise ValueError(
            f"The period starts on {first_day}, after its end on {last_day}"
        )
    for offset in range(0, (last_day - first_day).days + 1, days):
        start = first_day + timedelta(offset)
        yield start, min(start + timedelta(days - 1), last_day)


def _parse_pending_days(
    pages_df: DataFrame, completed_df: DataFrame | None
) -> DataFrame:
    """Parse the pages of pending station-days without shuffling the raw HTML."""
    if completed_df is None:
        return pages.parse_pages(pages_df)
    if fits_broadcast(completed_df):
        return pages.parse_pages(
            lookup_join(pages_df, completed_df, STATION_DAY_KEY, "left_anti")
        )
    pending_df = materialize(
        pages_df.select(STATION_DAY_KEY).distinct().subtract(completed_df)
    )
    if fits_broadcast(pending_df):
        return pages.parse_pages(
            lookup_join(pages_df, pending_df, STATION_DAY_KEY, "left_semi")
        )
    return lookup_join(
        pages.parse_pages(pages_df), pending_df, STATION_DAY_KEY, "left_semi"
    )


class ExtractionOutput:
    """Output directory of a page extraction, opened to either resume or overwrite it.

    Weather files are written to `lines/batch=N/station_id=S/`. Each batch ends by writing a hidden
    ledger of its days alongside them, and is committed only once that ledger is complete. A restart
    reuses the number of an interrupted batch, overwriting its partial output.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = True) -> None:
        self.spark = spark
        self.folder = folder
        self._lines = f"{folder}/lines"
        paths = [
            f"{self._lines}/{name}" for name in files.list_names(spark, self._lines)
        ]
        committed = [
            path for path in paths if files.is_complete(spark, f"{path}/{_LEDGER_PATH}")
        ]
        self._batches = committed if resume else []

    def extract(
        self,
        pages_df: DataFrame,
        first_day: date,
        last_day: date,
        days_per_batch: int = DAYS_PER_BATCH,
    ) -> DataFrame:
        """Write the pending days in a date range and return their observations.

        Days without a page remain pending for the next run. Both missing and empty days are
        reported in the `problem_days` table.
        """
        completed_df = (
            self.completed_days().select(STATION_DAY_KEY) if self._batches else None
        )
        batch_dfs = []
        for start, end in _split_date_range(first_day, last_day, days_per_batch):
            pending_df = _parse_pending_days(
                pages.filter_by_period(pages_df, start, end), completed_df
            )
            parsed_df = materialize(pages.get_latest_pages(pending_df))
            observations_df = materialize(pages.extract_observations(parsed_df))
            if not self._batches or not parsed_df.isEmpty():
                self._write_batch(parsed_df, observations_df)
            batch_dfs.append(observations_df)
        self._report(pages_df, first_day, last_day)
        return reduce(DataFrame.unionByName, batch_dfs)

    def completed_days(self) -> DataFrame:
        """Read the page ID and row counts of every committed station-day from the ledger."""
        ledger_paths = [f"{batch_dir}/{_LEDGER_PATH}" for batch_dir in self._batches]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*ledger_paths)

    def lines(self) -> DataFrame:
        """Read the weather files of committed batches as string columns, plus `station_id`."""
        headers = csv_files.WEATHER_FILE.headings
        schema = ", ".join(
            [*(f"`{header}` string" for header in headers), "station_id bigint"]
        )
        reader = self.spark.read.options(**csv_files.DIALECT, basePath=self._lines)
        csv_df = reader.csv(self._batches, schema)
        return csv_df.withColumnsRenamed(headers).drop("batch")

    def readings(self) -> DataFrame:
        """Read the files as raw weather readings, where later rows supersede earlier ones."""
        row_position = struct(
            "_metadata.file_block_start", monotonically_increasing_id()
        )
        return self.lines().withColumns(
            {"reading_id": row_position, "fetched_at": lit(None)}
        )

    def _write_batch(self, parsed_df: DataFrame, observations_df: DataFrame) -> None:
        batch_dir = f"{self._lines}/batch={len(self._batches)}"
        # A high-volume station spans several range partitions; its files are numbered in date order.
        csv_df = (
            observations_df.repartitionByRange(*STATION_DAY_KEY)
            .sortWithinPartitions(*STATION_DAY_KEY, "row_no")
            .select(*STATION_KEY, *csv_files.file_columns(csv_files.WEATHER_FILE))
        )
        if self._batches:
            csv_files.write_csv(csv_df, batch_dir, STATION_KEY)
        else:
            # The first batch overwrites all existing files.
            first_batch_df = csv_df.withColumn("batch", lit(0))
            csv_files.write_csv(first_batch_df, self._lines, ["batch", *STATION_KEY])
        save_table(
            pages.count_page_rows(parsed_df).drop("fetched_at"),
            f"{batch_dir}/{_LEDGER_PATH}",
        )
        self._batches.append(batch_dir)

    def _report(self, pages_df: DataFrame, first_day: date, last_day: date) -> None:
        status_df = pages.compute_daily_status(
            pages_df, self.completed_days(), first_day, last_day
        )
        problems_df = save_output(
            status_df.filter(col("status") != "ok"), self.folder, "problem_days"
        )
        if count := problems_df.count():
            logger.warning(
                "%d station days failed or were empty; see %s", count, self.folder
            )
