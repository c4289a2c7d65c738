"""Job that publishes the dashboard tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from roadcast.functions.numbers import total
from roadcast.jobs import accidents, roads, traffic, weather
from roadcast.plans.accidents import accident_listing
from roadcast.sources.outputs import resolve_output_folder
from roadcast.sources.snapshots import SnapshotTable
from roadcast.sources.tables import read_table


def _accident_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return accident_listing(read_table(spark, data_dir, "accidents"))


# Maps each panel name to its source job and checksum column.
PANELS = {
    "road_map_layers": (roads.road_map_layers, "width"),
    "road_risk_scores": (roads.road_risk_scores, "risk"),
    "accidents_csv_load": (_accident_listing, "vehicles"),
    "weather_day_profile": (weather.weather_day_profile, "reading"),
    "monthly_vehicles_on_road": (accidents.monthly_vehicles_on_road, "vehicles"),
    "vehicle_type_totals": (traffic.vehicle_type_totals, "vehicles"),
}


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each dashboard panel as a snapshot table and return its row count and checksum.

    Panels are built concurrently. Readers see the previous snapshot until the new one is committed.
    """
    output_root = resolve_output_folder(spark, output_dir)

    def publish_panel(panel: str) -> DataFrame:
        job, checksum_col = PANELS[panel]
        table = SnapshotTable(spark, f"{output_root}/{panel}")
        table.replace(job(spark, data_dir))
        return table.read().agg(
            lit(panel).alias("panel"),
            count("*").alias("row_count"),
            total(checksum_col).cast("double").alias("measure_sum"),
        )

    with ThreadPoolExecutor(len(PANELS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(publish_panel), panel)
            for panel in PANELS
        ]
    return reduce(DataFrame.union, [future.result() for future in futures])
