"""Jobs that aggregate and validate traffic counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadcast.functions.times import month_number
from roadcast.jobs._inputs import read_accidents
from roadcast.plans import traffic
from roadcast.sources.outputs import save_output
from roadcast.sources.tables import read_table


def vehicle_type_totals(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Sum traffic by wheel class, overall and for each calendar month.

    `month` filters to one period: 'All', or a full or abbreviated English month name.
    """
    totals_df = traffic.compute_totals_by_period(
        read_table(spark, data_dir, "traffic_slots")
    )
    if month is None:
        return totals_df
    matches_month = month_number(col("period")) == month_number(lit(month))
    return totals_df.filter(matches_month | (col("period") == month))


def traffic_road_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the count sheets by wheel class for each road, with a grand total."""
    return traffic.compute_road_totals(read_table(spark, data_dir, "traffic_counts"))


def traffic_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discrepancies between each count sheet's total row and its detail rows."""
    return traffic.find_sheet_discrepancies(
        read_table(spark, data_dir, "traffic_counts")
    )


def accident_days_with_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table `accident_days`: each road's accident days with its traffic totals."""
    counts_df = read_table(spark, data_dir, "traffic_counts")
    accident_days_df = traffic.accident_days(read_accidents(spark, data_dir), counts_df)
    return save_output(accident_days_df, output_dir, "accident_days")


def accident_rate_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident involvement rates relative to traffic counts, per road and wheel class."""
    counts_df = read_table(spark, data_dir, "traffic_counts")
    return traffic.compute_involvement_rates(read_accidents(spark, data_dir), counts_df)
