"""Aggregate traffic by wheel class from count sheets and dated totals, and join it to accidents."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    month,
    struct,
    try_divide,
    when,
)

from roadcast.functions import times
from roadcast.functions.numbers import total
from roadcast.operators.rows import explode_labeled_rows, with_subtotals
from roadcast.plans.accidents import aggregate_by_day
from roadcast.plans.vehicles import TOTAL_COLUMNS, WHEEL_CLASSES, WHEEL_COLUMNS

logger = logging.getLogger(__name__)

# Value of the road column that marks a count sheet's total row.
TOTAL_ROW_LABEL = "รวม"


def _aggregate_by_road(counts: DataFrame) -> DataFrame:
    sums = [
        total(column).alias(name) for column, name in zip(WHEEL_COLUMNS, TOTAL_COLUMNS)
    ]
    detail_rows = counts.filter(~col("road").eqNullSafe(TOTAL_ROW_LABEL))
    return detail_rows.groupBy("road").agg(count("*").alias("count_lines"), *sums)


def compute_road_totals(counts: DataFrame) -> DataFrame:
    """Sum traffic counts per road and overall, excluding the sheets' own total rows."""
    measures = ["count_lines", *TOTAL_COLUMNS]
    rollup = with_subtotals(
        _aggregate_by_road(counts), ["road"], *[total(m).alias(m) for m in measures]
    )
    return rollup.select((col("depth") == 0).alias("is_total"), "road", *measures)


def find_sheet_discrepancies(counts: DataFrame) -> DataFrame:
    """Return sheets and classes whose stated total is missing or differs from the computed sum."""
    is_total = col("road").eqNullSafe(TOTAL_ROW_LABEL)
    sums = [
        struct(
            total(when(~is_total, col(column))).alias("counted"),
            F.sum(when(is_total, col(column))).alias("stated"),
        ).alias(wheel_class)
        for wheel_class, column in zip(WHEEL_CLASSES, WHEEL_COLUMNS)
    ]
    totals = (
        counts.groupBy("sheet_id")
        .agg(*sums)
        .unpivot("sheet_id", None, "wheel_class", "sums")
    )
    difference = col("sums.stated") - col("sums.counted")
    return totals.filter(~difference.eqNullSafe(0)).select(
        "sheet_id", "wheel_class", "sums.*", difference.alias("difference")
    )


def _class_total_columns(slots: DataFrame) -> list[Column]:
    labels = dict(zip(TOTAL_COLUMNS, WHEEL_CLASSES.values()))
    return [
        total(name).alias(label)
        for name, label in labels.items()
        if name in slots.columns
    ]


def compute_totals_by_period(slots: DataFrame) -> DataFrame:
    """Sum each wheel class per calendar month and for 'All', which includes undated rows."""
    month_no = month(times.parse_date(col("slot_date"), times.DateOrder.MONTH_FIRST))
    sums = [total(name).alias(name) for name in TOTAL_COLUMNS]
    monthly_totals = slots.groupBy(month_no.alias("month_no")).agg(*sums)
    calendar = slots.sparkSession.range(1, 13, numPartitions=1).toDF("month_no")
    month_name = times.month_name(col("month_no").cast("int"), short=True)
    periods = array_compact(array(lit("All"), month_name))
    return (
        monthly_totals.unionByName(calendar, allowMissingColumns=True)
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*_class_total_columns(slots))
        .unpivot("period", None, "vehicle_type", "vehicles")
    )


def sum_available_classes(slots: DataFrame) -> DataFrame:
    """Sum the available class columns. If there are none, warn and return a ('none', null) row."""
    sums = _class_total_columns(slots)
    if not sums:
        logger.warning("None of the columns %s is a vehicle class", slots.columns)
        sums = [F.sum(lit(None).cast("long")).alias("none")]
    return slots.agg(*sums).unpivot([], None, "vehicle_type", "vehicles")


def accident_days(accidents: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join daily accidents to road traffic totals, which are null for roads with no counts."""
    return aggregate_by_day(accidents).join(
        _aggregate_by_road(counts).drop("count_lines"), "road", "left"
    )


def compute_involvement_rates(accidents: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute vehicles involved in accidents per thousand counted, by road and wheel class."""
    involved = accidents.select("road", *WHEEL_COLUMNS)
    counted = counts.select("road", *WHEEL_COLUMNS).toDF("road", *TOTAL_COLUMNS)
    road_totals = (
        involved.unionByName(counted, allowMissingColumns=True)
        .filter(col("road") != TOTAL_ROW_LABEL)
        .groupBy("road")
        .agg(*[total(name).alias(name) for name in WHEEL_COLUMNS + TOTAL_COLUMNS])
    )
    class_columns = {
        name: {"involved": col(f"wheels_{name}"), "counted": col(f"total_{name}")}
        for name in WHEEL_CLASSES
    }
    rate = try_divide(1000.0 * col("involved"), col("counted"))
    per_class = road_totals.select(
        "road", explode_labeled_rows("wheel_class", class_columns)
    )
    return per_class.withColumn("per_thousand", rate)
