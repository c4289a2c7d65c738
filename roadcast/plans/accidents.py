"""Parse, validate and summarize accident reports. All summaries include duplicate reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    month,
    nullif,
    trunc,
    xxhash64,
)

from roadcast.functions import times
from roadcast.functions.geo import is_valid_coordinate
from roadcast.functions.lists import conditional_array
from roadcast.functions.numbers import total
from roadcast.functions.text import clean_label
from roadcast.operators.ordering import first_rows
from roadcast.operators.rows import drop_missing, with_subtotals
from roadcast.plans.vehicles import WHEEL_COLUMNS

MAIN_ROAD = "4"
COUNT_COLUMNS = ["vehicles", *WHEEL_COLUMNS]
CELLS_PER_DEGREE = 100
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def typed_accidents(raw_df: DataFrame) -> DataFrame:
    """Parse the day-first `accident_date` and add timestamp `ts`; invalid values become null."""
    dated_df = raw_df.withColumn(
        "accident_date",
        times.parse_date(col("accident_date"), times.DateOrder.DAY_FIRST),
    )
    ts = times.combine_date_time(col("accident_date"), col("accident_time")).alias("ts")
    location_cols = ["road", "province", "lat", "lon"]
    return dated_df.select(
        "accident_id", "accident_date", ts, *location_cols, *COUNT_COLUMNS, "station_id"
    )


def accident_listing(raw_df: DataFrame) -> DataFrame:
    """Parse accidents for display, converting empty strings to null to match the CSV reader."""
    text_cols = {name: nullif(col(name), lit("")) for name in ("road", "province")}
    return typed_accidents(raw_df).withColumns(text_cols)


def filter_with_road_and_time(accidents_df: DataFrame, time_col: str) -> DataFrame:
    """Keep typed accidents with a non-null `road` and `time_col` (`accident_date` or `ts`)."""
    return drop_missing(accidents_df.filter(col("road").isNotNull()), [time_col])


def _has_position() -> Column:
    lon, lat = col("lon"), col("lat")
    return is_valid_coordinate(lon, lat) & ((lon != 0) | (lat != 0))


def _accident_and_vehicle_aggs() -> list[Column]:
    return [count("*").alias("accidents"), total("vehicles").alias("vehicles")]


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Add `faults`, the names of the validation checks that each raw record fails."""
    content_cols = [name for name in raw_df.columns if name != "accident_id"]
    # Join on the ID rather than the content so heavily duplicated reports do not skew the join.
    originals_df = raw_df.groupBy(*content_cols).agg(
        F.min("accident_id").alias("original_id")
    )
    flagged_df = raw_df.join(
        originals_df.select("original_id"),
        col("accident_id") == col("original_id"),
        "left",
    )
    vehicle_class_total = sum(col(name).cast("decimal(20)") for name in WHEEL_COLUMNS)
    checks = {
        "bad_date": times.parse_date(
            col("accident_date"), times.DateOrder.DAY_FIRST
        ).isNull(),
        "bad_time": times.parse_clock(col("accident_time")).isNull(),
        "no_road": clean_label(col("road")).isNull(),
        "bad_position": ~_has_position(),
        "bad_count": least(*[coalesce(name, lit(-1)) for name in COUNT_COLUMNS]) < 0,
        "sum_mismatch": col("vehicles") != vehicle_class_total,
        "repeat": col("original_id").isNull(),
    }
    errors = conditional_array((failed, lit(name)) for name, failed in checks.items())
    return flagged_df.select(*raw_df.columns, errors.alias("faults"))


def accidents_per_road(accidents_df: DataFrame) -> DataFrame:
    """Count accidents per road, regardless of date or position."""
    return accidents_df.groupBy("road").agg(count("*").alias("accidents"))


def aggregate_by_calendar_month(accidents_df: DataFrame) -> DataFrame:
    """Count accidents and vehicles per road and calendar month across years. Supports streaming."""
    month_no = month("accident_date").alias("month_no")
    valid_df = filter_with_road_and_time(accidents_df, "accident_date")
    return valid_df.groupBy("road", month_no).agg(*_accident_and_vehicle_aggs())


def aggregate_by_day(accidents_df: DataFrame) -> DataFrame:
    """Count accidents and vehicles per road and date."""
    valid_df = filter_with_road_and_time(accidents_df, "accident_date")
    return valid_df.groupBy("road", "accident_date").agg(*_accident_and_vehicle_aggs())


def monthly_vehicles(accidents_df: DataFrame, road: str = MAIN_ROAD) -> DataFrame:
    """Sum the vehicles involved on one road for each calendar month that had an accident."""
    monthly_df = aggregate_by_calendar_month(accidents_df.filter(col("road") == road))
    month_name = times.month_name(col("month_no"), short=True).alias("month_name")
    return monthly_df.select("month_no", month_name, "vehicles")


def road_month_summary(accidents_df: DataFrame) -> DataFrame:
    """Roll up accident and vehicle totals at each `grain`: road and month, road, and overall."""
    monthly_df = (
        filter_with_road_and_time(accidents_df, "accident_date")
        .groupBy("road", trunc("accident_date", "month").alias("month_start"))
        .agg(
            count("*").alias("accidents"),
            *[total(name).alias(name) for name in COUNT_COLUMNS]
        )
    )
    keys = ["road", "month_start"]
    measures = ["accidents", *COUNT_COLUMNS]
    rollup_df = with_subtotals(
        monthly_df, keys, *[total(name).alias(name) for name in measures]
    )
    grain = lit(["all", "road", "month"])[col("depth")]
    return rollup_df.select(grain.alias("grain"), *keys, *measures)


def time_profile(accidents_df: DataFrame) -> DataFrame:
    """Return the count and share of each road's accidents by weekday (Monday is 0) and hour."""
    keys = ["road", "day_of_week", "hour_of_day"]
    valid_df = filter_with_road_and_time(accidents_df, "ts").withColumns(
        times.calendar_fields(col("ts"))
    )
    hourly_df = valid_df.groupBy(*keys).agg(count("*").alias("accidents"))
    # Each window partition has at most 168 rows, one per hour of the week.
    share = col("accidents") / F.sum("accidents").over(Window.partitionBy("road"))
    is_day = times.is_daylight(col("hour_of_day"))
    return hourly_df.select(
        *keys, is_day.alias("is_day"), "accidents", share.alias("road_share")
    )


def rank_hotspot_cells(accidents_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each road's `top_n` grid cells (about 1 km), ranked by accidents and then vehicles."""
    cell_cols = [
        floor(CELLS_PER_DEGREE * col(coord_col)).cast("int").alias(name)
        for name, coord_col in (("cell_y", "lat"), ("cell_x", "lon"))
    ]
    valid_df = accidents_df.filter(col("road").isNotNull() & _has_position())
    cell_counts_df = valid_df.groupBy("road", *cell_cols).agg(
        *_accident_and_vehicle_aggs()
    )
    order_by = [desc("accidents"), desc("vehicles"), "cell_y", "cell_x"]
    return first_rows(cell_counts_df, ["road"], order_by, top_n).select(
        "road",
        (col("idx") + 1).alias("spot_rank"),
        "cell_y",
        "cell_x",
        "accidents",
        "vehicles",
    )


def estimate_distinct_slots(accidents_df: DataFrame) -> DataFrame:
    """Estimate distinct (station, half-hour slot) pairs with an accident, per road and overall.

    The overall estimate merges the per-road HyperLogLog sketches.
    """
    valid_df = filter_with_road_and_time(
        accidents_df.filter(col("station_id").isNotNull()), "ts"
    )
    slot_hash = xxhash64("station_id", times.slot_start(col("ts")))
    sketches_df = valid_df.groupBy("road").agg(
        count("*").alias("accidents"),
        hll_sketch_agg(slot_hash, SKETCH_PRECISION).alias("sketch"),
    )
    slot_estimate = coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0))
    rollup_df = with_subtotals(
        sketches_df,
        ["road"],
        total("accidents").alias("accidents"),
        slot_estimate.alias("slots"),
    )
    return rollup_df.select(
        (col("depth") == 0).alias("is_total"), "road", "accidents", "slots"
    )
