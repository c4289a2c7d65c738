"""Per-station weather summaries: date coverage, value ranges, conditions and gaps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from roadcast.functions import times
from roadcast.operators.joins import lookup_join
from roadcast.operators.ordering import first_rows, last_rows
from roadcast.operators.rows import drop_missing, explode_labeled_rows
from roadcast.plans import weather
from roadcast.plans.weather import STATION_KEY, VARIABLES
from roadcast.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Bounds the rank error of a quantile to 1 in 1,000.
QUANTILE_ACCURACY = 1000
MAX_INTERPOLATED_HOURS = 24


def _unpivot_variables(
    df: DataFrame, id_columns: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    readings = {name: {"reading": col(name)} for name in variables}
    return df.select(*id_columns, explode_labeled_rows("variable", readings))


def _get_first_date_strings(raw: DataFrame) -> DataFrame:
    """Return the date strings for each station's first day with a valid time, parsing each once."""
    with_time = raw.select(
        *STATION_KEY, "obs_date", times.parse_clock(col("obs_time")).alias("clock")
    )
    date_strings = drop_missing(with_time, ["clock"]).drop("clock").distinct()
    days = drop_missing(
        date_strings.withColumn("day", weather.parse_reading_date()), ["day"]
    )
    rank = F.rank().over(Window.partitionBy(*STATION_KEY).orderBy("day"))
    return (
        days.withColumn("rank", rank)
        .filter(col("rank") == 1)
        .select(*STATION_KEY, "obs_date")
    )


def get_day_profile(
    raw: DataFrame, day: date | None = None, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return one day's readings per variable, defaulting to each station's earliest day."""
    if unknown := set(variables) - weather.UNITS.keys():
        raise ValueError(f"Not a measured variable: {', '.join(sorted(unknown))}")
    if day:
        rows = raw.filter(times.may_match_month_first_date(col("obs_date"), day))
        rows = rows.filter(weather.parse_reading_date() == day)
    else:
        rows = lookup_join(
            raw,
            materialize(_get_first_date_strings(raw)),
            [*STATION_KEY, "obs_date"],
            "left_semi",
        )
    rows = rows.select(
        "reading_id",
        *STATION_KEY,
        weather.parse_reading_timestamp().alias("ts"),
        *variables,
    )
    timestamped = drop_missing(rows, ["ts"])
    measurements = weather.parse_measurements()
    parsed = timestamped.distinct().withColumns(
        {name: measurements[name] for name in variables}
    )
    label = times.clock_label(col("ts")).alias("clock_label")
    return _unpivot_variables(
        parsed, ["reading_id", *STATION_KEY, "ts"], variables
    ).select("reading_id", "variable", *STATION_KEY, "ts", label, "reading")


def list_available_dates(raw: DataFrame) -> DataFrame:
    """List and number each station's dates that have a reading with a valid timestamp."""
    readings = weather.get_timestamped_readings(raw)
    days = readings.groupBy(*STATION_KEY, col("ts").cast("date").alias("obs_day")).agg(
        count_distinct("reading_id").alias("readings")
    )
    # Each window partition has one row per calendar day, regardless of reporting frequency.
    day_no = row_number().over(Window.partitionBy(*STATION_KEY).orderBy("obs_day"))
    return days.select(*STATION_KEY, "obs_day", day_no.alias("day_no"), "readings")


def get_time_bounds(raw: DataFrame) -> DataFrame:
    """Return each station's date range, last timestamp and forecast start one hour later."""
    readings = (
        weather.parse_readings(raw).select(*STATION_KEY, "reading_id", "ts").distinct()
    )
    return readings.groupBy(*STATION_KEY).agg(
        F.min("ts").cast("date").alias("first_day"),
        F.max("ts").cast("date").alias("last_day"),
        F.max("ts").alias("last_ts"),
        times.add_hours(F.max("ts"), 1).alias("forecast_start"),
        F.count("ts").alias("readings"),
    )


def get_head_and_tail(series: DataFrame, count: int = 5) -> DataFrame:
    """Return the first and last `count` rows of each clean series, numbered in timestamp order."""
    row_no = (col("idx") + 1).cast("int").alias("row_no")
    head = first_rows(series, STATION_KEY, ["ts"], count).withColumn(
        "side", lit("head")
    )
    tail = last_rows(series, STATION_KEY, ["ts"], count).withColumn("side", lit("tail"))
    combined = head.unionByName(tail.drop("series_rows"))
    return combined.select(*STATION_KEY, "side", row_no, "ts", *VARIABLES)


def count_conditions(raw: DataFrame) -> DataFrame:
    """Count each station's readings per condition, numbering its conditions in label order."""
    labelled = drop_missing(weather.parse_readings(raw), ["condition_text"])
    counts = labelled.groupBy(*STATION_KEY, "condition_text").agg(
        count_distinct("reading_id").alias("readings")
    )
    # Each window partition has one row per label, regardless of the number of readings.
    label_order = row_number().over(
        Window.partitionBy(*STATION_KEY).orderBy("condition_text")
    )
    return counts.withColumn("label_order", label_order)


def find_gaps(raw: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive timestamps of a clean series.

    Timestamps are compared within each day, which has at most 86,400 of them. Only each day's
    first and last timestamps are compared across days.
    """
    days = (
        weather.get_complete_readings(raw)
        .groupBy(*STATION_KEY, col("ts").cast("date"))
        .agg(sort_array(collect_set("ts")).alias("times"))
    )
    ts_pairs = arrays_zip("times", F.slice("times", 2, size("times")))
    intraday = days.select(*STATION_KEY, inline(ts_pairs).alias("gap_start", "gap_end"))
    day_bounds = days.select(
        *STATION_KEY,
        array_min("times").alias("first"),
        array_max("times").alias("last"),
    )
    previous_day_end = lag("last").over(
        Window.partitionBy(*STATION_KEY).orderBy("first")
    )
    intervals = intraday.union(
        day_bounds.select(*STATION_KEY, previous_day_end, "first")
    )
    gap_seconds = times.seconds_between(col("gap_start"), col("gap_end"))
    return intervals.filter(gap_seconds > threshold_seconds).withColumn(
        "gap_seconds", gap_seconds
    )


def compute_variable_stats(raw: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate `QUANTILES` per station and variable."""

    def build_summary(name: str) -> Column:
        estimates = percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY)
        return struct(
            F.count(name).alias("readings"),
            F.min(name).alias("lowest"),
            F.max(name).alias("highest"),
            *[estimates[i].alias(quantile) for i, quantile in enumerate(QUANTILES)],
        )

    return (
        weather.parse_readings(raw)
        .select(*STATION_KEY, "reading_id", *VARIABLES)
        .distinct()
        .groupBy(*STATION_KEY)
        .agg(*[build_summary(name).alias(name) for name in VARIABLES])
        .unpivot(STATION_KEY, None, "variable", "summary")
        .select(*STATION_KEY, "variable", "summary.*")
        .filter(col("readings") > 0)
    )


def compute_daily_summaries(readings: DataFrame) -> DataFrame:
    """Aggregate distinct timestamped readings per station and day, ignoring null measurements."""
    return readings.groupBy(*STATION_KEY, col("ts").cast("date").alias("obs_day")).agg(
        F.count("*").alias("readings"),
        F.min("temperature_f").alias("min_temperature_f"),
        F.max("temperature_f").alias("max_temperature_f"),
        *[avg(name).alias(f"mean_{name}") for name in VARIABLES],
    )


def resample_hourly(
    series: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Resample a clean series to hourly means, and fill gaps of up to `max_gap_hours` hours.

    A filled hour has 0 `readings`, linearly interpolated values and a forward-filled condition.
    """
    start, step = col("hour_start"), col("step")
    hourly = series.groupBy(
        *STATION_KEY, times.slot_start(col("ts"), 60).alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        *(avg(name).alias(name) for name in VARIABLES),
        min_by("condition_text", "ts").alias("condition_text"),
    )
    # Each window partition has one row per calendar hour, regardless of reporting frequency.
    next_row = lead(struct(start, *VARIABLES)).over(
        Window.partitionBy(*STATION_KEY).orderBy(start)
    )
    span_hours = (
        times.seconds_between(start, col("following.hour_start")) / 3600
    ).cast("int")
    steps = sequence(
        lit(0), when(span_hours - 1 <= max_gap_hours, span_hours - 1).otherwise(0)
    )

    def interpolate(name: str) -> Column:
        delta = col("following")[name] - col(name)
        return (
            col(name) + when(step > 0, delta * step / span_hours).otherwise(0)
        ).alias(name)

    return (
        hourly.withColumn("following", next_row)
        .withColumn("step", explode(steps))
        .select(
            *STATION_KEY,
            times.add_hours(start, step).alias("hour_start"),
            when(step == 0, col("readings")).otherwise(0).alias("readings"),
            *map(interpolate, VARIABLES),
            "condition_text",
        )
    )
