"""Column expressions for dates, times and calendar fields.

All timestamps are local wall-clock times (`timestamp_ntz`), and no expression here depends on the
session time zone. Unparseable text returns null instead of raising an error.
"""

from datetime import date
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    explode,
    format_string,
    get,
    instr,
    lit,
    lower,
    regexp_replace,
    sequence,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    weekday,
    when,
)

from roadcast.functions.text import PADDING_PATTERN, recode, trim

# English month names; the first three letters form the abbreviation.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
FIRST_DAYLIGHT_HOUR, LAST_DAYLIGHT_HOUR = 6, 17

_YEAR = r"((?!0000)\d{4})"
_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/{_YEAR}|{_YEAR}-(\d\d)-(\d\d)"
_MINUTES_SECONDS = r":[0-5]\d(?::[0-5]\d)?"
_TIME_OF_DAY_PATTERN = rf"(?:1[0-2]|0?[1-9]){_MINUTES_SECONDS} [AaPp][Mm]|(?:[01]?\d|2[0-3]){_MINUTES_SECONDS}"


class DateOrder(Enum):
    """Field order of slash-separated dates. Each value lists the year-month-day templates to try."""

    MONTH_FIRST = ("$3$4-$1$5-$2$6",)
    DAY_FIRST = ("$3$4-$2$5-$1$6",)
    DAY_FIRST_IF_POSSIBLE = DAY_FIRST + MONTH_FIRST


def _rewrite_with_pattern(text: Column, pattern: str, template: str) -> Column:
    """Trim, validate and reformat text in one regex pass. Invalid text leaves all groups empty."""
    catch_all_pattern = (
        rf"(?s)^(?:{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}|.*)\z"
    )
    return regexp_replace(text, catch_all_pattern, template)


def parse_date(text: Column, order: DateOrder) -> Column:
    """Parse a valid date in `yyyy-MM-dd` format, or slash-separated in the given field order."""
    candidates = [
        _rewrite_with_pattern(text, _DATE_PATTERN, template) for template in order.value
    ]
    return coalesce(*[candidate.try_cast("date") for candidate in candidates])


def parse_clock(text: Column) -> Column:
    """Parse `h:mm[:ss] AM`, `h:mm[:ss] PM` or `H:mm[:ss]` into seconds since midnight."""
    is_valid = text.rlike(
        rf"^{PADDING_PATTERN}(?:{_TIME_OF_DAY_PATTERN}){PADDING_PATTERN}\z"
    )
    # In valid input, the fields are at fixed offsets from the first colon.
    colon_pos = instr(text, ":")
    hour = trim(substring_index(text, ":", 1)).try_cast("int")
    minute, second = (
        substring(text, colon_pos + offset, 2).try_cast("int") for offset in (1, 4)
    )
    second = when(substring(text, colon_pos + 3, 1) == ":", second).otherwise(0)
    hour_cycle = when(text.contains("M") | text.contains("m"), 12).otherwise(24)
    pm_offset = when(text.contains("P") | text.contains("p"), 12).otherwise(0)
    return when(is_valid, (hour % hour_cycle + pm_offset) * 3600 + minute * 60 + second)


def combine_date_time(day: Column, time_text: Column) -> Column:
    """Combine a date and a time string into a timestamp; null if either is missing or invalid."""
    return timestamp_add("SECOND", parse_clock(time_text), day.cast("timestamp_ntz"))


def add_hours(ts: Column, hours: Column | int) -> Column:
    """Add whole hours to a timestamp, preserving its minutes and seconds."""
    return timestamp_add("HOUR", lit(hours), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of wall-clock seconds from `start` to `end`."""
    return (end - start).cast("long")


def slot_start(ts: Column, minutes: int = 30) -> Column:
    """Floor a timestamp to the start of its time slot, with slots aligned to midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    midnight = ts.cast("date").cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def period_start(column: str, period: str) -> Column:
    """Truncate a date or timestamp to the start date of its 'day', 'week' or 'month'."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"A period is a day, week or month, not {period!r}")
    day = col(column).cast("date")
    return day if period == "day" else trunc(day, period)


def is_daylight(hour: Column) -> Column:
    """Check whether an hour of the day is between 06:00 (inclusive) and 18:00 (exclusive)."""
    return hour.between(FIRST_DAYLIGHT_HOUR, LAST_DAYLIGHT_HOUR)


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Return a timestamp's hour, weekday (Monday is 0) and month, keyed by column name."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": weekday(ts),
        "month_no": F.month(ts),
    }


def month_name(month_no: Column, short: bool = False) -> Column:
    """Return the English name for a month number, or null if it is outside 1 to 12."""
    return get(lit([name[:3] if short else name for name in MONTH_NAMES]), month_no - 1)


def month_number(name: Column) -> Column:
    """Map a full or abbreviated English month name to its number, ignoring case; null if unknown."""
    names = [*MONTH_NAMES, *(month[:3] for month in MONTH_NAMES)]
    return recode(
        lower(trim(name)), {month.lower(): n % 12 + 1 for n, month in enumerate(names)}
    )


def may_match_month_first_date(text: Column, day: date) -> Column:
    """Check whether text could parse to `day`, using a predicate that supports Parquet pushdown."""
    date_strings = {
        day.isoformat(),
        *(f"{day.month}/{day.day:0{n}}/{day.year:04}" for n in (1, 2)),
    }
    return reduce(or_, map(text.contains, sorted(date_strings)))


def clock_label(ts: Column) -> Column:
    """Format a timestamp as zero-padded 24-hour `HH:mm`."""
    return when(ts.isNotNull(), format_string("%02d:%02d", F.hour(ts), F.minute(ts)))


def format_month_first_date(day: Column) -> Column:
    """Format a date as month/day/year without leading zeros."""
    return date_format(day, "M/d/yyyy")


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per date from `first_day` to `last_day`, inclusive."""
    if first_day > last_day:
        raise ValueError(
            f"The period starts on {first_day}, after its end on {last_day}"
        )
    return explode(sequence(lit(first_day), lit(last_day)))
