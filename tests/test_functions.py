"""Tests for column expressions, using synthetic and often deliberately malformed strings."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, struct

from roadcast.functions import geo, markup, text, times
from roadcast.functions.times import DateOrder
from tests.awkward import BAD_TIMES, BAD_DATES, BAD_NUMBERS
from tests.support import get_physical_plan


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_trim_and_parse_number_strip_the_same_whitespace(apply):
    candidates = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + ["\u200b"]
    padded = [f"{space}7{space}" for space in candidates]
    is_space = [space in text.WHITE_SPACE for space in candidates]
    assert [value == "7" for value in apply(text.trim, padded)] == is_space
    assert [value == 7 for value in apply(text.parse_number, padded)] == is_space


def test_parse_number_accepts_optional_units(apply):
    cases = {"81 °F": 81, "81°F": 81, "\t-0.5\xa0°F ": -0.5, "+8°F1": 81, "81 °f": None}
    cases |= dict.fromkeys(BAD_NUMBERS)
    assert apply(lambda value: text.parse_number(value, ["°F"]), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("order", "wanted"),
    [
        (DateOrder.MONTH_FIRST, [date(2024, 2, 1), date(2024, 2, 29), None]),
        (DateOrder.DAY_FIRST, [date(2024, 1, 2), None, date(2024, 6, 26)]),
        (
            DateOrder.DAY_FIRST_IF_POSSIBLE,
            [date(2024, 1, 2), date(2024, 2, 29), date(2024, 6, 26)],
        ),
    ],
)
def test_parse_date_respects_date_order(apply, order, wanted):
    inputs = [
        "2/1/2024",
        " 02/29/2024\xa0",
        "26/6/2024",
        "2024-01-02",
        "2023-02-29",
        *BAD_DATES,
    ]
    actual = apply(lambda value: times.parse_date(value, order), inputs)
    assert actual == [*wanted, date(2024, 1, 2), None, *[None] * len(BAD_DATES)]


def test_parse_clock_accepts_12_and_24_hour_formats(apply):
    cases = dict.fromkeys([*BAD_TIMES, "1:00:00:00", "1:00 PM\nx"])
    for hour in range(24):
        ts = datetime(2024, 1, 1, hour, 7, 9)
        seconds = hour * 3600 + 420
        cases |= {f"{ts:%I:%M %p}".lstrip("0"): seconds, f"{hour}:07": seconds}
        cases |= {
            f"{ts:%I:%M:%S %p}".lower(): seconds + 9,
            f" {ts:%H:%M:%S}\n": seconds + 9,
        }
    assert apply(times.parse_clock, cases) == list(cases.values())


def test_parse_clock_ignores_surrounding_whitespace(apply):
    seconds_by_time = {
        "12:05 aM": 300,
        "12:05:06 Pm": 43_506,
        "12:05": 43_500,
        "9:05:06": 32_706,
    }
    cases = {
        f"{space}{time_str}{space * 3}": seconds
        for space in text.WHITE_SPACE
        for time_str, seconds in seconds_by_time.items()
    }
    assert apply(times.parse_clock, cases) == list(cases.values())


@pytest.mark.parametrize("parse", [times.parse_clock, text.parse_number])
def test_time_and_number_parsers_avoid_regexp_and_split_functions(spark, parse):
    plan = get_physical_plan(spark.range(1).select(parse(col("id").cast("string"))))
    assert "regexp_" not in plan and "split(" not in plan


def test_time_arithmetic_ignores_daylight_saving(apply):
    def build_time_fields(ts):
        next_ts = times.add_hours(ts, 1)
        return struct(
            times.slot_start(next_ts),
            times.clock_label(next_ts),
            times.seconds_between(ts, next_ts),
        )

    actual = apply(
        build_time_fields, [datetime(2024, 3, 10, 1, 59, 59)], "timestamp_ntz"
    )
    assert actual == [(datetime(2024, 3, 10, 2, 30), "02:59", 3600)]


def test_month_names(apply):
    assert apply(times.month_name, [1, 12, 0, 13, None], "int") == [
        "January",
        "December",
        *[None] * 3,
    ]


def test_fixed_decimals_have_no_exponent_or_separator(apply):
    actual = apply(
        lambda value: text.format_fixed_decimals(value, 4),
        [1e-9, 1.5e7, -0.12346, None],
        "double",
    )
    assert actual == ["0.0000", "15000000.0000", "-0.1235", None]


def test_path_length_uses_great_circle_distance(apply):
    paths = [
        [[0.0, 0.0], [90.0, 0.0], [90.0, 90.0]],
        [[179.0, 0.0], [-179.0, 0.0]],
        [[1.0, 1.0]],
    ]
    metres_per_degree = math.radians(geo.EARTH_RADIUS_M)
    actual = apply(geo.path_length_m, paths, "array<array<double>>")
    assert actual == pytest.approx([180 * metres_per_degree, 2 * metres_per_degree, 0])


@pytest.mark.parametrize(
    ("page", "wanted"),
    [
        (
            "<table><tr><td title='a>b' x=it's>1<b>2</b></td><td></td></tr></table>",
            [["12", ""]],
        ),
        (
            "<TABLE\n><TR><TH>h</TH><TD >a < b > c</TD ></TR><tr></tr></TABLE>",
            [["a < b > c"], []],
        ),
        (
            "<table><tr><td>&amp;amp; &#x41;&apos;&mdash;&lt;b&gt;</td></tr></table>",
            [["&amp; A'—<b>"]],
        ),
        (
            "<table><tr><td>&nbsp; a\n\t&emsp;b<br>c<!-- d > e --> </td></tr></table>",
            [["a bc"]],
        ),
        (
            "<table><thead><tr><td>h<tbody><tr><td>1<td>2<tr><td>3</table>",
            [["1", "2"], ["3"]],
        ),
        (
            "<tr><td>no table</td></tr><script>'<table><tr><td>x</td></tr></table>'</script>",
            [],
        ),
        (
            "<table><tr><td>" + "<time>x</time>" * 50_000 + "</td></tr></table>",
            [["x" * 50_000]],
        ),
    ],
    ids=[
        "attributes",
        "case",
        "entities",
        "spaces",
        "omitted ends",
        "outside",
        "huge cell",
    ],
)
def test_extracted_cell_text_matches_browser_rendering(spark, page, wanted):
    df = spark.range(1).select(explode(markup.body_rows(lit(page))).alias("cells"))
    actual = [
        row[0] for row in df.select(markup.extract_cell_texts(col("cells"))).collect()
    ]
    assert actual == wanted
