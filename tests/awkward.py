"""Small raw tables covering many edge cases. All rows, including malformed text, are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from roadcast.plans.slots import DAY, NIGHT
from roadcast.plans.traffic import TOTAL_ROW_LABEL

# The generated timestamps span 02:00 on 10 March, a daylight saving gap in many time zones.
START = datetime(2024, 3, 9)
BAD_DATES = [
    None,
    "",
    "date",
    "2/30/2024",
    "13/13/2024",
    "1/1/24",
    "2024-1-5",
    "nan",
    "1/1/0000",
]
BAD_TIMES = [
    None,
    " ",
    "24:30",
    "0:30 AM",
    "13:00 PM",
    "9:60",
    "9",
    "9:00AM",
    "NaN",
    "9:0",
]
BAD_NUMBERS = [
    None,
    "",
    "--",
    "NaN",
    "27 °C",
    "29,81",
    "1e3",
    ".5",
    "5.",
    "Infinity",
    "7 8",
    "๗",
]
CONDITIONS = [
    "Fair",
    "fair",
    " Fair\xa0",
    "Rain",
    'Rain, "heavy"',
    "ฝน",
    "🌧",
    "\uffed",
    "",
    None,
]
ROADS = ["4", "4", "4", "42", "4;43", "4 ", "", " ", 'a,"b"\nc', TOTAL_ROW_LABEL, None]


def _maybe_replace(
    rng: Random, value: object, replacements: list, probability: float = 0.04
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _make_date_and_time(rng: Random, ts: datetime, day_first: bool) -> tuple:
    first, second = (ts.day, ts.month) if day_first else (ts.month, ts.day)
    date_variants = [
        f"{first}/{second}/{ts.year}",
        f"\t{first:02}/{second:02}/{ts.year} ",
        f"{ts:%Y-%m-%d}",
    ]
    time_variants = [
        f"{ts:%I:%M:%S %p}",
        f"{ts:%I:%M:%S %p}\u2003".lower(),
        f"{ts.hour}:{ts:%M:%S}",
    ]
    if not ts.second:
        time_variants += [f"{ts:%I:%M %p}".lstrip("0"), f"{ts:%H:%M}"]
    date_str = _maybe_replace(rng, rng.choice(date_variants), BAD_DATES)
    return date_str, _maybe_replace(rng, rng.choice(time_variants), BAD_TIMES)


def _make_measurement(rng: Random, value: float, unit: str) -> object:
    variants = [
        f"{value} {unit}",
        f"{value}{unit}{unit}",
        f" {value}\xa0{unit}\n",
        f"{value:+}",
    ]
    return _maybe_replace(rng, rng.choice(variants), [*BAD_NUMBERS, unit])


def _make_readings(rng: Random) -> list[tuple]:
    intervals_by_station = {
        1: [3600] * 330,
        2: [610] * 120,
        3: [3601, 40 * 86400, 3600] * 2,
        -4: [0] * 9,
    }
    rows = []
    for station_id, intervals in intervals_by_station.items():
        ts = START
        for interval in intervals:
            ts += timedelta(seconds=interval)
            for _ in range(rng.choice([1, 1, 1, 2])):
                measurements = [
                    _make_measurement(rng, rng.randint(-5, 99), "°F"),
                    _make_measurement(rng, rng.randint(30, 100), "%"),
                    _make_measurement(
                        rng, rng.randint(0, 20), rng.choice(["mph", "km/h"])
                    ),
                    _make_measurement(rng, 29.9, "in"),
                ]
                fetched_at = START + timedelta(days=rng.choice([1, 1, 30]))
                date_and_time = _make_date_and_time(rng, ts, False)
                condition = rng.choice(CONDITIONS)
                rows.append(
                    (
                        len(rows),
                        station_id,
                        *date_and_time,
                        *measurements,
                        condition,
                        fetched_at,
                    )
                )
    rows.append((-1, 5, *[None] * 7, START))
    return rows + rows[:40] + rows[:1] * 30


def _make_page_html(rng: Random) -> str | None:
    def make_row(num_cells: int, tag: str = "td") -> str:
        cell_texts = [
            _maybe_replace(rng, f"{rng.randint(1, 12)}:30 AM", ["", "noon"], 0.2),
            rng.choice(["<b>81</b>&nbsp;&deg;F", "79&#176;F", "--", " &deg;F"]),
            "70",
            rng.choice(["84%", "8<i>4</i> %"]),
            "N",
            rng.choice(["3 mph", "5\n km/h", "Calm"]),
            "0",
            "29.9&#160;in",
            "0 in",
            rng.choice(["Rain, &quot;heavy&quot;", "&amp;lt; in", "a\\b", ""]),
            "extra",
        ]
        return (
            "<tr>"
            + "".join(
                f"<{tag} class=c>{text}</{tag}>" for text in cell_texts[:num_cells]
            )
            + "</tr>"
        )

    body = "".join(
        make_row(rng.choice([9, 10, 10, 11]), rng.choice(["td", "TD"]))
        for _ in range(4)
    )
    table_html = f"<table><thead>{make_row(10)}</thead>{body}{make_row(10, 'th')}<tfoot>{make_row(10)}</tfoot></table>"
    invalid_pages = [None, "", "<p>Error</p>", f"<table>{make_row(2)}</table>"]
    return _maybe_replace(
        rng,
        f"{table_html}<TABLE><tbody>{make_row(10) * 2}</tbody></TABLE>",
        invalid_pages,
        0.4,
    )


def _make_pages(rng: Random) -> list[tuple]:
    page_dates = [
        date(2023, 12, 31),
        date(2024, 3, 10),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 12, 31),
    ]
    fetch_times = [START, START + timedelta(days=1)]
    rows = [
        (
            page_id,
            rng.randint(1, 4),
            rng.choice(page_dates),
            rng.choice(fetch_times),
            _make_page_html(rng),
        )
        for page_id in range(50)
    ]
    return [*rows, (99, 9, date(2025, 1, 1), START, "<p>Too late</p>")]


def _make_accidents(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        ts = START + timedelta(
            minutes=rng.choice([30, 30, 7, 1440]) * rng.randint(0, 400)
        )
        coordinates = [
            _maybe_replace(
                rng,
                rng.uniform(-0.012, 0.012),
                [None, math.nan, 0.0, 200.0, math.inf],
                0.1,
            )
            for _ in range(2)
        ]
        vehicle_counts = [
            _maybe_replace(rng, count, [None, -1, 3], 0.1) for count in (2, 1, 1, 0)
        ]
        road_and_province = rng.choice(ROADS), rng.choice(
            ["East", "West", "", None, "a\r\nb\r", '#\\""']
        )
        station_id = rng.choice([1, 1, 2, 3, 77, None])
        rows.append(
            (
                *_make_date_and_time(rng, ts, True),
                *road_and_province,
                *coordinates,
                *vehicle_counts,
                station_id,
            )
        )
    rows += (
        rows[:20]
        + [(None,) * 11] * 2
        + [("1/1/2024", "1:00", "7", "", 0.0, -0.0, *[None] * 5)]
    )
    return [(1000 - i, *row) for i, row in enumerate(rows)]


def _make_slots(rng: Random) -> list[tuple]:
    rows = []
    for station_id, count in {1: 260, 2: 60, 3: 5}.items():
        for _ in range(count):
            ts = START + timedelta(hours=rng.randint(0, 200))
            date_and_time = _make_date_and_time(
                rng, ts, day_first=ts.day < 13 or rng.random() < 0.5
            )
            measurements = [
                _maybe_replace(rng, rng.uniform(60, 90), [None, math.nan])
                for _ in range(2)
            ]
            day_night = _maybe_replace(
                rng, rng.choice([DAY, NIGHT]), [None, "day", f"{DAY} "]
            )
            labels = [
                _maybe_replace(rng, rng.choice([0, 0, max_value]), [None], 0.02)
                for max_value in (1, 3, 2, 0)
            ]
            rows.append(
                (
                    station_id,
                    *date_and_time,
                    *measurements,
                    29.9,
                    rng.choice(CONDITIONS),
                    day_night,
                    *labels,
                )
            )
    valid_slot = "1/1/2022", "0:00", 70.0, 70.0, 29.9, "Fair", DAY, 0, 0, 0, 0
    rows += [(4, *valid_slot)] * 24 + [(5, *valid_slot)] * 25
    return [(1000 - i, *row) for i, row in enumerate(rows)]


def _make_ways_and_nodes(rng: Random) -> tuple[list[tuple], list[tuple]]:
    nodes = [
        (node_id, rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01))
        for node_id in range(40)
    ]
    highway_classes = ["trunk", "trunk_link", "primary", "Primary", "service", None]
    ways = [
        (
            way_id,
            rng.choice(ROADS),
            rng.choice(highway_classes),
            rng.choices(range(42), k=way_id % 5),
        )
        for way_id in range(60)
    ]
    ways += [
        (60, "still", "trunk", [1, 1]),
        (61, "4", "trunk", [1, 2, 3, 1]),
        (62, "43", "trunk", [2, 1]),
    ]
    nodes += [(50, 0.001, 0.009), (51, 0.002, 0.008), (52, 0.5, 0.5)]
    ways += [(63, "4", "trunk_link", [50, 51, 50]), (64, "407", "primary", [51, 52])]
    return ways + ways[:9], nodes + nodes[:9]


def _make_road_features(rng: Random) -> list[tuple]:
    line = [[100, -7.25], [100.1234567890123, 1e-7]]
    geometries = [
        {"type": "LineString", "coordinates": line},
        {"coordinates": [line, line[::-1]], "type": "MultiLineString"},
        {"type": "MultiLineString", "coordinates": []},
        {"type": "LineString", "coordinates": []},
        {"type": "Polygon", "coordinates": [line]},
        {"type": "Point", "coordinates": line[0]},
        None,
    ]
    properties = [{"ref": road, "highway": "trunk"} for road in ROADS] + [
        {"ref": 4},
        {},
        None,
    ]
    features = [
        json.dumps(
            {"geometry": rng.choice(geometries), "properties": rng.choice(properties)}
        )
        for _ in range(70)
    ]
    malformed_features = [
        features[0][:-1],
        features[0] + "x",
        f"{features[0]},{features[1]}",
        "{'ref': '4'}",
        "",
        "[{}]",
        "null",
    ]
    return list(enumerate([*features, *malformed_features, " {} "]))


def _make_training_logs(rng: Random) -> list[tuple]:
    tags = ["Loss/Test", "Loss/Test", "Loss/Train", "MAE/Test", "R2/Test", "loss/test"]
    values = [
        0.5,
        0.25,
        0.12345678,
        1e-9,
        -3.0,
        1234567.891,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = [
        (
            run_id,
            rng.choice(tags),
            rng.choice([0, 1, 2, 5, 70_000, 200_000]),
            rng.choice(values),
        )
        for run_id in range(5)
        for _ in range(40)
    ] + [(8, "Loss/Test", 0, math.nan), (9, "Other", 3, 1.0)]
    timestamped_rows = [
        (*row, START + timedelta(seconds=i)) for i, row in enumerate(rows)
    ]
    return timestamped_rows + timestamped_rows[:30]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every raw table."""
    rng = Random(7)
    ways, nodes = _make_ways_and_nodes(rng)

    def make_counts() -> list[int | None]:
        return [rng.choice([0, 1, 1, None]) for _ in range(3)]

    concave_boundary = [
        [0, -1],
        [3, -1],
        [3, 1],
        [0, 1],
        [0, 0.004],
        [0.006, 0],
        [0, -0.004],
        [0, -1],
    ]
    overlapping_boundary = [[-1, -1], [-1, 1], [0.003, 1], [0.003, -1], [-1, -1]]
    traffic_dates = ["1/2/2024", "2023-01-31", "12/1/2024", *BAD_DATES]
    return {
        "weather_readings": _make_readings(rng),
        "weather_pages": _make_pages(rng),
        "accidents": _make_accidents(rng),
        "training_slots": _make_slots(rng),
        "traffic_counts": [
            (i // 3, rng.choice(ROADS), *make_counts()) for i in range(90)
        ],
        "traffic_slots": [
            (road, day, *make_counts()) for road in ROADS for day in traffic_dates
        ],
        "road_nodes": nodes,
        "road_ways": ways,
        "road_features": _make_road_features(rng),
        "provinces": [(2, "West", overlapping_boundary), (1, "East", concave_boundary)],
        "training_logs": _make_training_logs(rng),
        "saved_models": [],
    }
