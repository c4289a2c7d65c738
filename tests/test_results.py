"""Tests that compare exact job results with their reference SQL and inspect the physical plans."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from roadcast.cli import find_jobs
from roadcast.plans import road_network
from roadcast.plans.weather import VARIABLES, parse_readings
from roadcast.plans.weather_summaries import QUANTILES
from roadcast.sources.tables import read_table
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    get_expected_result,
    get_physical_plan,
    reading,
    to_sorted_rows,
    spark_setting,
    write_table,
)

JOBS = find_jobs()


@pytest.mark.parametrize(
    "job",
    [
        "accident_nearest_way",
        "accidents_in_provinces",
        "condition_label_codes",
        "condition_one_hot",
        "road_network_build",
        "weather_day_profile",
        "weather_scrape_resume",
        "weather_scale_train_only",
    ],
)
def test_result_is_unchanged_with_broadcast_joins_disabled(spark, awkward_data, job):
    with spark_setting(spark, BROADCAST_THRESHOLD_KEY, -1):
        actual_df = JOBS[job](spark, awkward_data)
        assert_same_rows(actual_df, get_expected_result(job, awkward_data))
        assert "Broadcast" not in get_physical_plan(actual_df)


@pytest.mark.parametrize(
    ("month", "period"),
    [("February", "Feb"), ("sep", "Sep"), ("All", "All"), ("Smarch", None)],
)
def test_vehicle_totals_are_filtered_by_month(spark, small_data, month, period):
    expected = [
        row
        for row in to_sorted_rows(
            get_expected_result("vehicle_type_totals", small_data)
        )
        if row[0] == period
    ]
    assert (
        to_sorted_rows(JOBS["vehicle_type_totals"](spark, small_data, month))
        == expected
    )


def test_highway_edges_are_built_from_referenced_nodes_only(
    spark, small_data, monkeypatch
):
    original_edges = road_network.edges
    unused_counts = []

    def count_unused_nodes(ways, nodes):
        unused_counts.append(
            nodes.select("node_id")
            .subtract(ways.selectExpr("explode(node_ids)"))
            .count()
        )
        return original_edges(ways, nodes)

    monkeypatch.setattr(road_network, "edges", count_unused_nodes)
    assert not JOBS["road_network_build"](
        spark, small_data
    ).isEmpty() and unused_counts == [0]


def test_saved_series_can_be_used_as_job_input(spark, awkward_data, tmp_path):
    JOBS["weather_series_index"](spark, awkward_data, str(tmp_path))
    for job in ("weather_sequences", "condition_lag_features"):
        assert_same_rows(
            JOBS[job](spark, str(tmp_path)), get_expected_result(job, awkward_data)
        )


def test_hourly_series_interpolates_only_gaps_up_to_24_hours(spark, tmp_path):
    start = datetime(2024, 3, 9, 12)
    readings = [
        reading(n, 1, start + timedelta(hours=n, minutes=9), n, 80, 30, f"c{n}")
        for n in (0, 25, 51)
    ]
    actual = to_sorted_rows(
        JOBS["weather_hourly_series"](
            spark, write_table(tmp_path, "weather_readings", readings)
        )
    )
    assert actual == [
        (
            1,
            start + timedelta(hours=n),
            int(n in (0, 25, 51)),
            n,
            80,
            30,
            f"c{n if n > 24 else 0}",
        )
        for n in (*range(26), 51)
    ]


def test_quantiles_are_observed_values_within_the_rank_error(spark, medium_data):
    values = defaultdict(list)
    for record in (
        parse_readings(read_table(spark, medium_data, "weather_readings"))
        .distinct()
        .collect()
    ):
        for variable in VARIABLES:
            if record[variable] is not None:
                values[record.station_id, variable].append(record[variable])
    summaries = JOBS["weather_quantiles_approx"](spark, medium_data).collect()
    assert len(summaries) == len(values)
    for row in summaries:
        observed = sorted(values[row.station_id, row.variable])
        assert (row.readings, row.lowest, row.highest) == (
            len(observed),
            observed[0],
            observed[-1],
        )
        for name, probability in QUANTILES.items():
            assert row[name] in observed
            assert (
                bisect_left(observed, row[name])
                <= (probability + 0.01) * len(observed) + 1
            )
            assert (
                bisect_right(observed, row[name])
                >= (probability - 0.01) * len(observed) - 1
            )


@pytest.mark.parametrize(
    "job",
    [
        name
        for name in JOBS
        if any(
            word in name
            for word in ("lstm", "sarima", "forest", "outlook", "model", "next_hour")
        )
    ]
    + ["road_network_components", "road_junction_edges", "weather_quantiles_approx"]
    + ["road_collection_export"],
)
def test_job_returns_no_rows_for_empty_input(spark, empty_data, job):
    assert JOBS[job](spark, empty_data).collect() == []
