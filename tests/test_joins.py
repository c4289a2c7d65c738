"""Tests for skewed, as-of and spatial joins against brute-force reference results."""

import math
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from roadcast.operators import joins, spatial
from roadcast.sources.scratch import materialize
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    get_physical_plan,
    spark_setting,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a third have null keys."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    dim_df = spark.range(2000).select(
        (col("id") % 1000).alias("key"), col("id").alias("extra")
    )
    assert_same_rows(
        joins.salted_join(facts, dim_df, ["key"], how), facts.join(dim_df, "key", how)
    )


def test_lookup_join_broadcasts_small_table_and_otherwise_salts_hot_keys(spark, facts):
    lookup_df = materialize(
        spark.range(3000).select(col("id").alias("key"), lit(1).alias("extra"))
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts, lookup_df, ["key"])
    )
    with (
        spark_setting(spark, BROADCAST_THRESHOLD_KEY, 100),
        spark_setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        joined_df = joins.lookup_join(facts, lookup_df, ["key"])
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in sizes) < 900


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    facts_df = spark.range(30_000).select(
        greatest(col("id") - 20_000, lit(0)).alias("key")
    )
    with spark_setting(spark, BROADCAST_THRESHOLD_KEY, -1), spark_setting(
        spark, "spark.sql.adaptive.enabled", False
    ):
        joined_df = joins.salted_join(
            facts_df, spark.range(10_000).toDF("key"), ["key"], "inner"
        )
        sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 9500


def test_asof_join_matches_latest_observation_within_tolerance(spark):
    rng, tolerance = Random(2), timedelta(hours=3)

    def make_rows(count):
        return [
            (
                rng.randrange(3),
                datetime(2024, 1, 1) + timedelta(hours=rng.randrange(200)),
            )
            for _ in range(count)
        ]

    events = [*make_rows(400), (1, None), (None, datetime(2024, 1, 2))]
    readings = set(make_rows(150))
    dfs = [
        spark.createDataFrame(rows, "station int, ts timestamp_ntz")
        for rows in (events, readings)
    ]
    joined_rows = joins.asof_join(*dfs, ["station"], tolerance).collect()
    assert len(joined_rows) == len(events)
    for row in joined_rows:
        candidates = [
            ts
            for station, ts in readings
            if station == row.station and row.ts and ts <= row.ts <= ts + tolerance
        ]
        assert (row.match and row.match.ts) == max(candidates, default=None)


def distance_to_path(lon, lat, path):
    vertices = (
        (np.array(path) - (lon, lat)) * (math.cos(math.radians(lat)), 1) * 111_195
    )
    closest_points = [
        a + np.clip(-a @ (b - a) / ((b - a) @ (b - a)), 0, 1) * (b - a)
        for a, b in pairwise(vertices)
    ]
    return min(map(np.linalg.norm, closest_points))


@pytest.mark.parametrize("latitude", [0.0, -61.0, 89.9])
def test_nearest_line_is_found_at_any_latitude(spark, latitude):
    rng = Random(3)
    half_width = 0.02 / math.cos(math.radians(latitude))

    def make_point():
        return [
            rng.uniform(-half_width, half_width),
            latitude + rng.uniform(-0.02, 0.02),
        ]

    paths = [[make_point(), make_point(), make_point()] for _ in range(5)]
    paths += [
        [[-half_width, latitude], [half_width, latitude]],
        [[0.0, latitude - 1], [0.0, latitude]],
        paths[0],
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(paths)), "line int, path array<array<double>>"
    )
    points_df = spark.createDataFrame(
        [make_point() for _ in range(500)], "lon double, lat double"
    )
    actual = spatial.with_nearest_line(points_df, lines_df, ["line"], 100).collect()
    assert 100 < sum(row.line is not None for row in actual) < len(actual) == 500
    for row in actual:
        distances = [distance_to_path(row.lon, row.lat, path) for path in paths]
        min_dist = min(distances)
        expected = (
            (distances.index(min_dist), pytest.approx(min_dist))
            if min_dist <= 100
            else (None, None)
        )
        assert (row.line, row.distance_m) == expected


@pytest.mark.parametrize("latitude", [7.0, 89.9])
def test_splitting_dense_cells_preserves_nearest_line(spark, monkeypatch, latitude):
    rng = np.random.default_rng(0)
    lon_scale = math.cos(math.radians(latitude))
    starts, points = (
        rng.uniform(0, (0.003 / lon_scale, 0.003), (n, 2)) + (0, latitude)
        for n in (1500, 3000)
    )
    paths = np.stack(
        [starts, starts + rng.normal(0, 2e-5, starts.shape)], axis=1
    ).tolist()
    original_split = spatial._split_dense_cells
    pair_counts = []

    def count_candidate_pairs(*args):
        positions_df, segments_df = original_split(*args)
        pair_counts.append(positions_df.join(segments_df, "cell").count())
        return positions_df, segments_df

    monkeypatch.setattr(spatial, "_split_dense_cells", count_candidate_pairs)
    lines_df = spark.createDataFrame(
        list(enumerate(paths)), "line int, path array<array<double>>"
    )
    points_df = spark.createDataFrame(points.tolist(), "lon double, lat double")
    actual_df = spatial.with_nearest_line(points_df, lines_df, ["line"], 100)
    monkeypatch.setattr(spatial, "DENSE_CELL", 10**9)
    assert_same_rows(
        actual_df, spatial.with_nearest_line(points_df, lines_df, ["line"], 100)
    )
    assert pair_counts[0] < pair_counts[1] / 5


def test_point_in_polygon_handles_concave_and_overlapping_areas(spark):
    u_shape = [
        (-5, -5),
        (5, -5),
        (5, 5),
        (3, 5),
        (3, -3),
        (-3, -3),
        (-3, 5),
        (-5, 5),
        (-5, -5),
    ]
    diamond = [(0, 4), (4, 0), (0, -4), (-4, 0), (0, 4)]
    rings = [
        ("cup", np.array(u_shape, float).tolist()),
        ("diamond", np.array(diamond, float).tolist()),
    ]
    areas_df = spark.createDataFrame(
        rings, "name string, boundary array<array<double>>"
    )
    grid = [
        (x / 2 + 0.1, y / 2) for x in range(-12, 12) for y in range(-9, 10) if y != -6
    ]
    points_df = spark.createDataFrame(grid, "lon double, lat double")
    for x, y, actual in spatial.with_enclosing_areas(
        points_df, areas_df, ["name"]
    ).collect():
        inside = {
            "cup": abs(x) < 5 and (abs(x) > 3 or y < -3),
            "diamond": abs(x) + abs(y) < 4,
        }
        assert [area.name for area in actual or []] == [
            name for name in inside if inside[name]
        ]
