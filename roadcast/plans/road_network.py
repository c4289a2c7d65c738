"""Build the road network from map ways and nodes, and match accidents to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    get,
    inline_outer,
    least,
    min_by,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadcast.functions.geo import path_length_m
from roadcast.operators.chains import build_junction_chains
from roadcast.operators.components import connected_components
from roadcast.operators.joins import lookup_join
from roadcast.operators.spatial import with_enclosing_areas, with_nearest_line
from roadcast.plans.accidents import accidents_per_road
from roadcast.sources.scratch import materialize

# Highway classes (an unanchored regex) and road codes shown on the dashboard.
HIGHWAY_CLASSES = "trunk|primary"
TARGET_ROADS = ("4", "42", "43", "407")
NEAR_ROAD_M = 100.0
LINKS_PER_CHUNK = 1024


def highways(ways: DataFrame, class_pattern: str = HIGHWAY_CLASSES) -> DataFrame:
    """Filter ways by highway class. The regex is unanchored, so link roads also match."""
    return ways.filter(col("highway").rlike(class_pattern))


def build_way_geometry(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each distinct way with a `status` and, if it is 'ok', its `path` and `length_m`."""
    way_columns = ["way_id", "road_ref", "highway"]
    way_nodes = ways.distinct().select(
        *way_columns, posexplode_outer("node_ids").alias("position", "node_id")
    )
    point = struct("position", array("lon", "lat").alias("point"))
    status = (
        when(count("node_id") < 2, "too_short")
        .when(count("lon") < count("node_id"), "missing_node")
        .otherwise("ok")
    )
    path = when(status == "ok", sort_array(collect_list(point)).point)
    way_points = lookup_join(way_nodes, nodes.distinct(), ["node_id"])
    geometries = way_points.groupBy(*way_columns).agg(
        status.alias("status"), path.alias("path")
    )
    return geometries.withColumn("length_m", path_length_m(col("path")))


def edges(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ways with valid geometry, including their `path` and `length_m`."""
    return build_way_geometry(ways, nodes).filter(col("status") == "ok").drop("status")


def match_highways_to_provinces(
    ways: DataFrame,
    nodes: DataFrame,
    provinces: DataFrame,
    road_refs: Sequence[str] = TARGET_ROADS,
    class_pattern: str = HIGHWAY_CLASSES,
) -> DataFrame:
    """Match each edge of the target roads to every province that contains all of its nodes."""
    target_ways = highways(ways, class_pattern).filter(col("road_ref").isin(*road_refs))
    node_ids = materialize(
        target_ways.select(explode("node_ids").alias("node_id")).distinct()
    )
    road_edges = materialize(
        edges(target_ways, lookup_join(nodes, node_ids, ["node_id"], "left_semi")).drop(
            "length_m"
        )
    )
    points = road_edges.select("way_id", explode("path").alias("point")).select(
        "way_id", col("point")[0].alias("lon"), col("point")[1].alias("lat")
    )
    counts = (
        with_enclosing_areas(points, provinces, ["province_id"])
        .select("way_id", inline_outer("areas"))
        .groupBy("province_id", "way_id")
        .agg(count("province_id").alias("points_inside"))
    )
    contained = counts.join(road_edges, "way_id").filter(
        col("points_inside") == size("path")
    )
    return contained.select("province_id", *road_edges.columns)


def find_connected_components(ways: DataFrame) -> DataFrame:
    """Find the connected components of ways that share nodes, and flag the largest by node count.

    Each way is linked only to the lowest way ID at each of its nodes, which avoids pairwise links.
    """
    way_nodes = ways.select("way_id", explode("node_ids").alias("node_id"))
    nodes = materialize(
        way_nodes.groupBy("node_id").agg(
            F.min("way_id").alias("owner"),
            (F.min("way_id") < F.max("way_id")).alias("is_shared"),
        )
    )
    links = lookup_join(
        way_nodes, nodes.filter("is_shared"), ["node_id"], "inner"
    ).select(col("owner").alias("a"), col("way_id").alias("b"))
    labels = connected_components(links.filter(col("a") != col("b")).distinct())

    # Count each node only for its owner, so the sum per component is a distinct node count.
    owned_nodes = nodes.select(col("owner").alias("way_id"), "node_id")
    members = materialize(
        owned_nodes.unionByName(ways.select("way_id"), allowMissingColumns=True)
        .groupBy("way_id")
        .agg(count("node_id").alias("nodes"))
        .join(labels.withColumnRenamed("vertex", "way_id"), "way_id", "left")
        .withColumn("component", coalesce("component", "way_id"))
    )
    components = materialize(
        members.groupBy("component").agg(
            F.min("way_id").alias("component_id"),
            count("*").alias("component_ways"),
            F.sum("nodes").alias("component_nodes"),
        )
    )
    largest = components.agg(
        min_by("component_id", struct(-col("component_nodes"), "component_id"))
    )
    is_largest = (col("component_id") == largest.scalar()).alias("is_largest")
    return lookup_join(members, components, ["component"]).select(
        "way_id", "component_id", "component_ways", is_largest
    )


def build_junction_edges(ways: DataFrame) -> DataFrame:
    """Split and merge ways into edges that run between junctions or dead ends."""
    next_nodes = F.slice("node_ids", 2, size("node_ids")).alias("b")
    node_pairs = arrays_zip(col("node_ids").alias("a"), next_nodes)
    exploded_pairs = posexplode(node_pairs).alias("position", "link")
    chunk_id = xxhash64("way_id", floor(col("position") / LINKS_PER_CHUNK))
    links = ways.select("way_id", exploded_pairs).select(
        "link.a", "link.b", chunk_id.alias("area")
    )
    chains = build_junction_chains(links).select(
        least("path", reverse("path")).alias("node_path")
    )
    positions = {"from_node": 1, "next_node": 2, "to_node": -1}
    return chains.select(
        *[element_at("node_path", i).alias(name) for name, i in positions.items()],
        "node_path"
    )


def locate_in_provinces(accidents: DataFrame, provinces: DataFrame) -> DataFrame:
    """Find the province containing each accident; `agrees` flags a match with the reported one."""
    points = accidents.select("accident_id", "province", "lon", "lat")
    first_match = get("areas", 0)
    return with_enclosing_areas(points, provinces, ["province_id", "province"]).select(
        "accident_id",
        first_match.province_id.alias("province_id"),
        first_match.province.alias("located_province"),
        (first_match.province == col("province")).alias("agrees"),
    )


def find_nearest_ways(
    accidents: DataFrame, road_edges: DataFrame, radius_m: float = NEAR_ROAD_M
) -> DataFrame:
    """Match each accident to the nearest road edge within the radius, or nulls if there is none."""
    points = accidents.select("accident_id", "lon", "lat")
    way_columns = ["way_id", "road_ref"]
    return with_nearest_line(points, road_edges, way_columns, radius_m).select(
        "accident_id", *way_columns, "distance_m"
    )


def compute_accident_density(accidents: DataFrame, road_edges: DataFrame) -> DataFrame:
    """Compute accidents per kilometre for each road, using the total length of its `edges`."""
    lengths = (
        road_edges.filter(col("road_ref").isNotNull())
        .groupBy(col("road_ref").alias("road"))
        .agg((F.sum("length_m") / 1000).alias("length_km"))
    )
    roads = lengths.join(accidents_per_road(accidents), "road", "left").fillna(
        0, ["accidents"]
    )
    return roads.withColumn("accidents_per_km", try_divide("accidents", "length_km"))
