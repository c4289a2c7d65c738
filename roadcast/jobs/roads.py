"""Jobs that process the saved road map and the road network built from map ways."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    try_variant_get,
)

from roadcast.jobs._inputs import read_accidents, read_road_map
from roadcast.operators.feature_files import read_features
from roadcast.plans import road_map, road_network
from roadcast.plans.accidents import MAIN_ROAD
from roadcast.plans.road_network import HIGHWAY_CLASSES, NEAR_ROAD_M, TARGET_ROADS
from roadcast.sources import files, geojson
from roadcast.sources.outputs import resolve_output_folder, save_output, save_raw_table
from roadcast.sources.scratch import materialize
from roadcast.sources.tables import read_table


def _read_ways_and_nodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "road_ways"), read_table(
        spark, data_dir, "road_nodes"
    )


def import_geojson(spark: SparkSession, geojson_dir: str, output_dir: str) -> DataFrame:
    """Import GeoJSON files into a data directory as a new `road_features` table.

    Each file may contain one feature per line or a FeatureCollection. Malformed text is also stored.
    """
    raw_df = read_features(spark, geojson_dir)
    features_df = raw_df.select(
        monotonically_increasing_id().alias("feature_id"), "feature_json"
    )
    return save_raw_table(features_df, output_dir, "road_features")


def road_geojson_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the saved road features into `typed_roads` and export line features to `roads.geojson`.

    Exported features keep all their properties. Invalid JSON is written to `quarantine/`.
    Use `import_geojson` to create the input table from line-delimited or FeatureCollection files.
    """
    output_root = resolve_output_folder(spark, output_dir)
    raw_df = read_table(spark, data_dir, "road_features")
    save_output(
        road_map.invalid_lines(raw_df), f"{output_root}/quarantine", "road_features"
    )
    roads_df = save_output(road_map.typed_roads(raw_df), output_root, "typed_roads")
    linestrings_df = road_map.parse_features(raw_df).filter(
        geojson.geometry_type(col("feature")).isin("LineString", "MultiLineString")
    )
    road_map.feature_lines(linestrings_df).write.mode("overwrite").text(
        f"{output_root}/roads.geojson"
    )
    return roads_df


def road_collection_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = geojson.COLLECTION_BYTES,
) -> DataFrame:
    """Export all features intact to `collections` as FeatureCollection files for GIS tools.

    Returns all properties and coordinates as read back from the export. Records that are not
    features are written to `quarantine/`.
    """
    output_root = resolve_output_folder(spark, output_dir)
    parsed_df = road_map.parse_features(read_table(spark, data_dir, "road_features"))
    is_feature = try_variant_get("feature", "$.type", "string").eqNullSafe("Feature")
    save_output(
        parsed_df.filter(~is_feature).drop("feature"),
        f"{output_root}/quarantine",
        "road_features",
    )
    features_df = materialize(road_map.feature_lines(parsed_df.filter(is_feature)))
    geojson.write_collections(features_df, f"{output_root}/collections", file_bytes)
    return road_map.described_features(
        read_features(spark, f"{output_root}/collections")
    )


def road_map_layers(
    spark: SparkSession, data_dir: str, selected: str | None = MAIN_ROAD
) -> DataFrame:
    """Flatten the saved map into paths, with all roads in grey and the selection overlaid in red."""
    return road_map.map_layers(read_road_map(spark, data_dir), selected)


def road_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every road on the saved map from 1 to 10 by its accident count."""
    return road_map.risk_scores(
        read_road_map(spark, data_dir), read_accidents(spark, data_dir)
    )


def ways_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line geometry and length of each map way, flagging ways with invalid geometry."""
    return road_network.build_way_geometry(*_read_ways_and_nodes(spark, data_dir))


def road_network_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    roads: Sequence[str] = TARGET_ROADS,
    classes: str = HIGHWAY_CLASSES,
) -> DataFrame:
    """Build each province's target highways and save them as `highways.geojson`.

    Highways that an earlier run saved completely are returned as they are, whatever the filters.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/highways.geojson"
    id_cols = ["province_id", "way_id"]
    if not files.is_complete(spark, path):
        provinces_df = read_table(spark, data_dir, "provinces")
        highways_df = road_network.match_highways_to_provinces(
            *_read_ways_and_nodes(spark, data_dir), provinces_df, roads, classes
        )
        linestrings_df = highways_df.withColumns(
            {"geometry_type": lit("LineString"), "paths": array("path")}
        )
        geojson.write_features(
            linestrings_df, dict(zip(id_cols, id_cols)) | road_map.ROAD_PROPERTIES, path
        )
    feature = col("feature")
    return road_map.parse_features(spark.read.text(path).toDF("feature_json")).select(
        *[
            geojson.feature_property(feature, name, "bigint").alias(name)
            for name in id_cols
        ],
        *road_map.road_properties(feature),
        geojson.geometry_lines(feature)[0].alias("path"),
    )


def road_network_components(
    spark: SparkSession, data_dir: str, classes: str = HIGHWAY_CLASSES
) -> DataFrame:
    """Find the highways' connected components and flag the largest as the main network."""
    ways_df = road_network.highways(read_table(spark, data_dir, "road_ways"), classes)
    return road_network.find_connected_components(ways_df)


def road_junction_edges(
    spark: SparkSession, data_dir: str, classes: str = HIGHWAY_CLASSES
) -> DataFrame:
    """Simplify the highway network into junction-to-junction edges."""
    ways_df = road_network.highways(read_table(spark, data_dir, "road_ways"), classes)
    return road_network.build_junction_edges(ways_df)


def accidents_in_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the province containing each accident and flag mismatches with the reported province."""
    provinces_df = read_table(spark, data_dir, "provinces")
    return road_network.locate_in_provinces(
        read_accidents(spark, data_dir), provinces_df
    )


def accident_nearest_way(
    spark: SparkSession, data_dir: str, radius_m: float = NEAR_ROAD_M
) -> DataFrame:
    """Match each accident to the nearest map way within `radius_m` metres."""
    edges_df = road_network.edges(*_read_ways_and_nodes(spark, data_dir))
    return road_network.find_nearest_ways(
        read_accidents(spark, data_dir), edges_df, radius_m
    )


def accidents_per_road_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents per mapped kilometre so that roads of different lengths are comparable."""
    edges_df = road_network.edges(*_read_ways_and_nodes(spark, data_dir))
    return road_network.compute_accident_density(
        read_accidents(spark, data_dir), edges_df
    )
