"""Spatial joins of `(lon, lat)` points to areas and lines, using equi-joins on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadcast.functions import geo
from roadcast.operators.joins import lookup_join
from roadcast.operators.rows import compute_once
from roadcast.sources.scratch import materialize

# Area cells are wide and short: only their height affects how many edges a point is tested against.
AREA_CELL_WIDTH, AREA_CELL_HEIGHT = 2.0, 0.25
TIE_DISTANCE_M = 0.001
# A cell is split into SPLITS x SPLITS subcells if both positions and segments exceed DENSE_CELL.
DENSE_CELL, SPLITS = 64, 4

_CELL_COLUMNS = ["cell_x", "cell_y"]
_POSITION_COLUMNS = ["lon", "lat"]


def _explode_cell_range(
    start: Column, end: Column, size: float, margin: float = 0.0
) -> Column:
    """Generate the indices of the cells that intersect an interval padded by `margin`."""
    low = least(start, end) - margin
    high = greatest(start, end) + margin
    return explode(sequence(floor(low / size), floor(high / size)))


def _build_area_grid(areas_df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Index candidate areas by grid cell, with the edges that overlap the cell's latitude band."""
    edge = col("side")
    bands_df = (
        areas_df.select(
            *label_cols, explode(geo.path_to_segments(col("boundary"))).alias("side")
        )
        .withColumn("cell_y", _explode_cell_range(edge.y1, edge.y2, AREA_CELL_HEIGHT))
        .groupBy(*label_cols, "cell_y")
        .agg(
            collect_list(edge).alias("sides"),
            F.min(least(edge.x1, edge.x2)).alias("west"),
            F.max(greatest(edge.x1, edge.x2)).alias("east"),
        )
    )
    band = struct(struct(*label_cols).alias("area"), "west", "east", "sides")
    return (
        bands_df.withColumn(
            "cell_x", _explode_cell_range(col("west"), col("east"), AREA_CELL_WIDTH)
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(collect_list(band).alias("strips"))
    )


def with_enclosing_areas(
    points_df: DataFrame, areas_df: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Add `areas`: the sorted labels of the areas whose closed ring `boundary` contains the point.

    `label_cols` must uniquely identify an area. The array is empty or null if no area matches.
    """
    lon, lat = col("lon"), col("lat")
    cell_cols = {
        "cell_x": floor(lon / AREA_CELL_WIDTH),
        "cell_y": floor(lat / AREA_CELL_HEIGHT),
    }
    candidates_df = lookup_join(
        points_df.withColumns(cell_cols),
        materialize(_build_area_grid(areas_df, label_cols)),
        _CELL_COLUMNS,
    )
    enclosing = F.filter(
        "strips",
        lambda band: lon.between(band.west, band.east)
        & geo.ring_contains_point(band.sides, lon, lat),
    )
    return candidates_df.select(
        *points_df.columns, sort_array(enclosing.area).alias("areas")
    )


def _longitude_scale_factor(size: float) -> Column:
    """Return the minimum length of a longitude degree in grid row `cell_y`, in latitude degrees.

    Scaling longitudes by it keeps cells square and never overestimates a distance within the row.
    """
    max_abs_lat = greatest(F.abs("cell_y"), F.abs(col("cell_y") + 1)) * size
    return cos(radians(least(max_abs_lat, lit(90.0))))


def _build_segment_grid(
    lines_df: DataFrame, label_cols: Sequence[str], size: float, buffer_deg: float
) -> DataFrame:
    """Replicate each segment to the cells within `buffer_deg`; fan-out is linear in its length.

    Segments shared by several lines are deduplicated, keeping the lowest labels as the tiebreaker.
    """
    segment = col("segment")

    def interpolate_scaled_lon(lat: Column, horizontal_default: float) -> Column:
        fraction = coalesce(
            try_divide(lat - segment.y1, segment.y2 - segment.y1),
            lit(horizontal_default),
        )
        fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
        return (
            segment.x1 + fraction * (segment.x2 - segment.x1)
        ) * _longitude_scale_factor(size)

    entry_lon = interpolate_scaled_lon(
        col("cell_y") * size - buffer_deg, horizontal_default=0.0
    )
    exit_lon = interpolate_scaled_lon(
        (col("cell_y") + 1) * size + buffer_deg, horizontal_default=1.0
    )
    return (
        lines_df.select(
            *label_cols, explode(geo.path_to_segments(col("path"))).alias("segment")
        )
        .groupBy("segment")
        .agg(F.min(struct(*label_cols)).alias("line"))
        .select("line.*", "segment")
        .withColumn(
            "cell_y", _explode_cell_range(segment.y1, segment.y2, size, buffer_deg)
        )
        .withColumn(
            "cell_x", _explode_cell_range(entry_lon, exit_lon, size, buffer_deg)
        )
    )


def _summarize_cell_positions(positions: DataFrame) -> DataFrame:
    """Return the position count and bounding box for each `cell`."""
    bound_aggs = {
        "west": F.min("lon"),
        "east": F.max("lon"),
        "south": F.min("lat"),
        "north": F.max("lat"),
    }
    bbox = struct(*(agg.alias(name) for name, agg in bound_aggs.items()))
    keys = [name for name in positions.columns if name not in _POSITION_COLUMNS]
    return positions.groupBy(*keys).agg(
        count("*").alias("positions"), bbox.alias("box")
    )


def _distance_bounds(bbox: Column, segment: Column) -> tuple[Column, Column]:
    """Return lower and upper bounds on the distance from any point in `bbox` to a segment.

    The bounds hold whichever latitude in the box is used to scale longitudes.
    """
    lon = (bbox.west + bbox.east) / 2
    lat = (bbox.south + bbox.north) / 2
    lon_scale = cos(radians(lat))
    half_height = (bbox.north - bbox.south) / 2
    radius = (
        hypot((bbox.east - bbox.west) / 2 * lon_scale, half_height)
        * geo.METRES_PER_DEGREE
    )
    centre_distance = geo.segment_distance_m(lon, lat, segment)
    distortion = radians(half_height) / lon_scale
    min_distance = greatest(centre_distance - radius, lit(0.0))
    return min_distance * (1 - distortion), (centre_distance + radius) * (
        1 + distortion
    )


def _split_dense_cells(
    positions: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Subdivide cells until none exceeds `DENSE_CELL` in both positions and segments.

    Each subcell keeps only the segments that could be nearest, or tied for nearest, to some point
    in its bounding box.
    """
    lon = col("lon")
    lat = col("lat")
    bbox = col("box")
    relative_coords = try_divide(lon - bbox.west, bbox.east - bbox.west), try_divide(
        lat - bbox.south, bbox.north - bbox.south
    )
    subcell_id = xxhash64(
        "cell",
        *(least(floor(coord * SPLITS), lit(SPLITS - 1)) for coord in relative_coords)
    )
    lower_bound, upper_bound = _distance_bounds(bbox, col("segment"))
    while True:
        segment_dense_df = (
            segments.groupBy("cell").count().filter(col("count") > DENSE_CELL)
        )
        position_dense_df = _summarize_cell_positions(positions).filter(
            col("positions") > DENSE_CELL
        )
        dense_cells_df = materialize(
            position_dense_df.join(segment_dense_df, "cell").select("cell", "box")
        )
        if dense_cells_df.isEmpty():
            return positions, segments
        assigned_df = lookup_join(positions, dense_cells_df, ["cell"]).withColumn(
            "part", when(bbox.isNotNull(), subcell_id)
        )
        assigned_df = materialize(assigned_df.drop("box"))
        subcells_df = materialize(
            _summarize_cell_positions(assigned_df.filter(col("part").isNotNull()))
        )
        candidates_df = lookup_join(
            segments, subcells_df, ["cell"], "inner"
        ).withColumn("cell", col("part"))
        limits_df = materialize(
            candidates_df.groupBy("cell").agg(F.min(upper_bound).alias("limit"))
        )
        pruned_df = lookup_join(candidates_df, limits_df, ["cell"]).filter(
            lower_bound <= col("limit") + 2 * TIE_DISTANCE_M
        )
        unsplit_df = lookup_join(segments, dense_cells_df, ["cell"], "left_anti")
        segments = materialize(
            unsplit_df.unionByName(pruned_df.select(segments.columns))
        )
        positions = assigned_df.select(
            *_POSITION_COLUMNS, coalesce("part", "cell").alias("cell")
        )


def with_nearest_line(
    points_df: DataFrame,
    lines_df: DataFrame,
    label_cols: Sequence[str],
    radius_m: float,
) -> DataFrame:
    """Add `distance_m` and the `label_cols` of the nearest line `path`, or nulls beyond `radius_m`.

    Lines within `TIE_DISTANCE_M` of the minimum distance are tied, and the lowest labels break the
    tie. Distances are computed once per distinct position, and only to the candidate segments in
    its cell.
    """
    lon = col("lon")
    lat = col("lat")
    distance = col("distance")
    buffer_deg = (radius_m + 2 * TIE_DISTANCE_M) / geo.METRES_PER_DEGREE
    size = 4 * max(buffer_deg, 100 / geo.METRES_PER_DEGREE)
    positions = (
        points_df.filter(geo.is_valid_coordinate(lon, lat))
        .select(*_POSITION_COLUMNS)
        .distinct()
        .withColumn("cell_y", floor(lat / size))
        .withColumn("cell_x", floor(lon * _longitude_scale_factor(size) / size))
    )
    cell_id = xxhash64(*_CELL_COLUMNS).alias("cell")
    segments = materialize(
        _build_segment_grid(lines_df, label_cols, size, buffer_deg).select(
            cell_id, *label_cols, "segment"
        )
    )
    positions, segments = _split_dense_cells(
        materialize(positions.select(*_POSITION_COLUMNS, cell_id)), segments
    )
    # Each window partition has one row per line within the radius of the position.
    min_distance = F.min(distance).over(Window.partitionBy(*_POSITION_COLUMNS))
    nearest_df = (
        lookup_join(positions, segments, ["cell"], "inner")
        .withColumn("distance", geo.segment_distance_m(lon, lat, col("segment")))
        .transform(compute_once, ["distance"])
        .filter(distance <= radius_m + TIE_DISTANCE_M)
        .groupBy(*_POSITION_COLUMNS, *label_cols)
        .agg(F.min(distance).alias("distance"))
        .withColumn("distance_m", min_distance)
        .filter(
            (col("distance_m") <= radius_m)
            & (distance <= col("distance_m") + TIE_DISTANCE_M)
        )
        .groupBy(*_POSITION_COLUMNS, "distance_m")
        .agg(F.min(struct(*label_cols)).alias("line"))
        .select(*_POSITION_COLUMNS, "line.*", "distance_m")
    )
    return lookup_join(points_df, materialize(nearest_df), _POSITION_COLUMNS)
