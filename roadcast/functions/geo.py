"""Distance and point-in-polygon expressions. Paths are arrays of `[lon, lat]` points in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    coalesce,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
)

EARTH_RADIUS_M = 6_371_009.0
METRES_PER_DEGREE = 111_195.0


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return coalesce(lon.between(-180, 180) & lat.between(-90, 90), lit(False))


def path_to_segments(path: Column) -> Column:
    """Split a path into an array of `(x1, y1, x2, y2)` line segment structs."""
    return transform(
        F.slice(path, 2, size(path)),
        lambda end, i: struct(
            path[i][0].alias("x1"),
            path[i][1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        ),
    )


def haversine_distance_m(segment: Column) -> Column:
    """Compute a segment's great-circle length in metres using the haversine formula."""
    lat_term = sin(radians(segment.y2 - segment.y1) / 2)
    lon_term = sin(radians(segment.x2 - segment.x1) / 2)
    haversine = (
        lat_term**2 + cos(radians(segment.y1)) * cos(radians(segment.y2)) * lon_term**2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def path_length_m(path: Column) -> Column:
    """Sum the great-circle lengths of a path's segments, in metres."""
    return aggregate(
        path_to_segments(path), lit(0.0), lambda acc, s: acc + haversine_distance_m(s)
    )


def segment_distance_m(lon: Column, lat: Column, segment: Column) -> Column:
    """Compute point-to-segment distance in an equirectangular projection centred on the point."""
    lon_scale = cos(radians(lat))
    x = (segment.x1 - lon) * lon_scale
    y = segment.y1 - lat
    dx = (segment.x2 - segment.x1) * lon_scale
    dy = segment.y2 - segment.y1
    projection = try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    fraction = least(greatest(projection, lit(0.0)), lit(1.0))
    return sqrt((x + fraction * dx) ** 2 + (y + fraction * dy) ** 2) * METRES_PER_DEGREE


def ring_contains_point(edges: Column, lon: Column, lat: Column) -> Column:
    """Check whether a ring contains a point, using eastward ray casting and the even-odd rule.

    `edges` only needs to include the ring segments that span the point's latitude.
    """

    def intersects_ray(edge: Column) -> Column:
        crossing_x = edge.x1 + try_divide(
            (edge.x2 - edge.x1) * (lat - edge.y1), edge.y2 - edge.y1
        )
        return ((edge.y1 > lat) != (edge.y2 > lat)) & (lon < crossing_x)

    return size(F.filter(edges, intersects_ray)) % 2 == 1
