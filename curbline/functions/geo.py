"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, least, lit, radians, sin, sqrt

from curbline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def round_coordinate(degrees: ColumnOrName) -> Column:
    """Round degrees half up to eight decimal places (about 1 mm), with no range check."""
    return as_column(degrees).try_cast("decimal(38,8)")


def to_compact_coordinate(degrees: ColumnOrName) -> Column:
    """Round like :func:`round_coordinate`, using a narrower decimal sized for valid coordinates."""
    return as_column(degrees).try_cast("decimal(11,8)")


def has_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether both coordinates are non-null and non-zero. Sources use zero for unknown."""
    return coalesce(
        (as_column(latitude) != 0) & (as_column(longitude) != 0), lit(False)
    )


def is_valid_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether both coordinates are known and within their valid ranges."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return has_coordinates(latitude, longitude) & in_range


def to_cartesian(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres.

    These need no special handling at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_M,
    )


def chord_to_arc_length(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return asin(least(chord_m / diameter, lit(1.0))) * diameter


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two ``latitude``/``longitude`` structs."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(end[field] - start[field]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0)))
