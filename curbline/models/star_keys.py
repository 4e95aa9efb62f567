"""Hashed surrogate keys shared by the star schema's dimension and fact tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from curbline.functions.columns import ColumnOrName
from curbline.functions.geo import has_coordinates, round_coordinate
from curbline.functions.keys import surrogate_key
from curbline.functions.text import trim_or_default

# Placeholders for missing values in the warehouse.
UNKNOWN_CODE = "UNKNOWN CODE"
UNKNOWN_DESCRIPTION = "UNKNOWN DESCRIPTION"
UNKNOWN_ADDRESS = "UNKNOWN ADDRESS"
UNKNOWN_LOCATION = "UNKNOWN_LOCATION"

VEHICLE_PROFILE = (
    "rp_state_plate",
    "plate_expiry_date",
    "make",
    "body_style_desc",
    "color_desc",
)
VEHICLE_REQUIRED = VEHICLE_PROFILE[:2]


def violation_labels() -> dict[str, Column]:
    """Return the trimmed violation ``code`` and ``description``, with placeholders if missing."""
    return {
        "code": trim_or_default("violation_code", UNKNOWN_CODE),
        "description": trim_or_default("violation_description", UNKNOWN_DESCRIPTION),
    }


def violation_key() -> Column:
    """Return the surrogate key for the columns from :func:`violation_labels`."""
    return surrogate_key("code", "description")


def rounded_position(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> dict[str, Column]:
    """Round ``latitude`` and ``longitude`` to the precision used to identify a location."""
    return {
        "latitude": round_coordinate(latitude),
        "longitude": round_coordinate(longitude),
    }


def location_key() -> Column:
    """Return the surrogate key for the columns from :func:`rounded_position`."""
    return surrogate_key("latitude", "longitude")


def location_key_or_unknown() -> Column:
    """Return :func:`location_key`, or a placeholder if either coordinate is missing or zero."""
    is_known = has_coordinates("latitude", "longitude")
    return when(is_known, location_key()).otherwise(UNKNOWN_LOCATION)


def address_label(address: ColumnOrName) -> Column:
    """Replace a null address with a placeholder. Empty strings are preserved."""
    return coalesce(address, lit(UNKNOWN_ADDRESS))


def vehicle_key() -> Column:
    """Return the surrogate key for a citation's vehicle profile."""
    return surrogate_key(*VEHICLE_PROFILE)
