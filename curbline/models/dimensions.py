"""The seven dimension tables, built from staging data.

Values are deduplicated map-side before the shuffle. Keys are hashed after the shuffle, once per
distinct value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from curbline.functions import clock
from curbline.functions.geo import has_coordinates
from curbline.functions.text import is_blank
from curbline.models import star_keys
from curbline.models.staging import meter_position
from curbline.models.star_keys import rounded_position
from curbline.operators.frames import (
    select_without_inlining,
    union_distinct,
    union_tagged,
)
from curbline.operators.ranking import first_per_key, asc_nulls_last_order

METER_COLUMNS = {
    "spaceid": "meter_key",
    "metertype": "meter_type",
    "ratetype": "rate_type",
    "raterange": "rate_range",
    "timelimit": "time_limit",
}


def dim_agency(citations: DataFrame) -> DataFrame:
    """Build the agency dimension, with one row per distinct agency and description."""
    agencies = select_without_inlining(citations, "agency", "agency_desc").toDF(
        "agency_key", "description"
    )
    return agencies.filter(col("agency_key").isNotNull()).distinct()


def dim_date(citations: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Build the date dimension from citation, plate expiry and sensor dates, without gap filling."""
    citation_dates = array(
        clock.date_of("issue_date"), clock.expiry_month("plate_expiry_date")
    )
    sources = [
        citations.select(explode(citation_dates).alias("date_key")),
        select_without_inlining(
            occupancy, clock.date_of("eventtime").alias("date_key")
        ),
    ]
    dates = union_distinct(sources).filter(col("date_key").isNotNull())
    return dates.withColumns(
        clock.date_parts("date_key") | clock.date_names("date_key")
    )


def dim_time_of_day(citations: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Build the time-of-day dimension from sensor event times and valid citation issue times.

    Sensor times have second precision, and citation times have minute precision.
    """
    issue_times = (
        citations.select("issue_time").distinct().filter(~is_blank("issue_time"))
    )
    parsed_time = clock.time_from_parts(
        *clock.split_hhmm(clock.normalize_hhmm("issue_time"))
    )
    sources = [
        select_without_inlining(issue_times, parsed_time.alias("time_of_day_key")),
        select_without_inlining(
            occupancy, clock.time_of_day("eventtime").alias("time_of_day_key")
        ),
    ]
    times = union_distinct(sources).filter(col("time_of_day_key").isNotNull())
    return times.withColumns(clock.time_parts("time_of_day_key"))


def get_location_candidates(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``source_origin``, coordinates and ``address`` for each row with a known position."""

    def select_locations(
        df: DataFrame, position: dict[str, Column], address_col: str
    ) -> DataFrame:
        # Doubles are precise enough for rounded coordinates and sort much faster than decimals.
        coordinates = [
            value.cast("double").alias(name) for name, value in position.items()
        ]
        return select_without_inlining(
            df, *coordinates, col(address_col).alias("address")
        )

    sources = {
        "citation": select_locations(
            citations, rounded_position("loc_lat", "loc_long"), "location"
        ),
        "policy": select_locations(
            inventory, rounded_position(**meter_position()), "blockface"
        ),
    }
    return union_tagged(sources, "source_origin").filter(
        has_coordinates("latitude", "longitude")
    )


def address_priority() -> list[Column]:
    """Return the sort order for a position's candidates: inventory first, then address ascending."""
    return [(col("source_origin") == "policy").desc(), *asc_nulls_last_order("address")]


def select_best_addresses(candidates: DataFrame) -> DataFrame:
    """Select the highest-priority candidate for each position.

    This can run incrementally: combining previous results with new candidates gives the same
    output as a full recompute.
    """
    return first_per_key(candidates, ["latitude", "longitude"], address_priority())


def to_location_dimension(best_addresses: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the output of :func:`select_best_addresses` to the location dimension schema."""
    return best_addresses.withColumns(rounded_position("latitude", "longitude")).select(
        star_keys.location_key().alias("location_key"),
        star_keys.address_label("address").alias("address_number_street"),
        col("latitude").cast("double"),
        col("longitude").cast("double"),
        *extra_columns,
    )


def dim_location(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Build the location dimension, with one address per known position."""
    return to_location_dimension(
        select_best_addresses(get_location_candidates(citations, inventory))
    )


def dim_meter(inventory: DataFrame) -> DataFrame:
    """Build the meter dimension, with one row per distinct space, policy and position.

    Unknown positions still get a location key.
    """
    return (
        inventory.filter(col("spaceid").isNotNull())
        .withColumns(rounded_position(**meter_position()))
        .select(*METER_COLUMNS, "latitude", "longitude")
        .distinct()
        .select(*METER_COLUMNS, star_keys.location_key().alias("location_key"))
        .withColumnsRenamed(METER_COLUMNS)
    )


def dim_vehicle(citations: DataFrame) -> DataFrame:
    """Build the vehicle dimension from distinct profiles that have a plate state and expiry.

    A profile does not identify an individual vehicle.
    """
    valid_citations = citations.dropna(subset=star_keys.VEHICLE_REQUIRED)
    profiles = valid_citations.select(*star_keys.VEHICLE_PROFILE).distinct()
    return profiles.select(star_keys.vehicle_key().alias("vehicle_key"), "*")


def dim_violation(citations: DataFrame) -> DataFrame:
    """Build the violation dimension, with one row per distinct code and description."""
    labels = star_keys.violation_labels()
    violations = citations.withColumns(labels).select(*labels).distinct()
    return violations.select(star_keys.violation_key().alias("violation_key"), "*")
