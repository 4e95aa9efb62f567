"""The two fact tables. Keys are derived from each row, so neither needs a join or a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.functions import clock
from curbline.functions.keys import surrogate_key
from curbline.models import star_keys
from curbline.models.events import sensor_events


def fact_citation(citations: DataFrame) -> DataFrame:
    """Build one fact row per citation row, with its fine and a foreign key to each dimension."""
    normalized = citations.withColumns(
        {
            "hhmm": clock.normalize_hhmm("issue_time"),
            **star_keys.violation_labels(),
            **star_keys.rounded_position("loc_lat", "loc_long"),
        }
    )
    return normalized.select(
        "ticket_number",
        "fine_amount",
        clock.date_of("issue_date").alias("date_key"),
        col("agency").alias("agency_key"),
        col("meter_id").alias("meter_key"),
        clock.time_from_parts(*clock.split_hhmm("hhmm")).alias("time_of_day_key"),
        star_keys.violation_key().alias("violation_key"),
        star_keys.location_key_or_unknown().alias("location_key"),
        star_keys.vehicle_key().alias("vehicle_key"),
    )


def fact_occupancy(occupancy: DataFrame) -> DataFrame:
    """Build one fact row per sensor row with a space and event time. Occupancy state is omitted."""
    return sensor_events(occupancy).select(
        surrogate_key("spaceid", "eventtime").alias("occupancy_key"),
        col("spaceid").alias("meter_key"),
        clock.date_of("eventtime").alias("date_key"),
        clock.time_of_day("eventtime").alias("time_of_day_key"),
    )
