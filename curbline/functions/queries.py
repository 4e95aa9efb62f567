"""Profiling queries that apply each cleaning and modelling step to a folder of raw tables.

Each query lists the distinct inputs of one step, their ``row_count`` and the step's output. They
answer questions such as which raw times are parsed as midnight.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.functions import casts, clock, json_text
from curbline.models import star_keys
from curbline.models.silver import read_typed
from curbline.sources.bronze import read_raw
from curbline.sources.feeds import read_feed


def padded_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each raw issue time to four characters."""
    times_df = _count_rows_by(read_raw(spark, data_dir, CITATIONS), "issue_time")
    return times_df.withColumn("padded", clock.pad_hhmm("issue_time"))


def time_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each padded issue time to four digits."""
    padded_df = _count_rows_by(read_typed(spark, data_dir, CITATIONS), "issue_time")
    return padded_df.withColumn("hhmm", clock.normalize_hhmm("issue_time"))


def written_hours_and_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each padded issue time into hour and minute without range validation."""
    hour, minute = clock.split_hhmm("hhmm")
    return time_digits(spark, data_dir).withColumns({"hour": hour, "minute": minute})


def written_times_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each padded issue time to a time of day, or null if invalid."""
    time = clock.time_from_parts(col("hour"), col("minute"))
    return written_hours_and_minutes(spark, data_dir).withColumn("time_of_day", time)


def labelled_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each violation code and description, replacing blanks with a default label."""
    raw_df = read_raw(spark, data_dir, CITATIONS)
    violations_df = _count_rows_by(raw_df, "violation_code", "violation_description")
    return violations_df.withColumns(star_keys.violation_labels())


def labelled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each block face to an address; nulls get a default label and empty strings are kept."""
    block_faces_df = _count_rows_by(read_raw(spark, data_dir, INVENTORY), "blockface")
    return block_faces_df.withColumn("address", star_keys.address_label("blockface"))


def cited_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each citation coordinate pair to its location key or the unknown location label."""
    coords_df = _count_rows_by(
        read_typed(spark, data_dir, CITATIONS), "loc_lat", "loc_long"
    )
    rounded_df = coords_df.withColumns(
        star_keys.rounded_position("loc_lat", "loc_long")
    )
    return rounded_df.select(
        *coords_df.columns, star_keys.location_key_or_unknown().alias("location_key")
    )


def parsed_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw agency code as an integer."""
    agencies_df = _count_rows_by(read_raw(spark, data_dir, CITATIONS), "agency")
    return agencies_df.withColumn("parsed", casts.to_int("agency"))


def parsed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw fine as a decimal dollar amount."""
    fines_df = _count_rows_by(read_raw(spark, data_dir, CITATIONS), "fine_amount")
    return fines_df.withColumn("parsed", casts.to_money("fine_amount"))


def parsed_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw coordinate pair as doubles."""
    coords_df = _count_rows_by(
        read_raw(spark, data_dir, CITATIONS), "loc_lat", "loc_long"
    )
    return coords_df.withColumns(
        {
            "latitude": casts.to_double("loc_lat"),
            "longitude": casts.to_double("loc_long"),
        }
    )


def parsed_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw event time as a timezone-naive timestamp."""
    times_df = _count_rows_by(read_raw(spark, data_dir, OCCUPANCY), "eventtime")
    return times_df.withColumn("parsed", casts.to_timestamp("eventtime"))


def issue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citation rows by issue date."""
    date_key = clock.date_of("issue_date").alias("date_key")
    return _count_rows_by(read_typed(spark, data_dir, CITATIONS), date_key)


def issue_day_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, month and year from each issue date."""
    return issue_days(spark, data_dir).withColumns(clock.date_parts("date_key"))


def issue_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday and month names for each issue date."""
    return issue_days(spark, data_dir).withColumns(clock.date_names("date_key"))


def expiry_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each plate expiry as the first day of its month."""
    expiries_df = _count_rows_by(
        read_raw(spark, data_dir, CITATIONS), "plate_expiry_date"
    )
    return expiries_df.withColumn(
        "expiry_month", clock.expiry_month("plate_expiry_date")
    )


def event_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor events by time of day."""
    time = clock.time_of_day("eventtime").alias("time_of_day")
    return _count_rows_by(read_typed(spark, data_dir, OCCUPANCY), time)


def event_hours_and_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour and minute from each sensor event's time of day."""
    return event_clock_times(spark, data_dir).withColumns(
        clock.time_parts("time_of_day")
    )


def inventory_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested string values of each inventory field, with nested values as JSON."""
    fields = explode(json_text.record_fields("payload")).alias("field", "text")
    return _count_rows_by(
        read_feed(spark, data_dir, INVENTORY).select(fields), "field", "text"
    )


def stored_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each meter position's JSON string parses to a variant object."""
    positions_df = _count_rows_by(read_raw(spark, data_dir, INVENTORY), "latlng")
    return positions_df.withColumn(
        "is_object", json_text.is_object(json_text.to_variant("latlng"))
    )


def position_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the coordinates from each meter position's JSON string."""
    position = json_text.to_variant("latlng")
    return _count_rows_by(read_raw(spark, data_dir, INVENTORY), "latlng").withColumns(
        {
            name: json_text.get_variant_number(position, f"$.{name}")
            for name in ("latitude", "longitude")
        }
    )


def vehicle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key for each vehicle profile, including those excluded from the dimension."""
    profiles_df = _count_rows_by(
        read_raw(spark, data_dir, CITATIONS), *star_keys.VEHICLE_PROFILE
    )
    return profiles_df.withColumn("vehicle_key", star_keys.vehicle_key())


def run_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each occupancy run ID into its start time, then format it back into a run ID."""
    runs_df = _count_rows_by(read_raw(spark, data_dir, OCCUPANCY), RUN_ID)
    start_times_df = runs_df.withColumn("started_at", clock.run_time(RUN_ID))
    return start_times_df.withColumn("stamp", clock.format_as_run_id("started_at"))


def _count_rows_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))
