"""Parking space events: sensor readings, stays, and tickets with issue times converted to UTC."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from curbline.datasets import RUN_ID
from curbline.functions import clock
from curbline.operators.frames import select_without_inlining
from curbline.operators.timeline import with_next_time

VACANT = "VACANT"
OCCUPIED = "OCCUPIED"

# Sensors report in UTC, while citations are recorded in local time.
CITY_TIMEZONE = "America/Denver"

# A reading is stale once its sensor has not reported for longer than this.
READING_TTL = timedelta(hours=24)


def sensor_events(occupancy: DataFrame, *columns: str) -> DataFrame:
    """Select ``spaceid``, ``eventtime`` and ``columns`` from typed rows with a space and time."""
    with_space_id = occupancy.filter(col("spaceid").isNotNull())
    events = select_without_inlining(with_space_id, "spaceid", "eventtime", *columns)
    return events.filter(col("eventtime").isNotNull())


def readings(occupancy: DataFrame) -> DataFrame:
    """Deduplicate readings by space and event time, taking the minimum state on conflict."""
    events = sensor_events(occupancy, "occupancystate")
    state = F.min("occupancystate").alias("occupancystate")
    return events.groupBy("spaceid", "eventtime").agg(state)


def get_latest_readings(occupancy: DataFrame) -> DataFrame:
    """Return each space's latest reading by event time across all runs, and its latest run id.

    The output has the same columns as the input, so previous results can be merged with new rows.
    """
    state = col("occupancystate")
    newest_first = struct(
        -clock.epoch_micros("eventtime"), state.isNull(), state, "eventtime"
    )
    return (
        sensor_events(occupancy, "occupancystate", RUN_ID)
        .groupBy("spaceid")
        .agg(F.min(newest_first).alias("latest"), F.max(RUN_ID).alias(RUN_ID))
        .select("spaceid", "latest.eventtime", "latest.occupancystate", RUN_ID)
    )


def with_next_reading_time(occupancy: DataFrame) -> DataFrame:
    """Return deduplicated readings with ``next_time``, the time of the space's next reading."""
    return with_next_time(readings(occupancy), "spaceid", "eventtime", "next_time")


def stays(occupancy: DataFrame) -> DataFrame:
    """Return ``spaceid``, ``started_at`` and duration (``micros``) of stays with an observed end."""
    duration = clock.micros_between("eventtime", "next_time")
    return (
        with_next_reading_time(occupancy)
        .filter(col("occupancystate") == OCCUPIED)
        .select(
            "spaceid", col("eventtime").alias("started_at"), duration.alias("micros")
        )
        .filter(col("micros") <= clock.micros(READING_TTL))
    )


def get_meter_tickets(citations: DataFrame, timezone: str = CITY_TIMEZONE) -> DataFrame:
    """Return ``ticket_number``, ``meter_id`` and ``issued_utc`` for typed rows with all three."""
    local_time = clock.time_from_parts(*clock.split_hhmm("hhmm"))
    issued_utc = clock.local_to_utc(
        clock.date_of("issue_date"), local_time, timezone
    ).alias("issued_utc")
    meter_citations = citations.filter(
        col("ticket_number").isNotNull() & col("meter_id").isNotNull()
    )
    normalized = meter_citations.withColumn("hhmm", clock.normalize_hhmm("issue_time"))
    tickets = select_without_inlining(
        normalized, "ticket_number", "meter_id", issued_utc
    )
    return tickets.filter(col("issued_utc").isNotNull())
