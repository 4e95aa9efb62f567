"""Parking demand and data quality metrics derived from occupancy sensor readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from curbline.datasets import RUN_ID
from curbline.functions import clock, tariffs
from curbline.models import events
from curbline.models.events import OCCUPIED, READING_TTL, VACANT
from curbline.models.policies import (
    get_current_policies,
    get_current_positions,
    build_policy_history,
)
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.timeline import (
    as_of_join,
    collapse_consecutive_values,
    with_following_min,
)
from curbline.storage.workspace import materialize

SENSOR_INACTIVITY_THRESHOLD = timedelta(hours=48)

_HOUR = timedelta(hours=1)


def get_vacant_spaces(occupancy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return known spaces whose latest reading is vacant, with current policy and coordinates."""
    vacant = events.get_latest_readings(occupancy).filter(
        col("occupancystate") == VACANT
    )
    policies = get_current_positions(inventory, "blockface", "raterange", "timelimit")
    vacant_since = vacant.select("spaceid", col("eventtime").alias("vacant_since"))
    return vacant_since.join(policies, "spaceid")


def sessionize_occupancy(occupancy: DataFrame) -> DataFrame:
    """Group each space's readings into same-state sessions, with duration and reading count."""
    sessions = collapse_consecutive_values(
        events.readings(occupancy), "spaceid", "eventtime", "occupancystate"
    )
    return sessions.select(
        "spaceid",
        "started_at",
        "ended_at",
        "occupancystate",
        clock.seconds_between("started_at", "ended_at").alias("seconds"),
        col("row_count").alias("readings"),
    )


def compute_hourly_occupancy(occupancy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute occupied time, vacant time and occupancy rate per block face and hour of day.

    A reading is valid until the next one, up to one day. Intervals are split at hour boundaries.
    """
    state = col("occupancystate")
    micros_per_hour = clock.micros(_HOUR)
    start = clock.epoch_micros("eventtime")
    end = least(clock.epoch_micros("next_time"), start + clock.micros(READING_TTL))
    intervals = (
        events.with_next_reading_time(occupancy)
        .filter(state.isin(OCCUPIED, VACANT) & col("next_time").isNotNull())
        .select("spaceid", state, start.alias("start"), end.alias("end"))
    )

    hour_starts = sequence(
        clock.floor_micros(col("start"), _HOUR), intervals.end - 1, lit(micros_per_hour)
    )
    overlap = least("end", col("full_hour") + micros_per_hour) - greatest(
        "start", "full_hour"
    )
    hour_of_day = (
        pmod(col("full_hour") / micros_per_hour, lit(24)).cast("int").alias("hour")
    )
    per_space = (
        intervals.withColumn("full_hour", explode(hour_starts))
        .groupBy("spaceid", hour_of_day, state)
        .agg(F.sum(overlap).alias("micros"))
    )

    def sum_seconds_in_state(target_state: str) -> Column:
        return F.sum(when(state == target_state, col("micros")).otherwise(0)) / 1e6

    blocks = get_current_policies(inventory, "blockface").filter(
        col("blockface").isNotNull()
    )
    occupied = sum_seconds_in_state(OCCUPIED)
    vacant = sum_seconds_in_state(VACANT)
    return (
        per_space.join(blocks, "spaceid")
        .groupBy("blockface", "hour")
        .agg(
            occupied.alias("occupied_seconds"),
            vacant.alias("vacant_seconds"),
            (occupied / (occupied + vacant)).alias("occupancy_rate"),
        )
    )


def overstays(occupancy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Summarize, per space, the stays that exceeded the time limit in effect when they started."""
    limit = tariffs.limit_minutes("timelimit").cast("long") * clock.micros(
        timedelta(minutes=1)
    )
    limit_history = build_policy_history(inventory, ["timelimit"]).select(
        "spaceid", "valid_from", "valid_to", limit.alias("limit_micros")
    )
    limit_lookup = LookupTable.measured(
        limit_history.filter(col("limit_micros").isNotNull()), "spaceid"
    )

    stays = events.stays(occupancy).withColumn(
        "began", clock.format_as_run_id("started_at")
    )
    stay_start = col("began")
    valid_to = col("valid_to")
    is_in_effect = (col("valid_from") <= stay_start) & (
        valid_to.isNull() | (stay_start < valid_to)
    )
    excess = greatest(col("micros") - col("limit_micros"), lit(0))
    return (
        lookup(stays, limit_lookup, how="inner")
        .filter(is_in_effect)
        .groupBy("spaceid")
        .agg(
            count("*").alias("stays"),
            count_if(excess > 0).alias("overstays"),
            (F.sum(excess) / 1e6).alias("excess_seconds"),
        )
    )


def compute_sensor_health(occupancy: DataFrame) -> DataFrame:
    """Count unknown, conflicting and late-arriving events per sensor, and flag inactive sensors.

    An event is late if a newer event for the same space arrived in an earlier run.
    """
    state = col("occupancystate")
    is_known = coalesce(state.isin(VACANT, OCCUPIED), lit(False))
    states_differ = ~F.min(state).eqNullSafe(F.max(state))
    is_partly_null = count(state).between(1, count("*") - 1)
    per_event = materialize(
        events.sensor_events(occupancy, "occupancystate", RUN_ID)
        .groupBy("spaceid", "eventtime")
        .agg(
            F.min(RUN_ID).alias("arrival"),
            bool_or(~is_known).alias("is_unknown"),
            (states_differ | is_partly_null).alias("is_conflicting"),
        )
    )
    event_arrivals = with_following_min(
        per_event, "spaceid", "eventtime", "arrival", "overtaken_in"
    )
    sensor_stats = event_arrivals.groupBy("spaceid").agg(
        count("*").alias("events"),
        F.max("eventtime").alias("last_event"),
        count_if("is_unknown").alias("unknown_events"),
        count_if("is_conflicting").alias("conflicting_events"),
        count_if(col("overtaken_in") < col("arrival")).alias("late_events"),
    )
    inactive_micros = clock.micros_between(
        "last_event", per_event.agg(F.max("eventtime")).scalar()
    )
    return sensor_stats.withColumn(
        "is_silent", inactive_micros > clock.micros(SENSOR_INACTIVITY_THRESHOLD)
    )


def join_sensor_state_asof(citations: DataFrame, occupancy: DataFrame) -> DataFrame:
    """As-of join tickets at spaces with sensors to the latest reading within ``READING_TTL``."""
    readings = materialize(events.readings(occupancy)).toDF(
        "meter_id", "reading_time", "occupancystate"
    )
    sensor_lookup = LookupTable.measured(
        readings.select("meter_id").distinct(), "meter_id"
    )
    tickets = lookup(
        events.get_meter_tickets(citations), sensor_lookup, how="semi"
    ).distinct()
    matched = as_of_join(
        tickets, readings, "meter_id", "issued_utc", "reading_time", within=READING_TTL
    )
    age = clock.seconds_between("reading_time", "issued_utc").alias("age_seconds")
    return matched.select(
        "ticket_number", "meter_id", "issued_utc", "reading_time", "occupancystate", age
    )
