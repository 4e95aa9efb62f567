"""Aggregate arrivals and departures by block face and hour, with a limit on event lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from curbline.datasets import OCCUPANCY, RUN_ID
from curbline.functions import clock
from curbline.models.events import OCCUPIED, VACANT, sensor_events
from curbline.models.policies import get_current_policies
from curbline.operators.frames import select_without_inlining
from curbline.storage.lake import Lake
from curbline.storage.versions import BatchLog
from curbline.storage.workspace import materialized
from curbline.streaming.event_log import DAY, EventLog
from curbline.streaming.runner import run_foreach_batch, read_typed_stream
from curbline.streaming.sensors import EVENT_SCHEMA

# An event is counted only if its run's timestamp is within these bounds of its event time.
MAX_LATENESS = timedelta(hours=48)
MAX_CLOCK_SKEW = timedelta(hours=1)

_TURNOVER_TABLE = "block_turnover"
_TURNOVER_SCHEMA = f"blockface string, hour_start timestamp_ntz, {DAY} date, arrivals bigint, departures bigint"


def update_block_turnover(lake: Lake, inventory: DataFrame) -> DataFrame:
    """Update and return the arrival and departure counts for each block face and hour.

    Lateness is measured against each event's own run rather than a watermark, so a run that arrives
    days out of order is still counted in full. Each batch stores the counts of its new events under
    its batch ID, and these are summed into running totals when the table is compacted.
    """
    event_log = EventLog.named(
        lake, f"{_TURNOVER_TABLE}_events", EVENT_SCHEMA, "eventtime"
    )
    turnover_log = BatchLog(
        lake, lake.warehouse(_TURNOVER_TABLE), _TURNOVER_SCHEMA, (DAY,), _block_totals
    )

    def aggregate_batch(events: DataFrame, batch_id: int) -> None:
        hour = clock.hour_start("eventtime").alias("hour_start")
        state = col("occupancystate")
        space_counts = (
            event_log.append(events, batch_id)
            .groupBy("spaceid", hour, DAY)
            .agg(
                count_if(state == OCCUPIED).alias("arrivals"),
                count_if(state == VACANT).alias("departures"),
            )
        )
        turnover_log.append(
            batch_id, _block_totals(space_counts.join(block_lookup, "spaceid", "left"))
        )

    on_time_events = _filter_on_time_events(read_typed_stream(lake, OCCUPANCY))
    with materialized(get_current_policies(inventory, "blockface")) as block_lookup:
        run_foreach_batch(lake, _TURNOVER_TABLE, on_time_events, aggregate_batch)
    return turnover_log.read().drop(DAY)


def _filter_on_time_events(occupancy: DataFrame) -> DataFrame:
    state_changes = occupancy.filter(col("occupancystate").isin(OCCUPIED, VACANT))
    lateness = clock.micros_between("eventtime", clock.run_time(RUN_ID)).alias(
        "lateness"
    )
    events = select_without_inlining(
        sensor_events(state_changes, "occupancystate", RUN_ID), "*", lateness
    )
    is_on_time = col("lateness").between(
        -clock.micros(MAX_CLOCK_SKEW), clock.micros(MAX_LATENESS)
    )
    return events.filter(is_on_time).select(*OCCUPANCY.columns)


def _block_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("blockface", "hour_start", DAY).agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
    )
