"""Streaming tables built from periodic sensor snapshots."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.datasets import OCCUPANCY, RUN_ID
from curbline.models.events import VACANT, get_latest_readings, sensor_events
from curbline.storage.lake import Lake
from curbline.storage.versions import SnapshotTable
from curbline.streaming.event_log import DAY, EventLog
from curbline.streaming.runner import run_foreach_batch, read_typed_stream

EVENT_SCHEMA = "spaceid string, eventtime timestamp_ntz, occupancystate string"

_EVENTS_TABLE = "occupancy_events"
_STATUS_TABLE = "space_status"


def update_event_log(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Append new sensor events to the log, skipping duplicates, and return the full log."""
    event_log = EventLog.named(lake, _EVENTS_TABLE, EVENT_SCHEMA, "eventtime")
    events = sensor_events(
        read_typed_stream(lake, OCCUPANCY, files_per_batch), "occupancystate"
    )
    run_foreach_batch(lake, _EVENTS_TABLE, events, event_log.append)
    return event_log.read().drop(DAY)


def get_status_table(lake: Lake) -> SnapshotTable:
    """Return the snapshot table of each space's latest state, versioned by batch."""
    schema = f"{EVENT_SCHEMA}, is_open boolean, last_run_id string"
    return SnapshotTable(lake.spark, lake.warehouse(_STATUS_TABLE), schema)


def upsert_status(table: SnapshotTable, occupancy: DataFrame, batch: int) -> None:
    """Upsert a batch into the status table. An older event never overwrites a newer one."""
    existing_df = (
        table.read(before=batch)
        .drop("is_open")
        .withColumnRenamed("last_run_id", RUN_ID)
    )
    status_df = get_latest_readings(existing_df.unionByName(occupancy)).select(
        *OCCUPANCY.columns,
        col("occupancystate").eqNullSafe(VACANT).alias("is_open"),
        col(RUN_ID).alias("last_run_id"),
    )
    table.commit(batch, status_df)


def update_space_status(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Update the latest state of each space and return the status table."""
    table = get_status_table(lake)
    readings = read_typed_stream(lake, OCCUPANCY, files_per_batch).select(
        *OCCUPANCY.columns, RUN_ID
    )
    run_foreach_batch(lake, _STATUS_TABLE, readings, partial(upsert_status, table))
    return table.read()
