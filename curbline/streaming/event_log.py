"""An event log that deduplicates events regardless of how late they arrive."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, unix_date

from curbline.functions import clock
from curbline.operators.lookup import narrowed
from curbline.storage.lake import Lake
from curbline.storage.versions import BatchLog
from curbline.storage.workspace import materialized

DAY = "day"


def get_distinct_days(df: DataFrame) -> set[int]:
    """Collect the distinct ``day`` values as epoch days. The date range bounds the result size."""
    return {day for (day,) in df.select(unix_date(DAY)).distinct().collect()}


def build_day_filter(epoch_days: Collection[int]) -> Column:
    """Build a predicate on the ``day`` column that can be pushed down to the scan."""
    date_exprs = ", ".join(f"date_from_unix_date({day})" for day in sorted(epoch_days))
    return expr(f"{DAY} IN ({date_exprs})") if epoch_days else lit(False)


@dataclass(frozen=True)
class EventLog:
    """An append-only table of distinct events that also serves as the deduplication state.

    Without a watermark, Spark's streaming deduplication would keep every event in state
    indefinitely. Here each batch reads only the logged days it has events for, and the scan is
    further filtered to its potential duplicates.
    """

    batches: BatchLog
    time: str

    @classmethod
    def named(cls, lake: Lake, name: str, schema: str, time_col: str) -> "EventLog":
        """Return the warehouse log ``name`` with the given schema and event-time column."""
        return cls(
            BatchLog(lake, lake.warehouse(name), f"{schema}, {DAY} date", (DAY,)),
            time_col,
        )

    def append(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the distinct events not seen in earlier batches and return them with ``day``."""
        with materialized(
            events_df.distinct().withColumn(DAY, clock.date_of(self.time))
        ) as incoming_df:
            new_events_df = (
                incoming_df.subtract(self.repeated_by(incoming_df, batch_id))
                if batch_id
                else incoming_df
            )
            return self.batches.append(
                batch_id, new_events_df.sortWithinPartitions(DAY)
            )

    def repeated_by(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the events logged before ``batch_id`` that ``incoming_df`` may duplicate."""
        logged_df = self.batches.read(before=batch_id).filter(
            build_day_filter(get_distinct_days(incoming_df))
        )
        return narrowed(logged_df, incoming_df).select(incoming_df.columns)

    def read(self) -> DataFrame:
        """Read all logged events, including the ``day`` column."""
        return self.batches.read()
