"""Time-series operators over the rows of each key.

A window partitioned only by key would sort all rows of a skewed key in one task. These operators
partition by key and day instead, and use one or two rows per day to handle day boundaries.
Timestamps are unique within a key, so their resolution bounds the size of each partition.
"""

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from curbline.functions import clock
from curbline.operators.frames import union_all
from curbline.operators.lookup import LookupTable, lookup
from curbline.storage.workspace import materialize

Direction = Literal["backward", "forward"]


def with_next_time(
    df: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add the key's next timestamp, or null for its last row. Timestamps must be unique per key."""
    day_window = Window.partitionBy(key, "_day").orderBy(time_col)
    daily_df = df.withColumn("_day", clock.date_of(time_col)).withColumns(
        {
            output_col: lead(time_col).over(day_window),
            "_opens_day": row_number().over(day_window) == 1,
        }
    )
    is_boundary = col("_opens_day") | col(output_col).isNull()
    next_boundary_time = lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
    boundary_df = daily_df.filter(is_boundary).withColumn(
        output_col, coalesce(output_col, next_boundary_time)
    )
    return (
        daily_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_day", "_opens_day")
    )


def with_following_min(
    df: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` of the key's later rows. Timestamps must be unique per key."""
    preceding = (Window.unboundedPreceding, -1)
    later_rows = (
        Window.partitionBy(key, "_day").orderBy(desc(time_col)).rowsBetween(*preceding)
    )
    later_days = Window.partitionBy(key).orderBy(desc("_day")).rowsBetween(*preceding)
    dated_df = df.withColumn("_day", clock.date_of(time_col))
    daily_min_df = dated_df.groupBy(key, "_day").agg(F.min(value_col).alias(value_col))
    later_min_df = daily_min_df.select(
        key, "_day", F.min(value_col).over(later_days).alias("_carried")
    )
    min_value = least(F.min(value_col).over(later_rows), "_carried")
    return (
        dated_df.join(later_min_df, [key, "_day"])
        .withColumn(output_col, min_value)
        .drop("_day", "_carried")
    )


def collapse_consecutive_values(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Merge a key's consecutive rows with equal ``value_col`` (null-safe) into periods.

    Returns the key and value with ``started_at``, ``ended_at`` (the next period's start, null for
    the last) and ``row_count``. Timestamps must be unique per key.
    """
    periods_df = df.select(
        key,
        value_col,
        clock.date_of(time_col).alias("_day"),
        col(time_col).alias("started_at"),
        lit(None).cast("timestamp_ntz").alias("ended_at"),
        lit(1).alias("row_count"),
    )
    daily_df = _merge_periods(periods_df, [key, "_day"], value_col)
    is_boundary = (col("_period") == 1) | col("ended_at").isNull()
    merged_df = union_all(
        [
            daily_df.filter(~is_boundary),
            _merge_periods(daily_df.filter(is_boundary), [key], value_col),
        ]
    )
    return merged_df.drop("_day", "_period")


def _merge_periods(
    periods_df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Merge each open-ended period with the next if values match, or close it at the next start."""
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    previous_is_open = lag(col("ended_at").isNull(), default=False).over(window)
    is_continuation = previous_is_open & lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        periods_df.withColumn("_is_new", ~is_continuation)
        .withColumn("_period", count_if("_is_new").over(running_window))
        .groupBy(*group_cols, "_period", value_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("ended_at", coalesce("ended_at", lead("started_at").over(window)))
    )


def as_of_join(
    left_df: DataFrame,
    events_df: DataFrame,
    key: str,
    left_time_col: str,
    event_time_col: str,
    within: timedelta,
    direction: Direction = "backward",
) -> DataFrame:
    """Left-join each row to the closest event with the same key.

    ``backward`` matches the last event at or before the row's timestamp and ``forward`` the first
    strictly after it, with a tolerance of ``within``. Event timestamps must be unique per key. Each
    distinct (key, timestamp) pair is matched only once, however many rows share it.
    """
    materialized_df = materialize(left_df)
    times_df = materialized_df.select(key, left_time_col).distinct()
    matches_df = _match_closest_events(
        times_df, events_df, key, left_time_col, event_time_col, within, direction
    )
    join_key = struct(key, left_time_col)
    lookup_df = matches_df.withColumn("_moment", join_key).drop(key, left_time_col)
    joined_df = lookup(
        materialized_df.withColumn("_moment", join_key),
        LookupTable.measured(lookup_df, "_moment"),
    )
    return joined_df.drop("_moment")


def _match_closest_events(
    times_df: DataFrame,
    events_df: DataFrame,
    key: str,
    left_time_col: str,
    event_time_col: str,
    within: timedelta,
    direction: Direction,
) -> DataFrame:
    """Return the (key, timestamp) pairs that have an event within tolerance, with its columns.

    Both sides are unioned and sorted in time buckets as wide as the tolerance. Each event is also
    copied to the next bucket, so no candidate pairs are generated. A forward search is implemented
    as a backward search on negated timestamps.
    """
    sign = 1 if direction == "backward" else -1
    tolerance_micros = clock.micros(within)
    event_cols = [name for name in events_df.columns if name != key]
    bucket = clock.floor_micros(col("_at"), within)

    left_df = times_df.withColumn("_at", clock.epoch_micros(left_time_col) * sign)
    right_df = events_df.withColumn(
        "_at", clock.epoch_micros(event_time_col) * sign
    ).select(
        key,
        "_at",
        explode(array(bucket, bucket + tolerance_micros)).alias("_slot"),
        struct("_at", *event_cols).alias("_event"),
    )
    is_left_row = col("_event").isNull()
    tiebreaker = is_left_row.asc() if direction == "backward" else is_left_row.desc()
    running_window = (
        Window.partitionBy(key, "_slot")
        .orderBy("_at", tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([left_df.withColumn("_slot", bucket), right_df])
        .withColumn("_match", last("_event", ignorenulls=True).over(running_window))
        .filter(is_left_row & (col("_at") - col("_match._at") <= tolerance_micros))
        .select(key, left_time_col, *(f"_match.{name}" for name in event_cols))
    )
