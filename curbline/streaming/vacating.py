"""Compute the time to vacate a ticketed space from the citation and sensor streams.

Citations can arrive a year late, so a stream-stream join would keep both sides in Spark's state
store indefinitely, and would pair every ticket in a busy car park with every departure. Instead,
both sides are logged, and the meters and days affected by a batch are rematched with an as-of join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, when

from curbline.datasets import CITATIONS, OCCUPANCY
from curbline.functions import clock
from curbline.models.events import VACANT, get_meter_tickets, sensor_events
from curbline.operators.frames import union_all
from curbline.operators.lookup import narrowed
from curbline.operators.timeline import as_of_join
from curbline.storage.lake import Lake
from curbline.storage.versions import BatchLog
from curbline.storage.workspace import materialize
from curbline.streaming.event_log import (
    DAY,
    EventLog,
    get_distinct_days,
    build_day_filter,
)
from curbline.streaming.runner import run_foreach_batch, read_typed_stream

# Must be less than a day, so that a match extends no further than the next day.
MAX_WAIT = timedelta(hours=4)

_MATCHES_TABLE = "ticket_vacancies"
# Log rows with a null ticket number are departures.
_LOG_SCHEMA = "ticket_number string, meter_id string, moment timestamp_ntz"
_MATCH_SCHEMA = (
    "ticket_number string, meter_id string, issued_utc timestamp_ntz, "
    f"vacated_utc timestamp_ntz, {DAY} date"
)


def update_ticket_vacancies(
    lake: Lake, files_per_batch: int | None = None
) -> DataFrame:
    """Match new tickets and departures against the event history and return all matches.

    A late-arriving departure can only make a match earlier, so the earliest stored match is kept
    for each ticket.
    """
    event_log = EventLog.named(lake, "tickets_and_departures", _LOG_SCHEMA, "moment")
    match_log = BatchLog(
        lake,
        lake.warehouse(_MATCHES_TABLE),
        _MATCH_SCHEMA,
        (DAY,),
        _keep_earliest_vacancy,
    )

    def match_batch(events: DataFrame, batch_id: int) -> None:
        new_events = event_log.append(events, batch_id)
        match_log.append(
            batch_id,
            _match_first_departures(
                event_log.batches.read(before=batch_id + 1), new_events
            ),
        )

    tickets = get_meter_tickets(read_typed_stream(lake, CITATIONS, files_per_batch))
    occupancy = read_typed_stream(lake, OCCUPANCY, files_per_batch)
    departures = sensor_events(occupancy.filter(col("occupancystate") == VACANT))
    streams = [
        tickets.toDF("ticket_number", "meter_id", "moment"),
        departures.toDF("meter_id", "moment"),
    ]
    run_foreach_batch(lake, _MATCHES_TABLE, union_all(streams), match_batch)
    seconds_to_vacate = clock.seconds_between("issued_utc", "vacated_utc")
    return match_log.read().drop(DAY).withColumn("seconds_to_vacate", seconds_to_vacate)


def _match_first_departures(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Match tickets to their first departure, for events within a day of a new one at that meter."""
    is_ticket = col("ticket_number").isNotNull()
    adjacent_day = date_add(DAY, when(is_ticket, 1).otherwise(-1))
    meter_days = new_events.select(
        "meter_id", explode(array(DAY, adjacent_day)).alias(DAY)
    )
    affected_keys = materialize(meter_days.distinct())
    candidates = narrowed(
        events.filter(build_day_filter(get_distinct_days(affected_keys))), affected_keys
    )

    tickets = candidates.filter(is_ticket).withColumnRenamed("moment", "issued_utc")
    departures = candidates.filter(~is_ticket).select(
        "meter_id", col("moment").alias("vacated_utc")
    )
    joined_df = as_of_join(
        tickets,
        departures,
        "meter_id",
        "issued_utc",
        "vacated_utc",
        MAX_WAIT,
        "forward",
    )
    return joined_df.filter(col("vacated_utc").isNotNull())


def _keep_earliest_vacancy(matches: DataFrame) -> DataFrame:
    by_ticket = matches.groupBy("ticket_number", "meter_id", "issued_utc", DAY)
    return by_ticket.agg(F.min("vacated_utc").alias("vacated_utc"))
