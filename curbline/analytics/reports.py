"""Dashboard reports over the citation fact table. Counts are per row, not per distinct ticket.

The fact table is pre-aggregated by key before joining to a dimension, which avoids join skew.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping_id,
    lit,
    map_from_arrays,
    try_divide,
    weekday,
)

from curbline.functions import clock
from curbline.functions.measures import citation_count, total_fines
from curbline.operators.frames import (
    create_single_row_df,
    select_without_inlining,
    union_all,
)
from curbline.operators.ranking import asc_nulls_last_order, top_k

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def top_makes(fact: DataFrame, vehicles: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most cited makes among citations that match the vehicle dimension."""
    per_vehicle = fact.groupBy("vehicle_key").agg(citation_count().alias("citations"))
    per_make = (
        per_vehicle.join(vehicles, "vehicle_key")
        .groupBy(col("make").alias("vehicle_manufacturer"))
        .agg(F.sum("citations").alias("total_citations"))
    )
    return top_k(per_make, "total_citations", k, tiebreak="vehicle_manufacturer")


def daily_volume(fact: DataFrame) -> DataFrame:
    """Count citations per day, ordered by date. Null dates are grouped into one final row."""
    by_date = fact.groupBy(col("date_key").alias("citation_date"))
    volumes = by_date.agg(citation_count().alias("daily_ticket_volume"))
    return volumes.orderBy(*asc_nulls_last_order("citation_date"))


def fine_totals(fact: DataFrame, violations: DataFrame) -> DataFrame:
    """Compute total and average fines per violation code, ordered by total descending."""
    per_code = (
        _compute_subtotals(fact, "violation_key")
        .join(violations, "violation_key")
        .groupBy("code")
    )
    totals = per_code.agg(
        F.sum("citations").alias("citations"),
        F.sum("fined_rows").alias("fined_rows"),
        total_fines("fines").alias("total_fines"),
    )
    average = try_divide(col("total_fines").cast("double"), "fined_rows")
    return totals.withColumn("average_fine", average).orderBy(
        desc("total_fines"), "code"
    )


def agency_and_violation_totals(fact: DataFrame, violations: DataFrame) -> DataFrame:
    """Aggregate citations and fines at each ``level``: ``agency``, ``violation`` and ``total``."""
    grouped = _compute_subtotals(fact, "agency_key", "violation_key").groupingSets(
        [["agency_key"], ["violation_key"], []], "agency_key", "violation_key"
    )
    level_totals = _aggregate_grouping_sets(
        grouped, {0b01: "agency", 0b10: "violation", 0b11: "total"}
    )
    return _finalize_totals(
        level_totals.join(violations, "violation_key", "left"), "agency_key", "code"
    )


def calendar_totals(fact: DataFrame) -> DataFrame:
    """Roll up citations and fines at each ``level``: ``day``, ``month``, ``year`` and ``total``."""
    daily_totals = _compute_subtotals(fact, "date_key").withColumns(
        clock.date_parts("date_key")
    )
    level_names = {0b000: "day", 0b001: "month", 0b011: "year", 0b111: "total"}
    return _finalize_totals(
        _aggregate_grouping_sets(
            daily_totals.rollup("year", "month", "day"), level_names
        ),
        "year",
        "month",
        "day",
    )


def hour_by_weekday(fact: DataFrame) -> DataFrame:
    """Pivot citation counts into one row per hour of day and one column per weekday."""
    hour = clock.time_parts("time_of_day_key")["hour"].alias("hour")
    ticket_times = select_without_inlining(
        fact, "ticket_number", hour, weekday("date_key").alias("weekday")
    )
    group_keys = ["hour", "weekday"]
    counts = (
        ticket_times.dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(citation_count().alias("citations"))
    )
    pivoted = (
        counts.groupBy("hour")
        .pivot("weekday", list(range(len(WEEKDAYS))))
        .sum("citations")
    )
    return pivoted.toDF("hour", *WEEKDAYS).fillna(0)


# Maps each report name to its function and input gold tables.
DASHBOARD_REPORTS = {
    "top-makes": (top_makes, ("fact_citation", "dim_vehicle")),
    "daily-volume": (daily_volume, ("fact_citation",)),
    "fine-totals": (fine_totals, ("fact_citation", "dim_violation")),
    "agencies-and-violations": (
        agency_and_violation_totals,
        ("fact_citation", "dim_violation"),
    ),
    "calendar-totals": (calendar_totals, ("fact_citation",)),
    "hour-by-weekday": (hour_by_weekday, ("fact_citation",)),
}


def _compute_subtotals(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        citation_count().alias("citations"),
        count("fine_amount").alias("fined_rows"),
        F.sum("fine_amount").alias("fines"),
    )


def _aggregate_grouping_sets(
    subtotals: GroupedData, level_names: dict[int, str]
) -> DataFrame:
    """Sum each grouping set and label its ``level`` to distinguish subtotals from null keys."""
    level_by_grouping_id = map_from_arrays(
        lit(list(level_names)), lit(list(level_names.values()))
    )
    return subtotals.agg(
        level_by_grouping_id[grouping_id().cast("int")].alias("level"),
        F.sum("citations").alias("citations"),
        F.sum("fines").alias("fines"),
    )


def _finalize_totals(level_totals: DataFrame, *keys: str) -> DataFrame:
    """Build the final multi-level report, including a grand total row even for empty input."""
    with_default_total = union_all(
        [
            level_totals,
            create_single_row_df(level_totals.sparkSession, level="total", citations=0),
        ]
    )
    return with_default_total.groupBy("level", *keys).agg(
        F.sum("citations").alias("citations"), total_fines("fines").alias("total_fines")
    )
