"""Enforcement metrics by location, time and violation. Tickets are deduplicated across extracts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayname,
    desc,
    explode,
    lit,
    month,
    sort_array,
    try_divide,
    when,
    year,
)

from curbline.datasets import RUN_ID
from curbline.functions import clock
from curbline.functions.columns import ColumnOrName
from curbline.functions.measures import ticket_count
from curbline.models.events import OCCUPIED, VACANT
from curbline.models.facts import fact_citation
from curbline.models.policies import get_current_policies
from curbline.models.star_keys import violation_labels
from curbline.operators.frames import (
    create_date_range,
    select_without_inlining,
    union_all,
)
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.ranking import numbered_top_k, top_k_per_key

REPORTING_PERIOD = (date(2021, 1, 1), date(2023, 3, 14))
MIN_SPIKE_TICKETS = 10


def select_dated_tickets(citations: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``ticket_number``, ``citation_date`` and ``columns``, dropping rows with any null."""
    citation_date = clock.date_of("issue_date").alias("citation_date")
    return select_without_inlining(
        citations, "ticket_number", citation_date, *columns
    ).dropna()


def compute_enforcement_shares(fact: DataFrame) -> DataFrame:
    """Compute the share of all observed days on which each ``meter_key`` was cited."""
    dated = select_without_inlining(fact, "meter_key", "date_key").filter(
        col("date_key").isNotNull()
    )
    observed_days = dated.agg(count_distinct("date_key")).scalar()
    return (
        dated.groupBy("meter_key")
        .agg(count_distinct("date_key").alias("cited_days"))
        .withColumn("observed_days", observed_days)
        .withColumn("enforcement_share", col("cited_days") / col("observed_days"))
    )


def rank_most_enforced_spaces(
    fact: DataFrame, meters: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` known spaces by :func:`compute_enforcement_shares`, ranked from 1."""
    # Spark would push a semi join below the aggregation, where the join key can be heavily skewed.
    meter_shares = compute_enforcement_shares(fact).join(
        meters.select("meter_key").distinct(), "meter_key"
    )
    return numbered_top_k(meter_shares, "cited_days", k, tiebreak="meter_key")


def with_enforcement_share(spaces: DataFrame, fact: DataFrame) -> DataFrame:
    """Add ``enforcement_share`` to a table with one row per space, using 0 for uncited spaces."""
    shares = compute_enforcement_shares(fact).withColumnRenamed("meter_key", "spaceid")
    enriched = spaces.join(
        shares.select("spaceid", "enforcement_share"), "spaceid", "left"
    )
    return enriched.fillna(0.0, "enforcement_share")


def compute_hourly_ticket_rates(
    citations: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute the share of observed days with a ticket, per block face, weekday and hour.

    Dates after the latest extract are data entry errors and are excluded from both day counts.
    """
    runs = citations.select(RUN_ID).distinct()
    (latest_run_date,) = runs.agg(F.max(clock.date_of(clock.run_time(RUN_ID)))).first()
    fact_keys = select_without_inlining(
        fact_citation(citations), "meter_key", "date_key", "time_of_day_key"
    )
    fact = fact_keys.filter(col("date_key") <= latest_run_date)
    hour = clock.time_parts("time_of_day_key")["hour"].alias("hour")
    metered = fact.filter(col("meter_key").isNotNull())
    ticket_hours = select_without_inlining(
        metered, col("meter_key").alias("spaceid"), "date_key", hour
    ).dropna()
    block_lookup = LookupTable.measured(
        get_current_policies(inventory, "blockface").dropna(), "spaceid"
    )

    weekday = dayname("date_key").alias("day_of_week")
    day_count = count_distinct("date_key")
    observed_days = fact.groupBy(weekday).agg(day_count.alias("observed_days"))
    cited_days = (
        lookup(ticket_hours, block_lookup, how="inner")
        .groupBy("blockface", weekday, "hour")
        .agg(day_count.alias("cited_days"))
    )
    share = (col("cited_days") / col("observed_days")).alias("enforcement_share")
    # The lookup table is bounded: at most seven rows, one per weekday.
    joined = lookup(cited_days, LookupTable.bounded(observed_days, "day_of_week"))
    return joined.select(*cited_days.columns, "observed_days", share)


def rank_top_violations(citations: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` violation codes per agency and year, with their share of its tickets."""
    group_keys = ["agency_key", "year"]
    code = violation_labels()["code"].alias("code")
    tickets = select_dated_tickets(citations, col("agency").alias("agency_key"), code)
    # A corrected ticket has several codes, so the total (null code) needs its own grouping set.
    counts = (
        tickets.withColumn("year", year("citation_date"))
        .groupingSets([group_keys, [*group_keys, "code"]], *group_keys, "code")
        .agg(ticket_count().alias("tickets"))
    )
    top_codes_with_total = top_k_per_key(
        counts, group_keys, [desc("tickets"), asc("code")], k + 1
    )
    share = col("tickets") / F.max("tickets").over(Window.partitionBy(*group_keys))
    ranked = top_codes_with_total.withColumns(
        {"position": col("position") - 1, "share": share}
    )
    top_codes = ranked.filter(col("position") > 0)
    return top_codes.select(*group_keys, "position", "code", "tickets", "share")


def compute_volume_trend(
    citations: DataFrame, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """Compute daily ticket counts with a 7-day mean, prior-year count, baseline and spike flag.

    The baseline (``usual``) is the median of the same weekday over the previous eight weeks. Each
    daily count is exploded to the few dates that use it as a lagged value.
    """
    start_date, end_date = period
    rolling_lags = range(7)
    baseline_lags = range(7, 8 * 7 + 1, 7)
    year_lag = 52 * 7
    citation_date = col("citation_date")
    lagged_counts = (
        select_dated_tickets(citations)
        .filter(citation_date.between(start_date, end_date))
        .groupBy(citation_date)
        .agg(ticket_count().alias("tickets"))
        .withColumn("days_ago", explode(lit([*rolling_lags, *baseline_lags, year_lag])))
        .withColumn("citation_date", date_add(citation_date, "days_ago"))
        .filter(citation_date <= end_date)
    )

    def count_at_lag(days: int) -> Column:
        tickets = F.sum(when(col("days_ago") == days, col("tickets")).otherwise(0))
        return when(datediff(citation_date, lit(start_date)) >= days, tickets)

    sorted_counts = sort_array(array(*map(count_at_lag, baseline_lags)))
    date_spine = create_date_range(
        citations.sparkSession, start_date, end_date, "citation_date"
    )
    trend = (
        union_all([date_spine, lagged_counts])
        .groupBy(citation_date)
        .agg(
            count_at_lag(0).alias("tickets"),
            (sum(map(count_at_lag, rolling_lags)) / 7).alias("mean_7d"),
            count_at_lag(year_lag).alias("tickets_year_ago"),
            when(
                sorted_counts[0].isNotNull(), (sorted_counts[3] + sorted_counts[4]) / 2
            ).alias("usual"),
        )
    )
    is_spike = (col("tickets") >= MIN_SPIKE_TICKETS) & (
        col("tickets") > 2 * col("usual")
    )
    return trend.withColumn("is_spike", coalesce(is_spike, lit(False)))


def summarize_expired_plates(citations: DataFrame) -> DataFrame:
    """Compute the count, share and mean months overdue of expired plates, by state and year."""
    expiry = clock.expiry_month("plate_expiry_date").alias("expiry")
    cited_plates = select_dated_tickets(citations, "rp_state_plate", expiry).distinct()
    year_diff = year("citation_date") - year("expiry")
    months_expired = year_diff * 12 + month("citation_date") - month("expiry")
    is_expired = months_expired > 0
    return cited_plates.groupBy(
        "rp_state_plate", year("citation_date").alias("year")
    ).agg(
        count("*").alias("cases"),
        count_if(is_expired).alias("expired_cases"),
        (count_if(is_expired) / count("*")).alias("expired_share"),
        avg(when(is_expired, months_expired)).alias("mean_months_expired"),
    )


def compute_block_enforcement_yield(
    citations: DataFrame, occupancy: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute tickets per space and the occupied share of sensor polls for each block face.

    Spaces, tickets and polls are aggregated separately to avoid join fan-out.
    """
    block_lookup = LookupTable.measured(
        get_current_policies(inventory, "blockface"), "spaceid"
    )
    tickets = citations.select(
        col("meter_id").alias("spaceid"), "ticket_number"
    ).dropna()
    state = col("occupancystate")
    polls = occupancy.filter(state.isin(OCCUPIED, VACANT)).select(
        "spaceid", RUN_ID, state
    )
    poll_counts = (
        polls.distinct()
        .groupBy("spaceid")
        .agg(count("*").alias("polls"), count_if(state == OCCUPIED).alias("occupied"))
    )
    partial_counts = [
        block_lookup.rows.select("blockface", lit(1).alias("spaces")),
        lookup(tickets, block_lookup, how="inner")
        .groupBy("blockface")
        .agg(ticket_count().alias("tickets")),
        poll_counts.join(block_lookup.rows, "spaceid").drop("spaceid"),
    ]
    count_columns = ["spaces", "tickets", "polls", "occupied"]
    block_totals = (
        union_all(partial_counts)
        .groupBy("blockface")
        .agg(*(F.sum(c).alias(c) for c in count_columns))
    )
    return block_totals.fillna(0, count_columns).select(
        "blockface",
        "spaces",
        "tickets",
        (col("tickets") / col("spaces")).alias("tickets_per_space"),
        "polls",
        try_divide("occupied", "polls").alias("occupied_share"),
    )
