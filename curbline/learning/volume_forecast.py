"""Forecast each agency's daily ticket volume four weeks ahead.

The forecast is the agency's weekly level multiplied by its day-of-week share. The level is an
exponentially weighted average, and small agencies' shares are shrunk towards the citywide shares.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, floor, lit, when

from curbline.analytics.enforcement import select_dated_tickets
from curbline.functions.measures import ticket_count
from curbline.storage.workspace import materialize

# Weight of each week relative to the following week.
_WEEKLY_DECAY = 0.9
# Strength of the citywide day-of-week prior, as an equivalent number of tickets.
_PATTERN_PRIOR = 100


def forecast_agency_volume(
    citations: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` tickets per agency, starting at ``cutoff``.

    Only agencies with tickets before the cutoff are included.
    """
    daily_counts = materialize(
        select_dated_tickets(citations, col("agency").alias("agency_key"))
        .groupBy("agency_key", "citation_date")
        .agg(ticket_count().alias("actual"))
    )
    agency_params = _fit(daily_counts.filter(col("citation_date") < cutoff), cutoff)
    forecast_dates = lit([cutoff + timedelta(days=offset) for offset in range(days)])
    forecast = col("weekly_level") * col("weekday_shares")[F.weekday("citation_date")]
    return (
        agency_params.withColumn("citation_date", explode(forecast_dates))
        .join(daily_counts, ["agency_key", "citation_date"], "left")
        .fillna(0, "actual")
        .select("agency_key", "citation_date", "actual", forecast.alias("forecast"))
    )


def _fit(history: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each agency's ``weekly_level`` and seven ``weekday_shares`` (Monday first)."""
    tickets = col("actual")
    weekday_totals = [
        F.sum(when(F.weekday("citation_date") == weekday, tickets).otherwise(0))
        for weekday in range(7)
    ]
    city_totals = [(total or 0) + 1 for total in history.agg(*weekday_totals).first()]
    shares = [
        (agency_total + _PATTERN_PRIOR * city_total / sum(city_totals))
        / (F.sum(tickets) + _PATTERN_PRIOR)
        for agency_total, city_total in zip(weekday_totals, city_totals, strict=True)
    ]

    weeks_ago = floor((datediff(lit(cutoff), "citation_date") - 1) / 7)
    # Weeks without tickets have no rows, so sum the weights with the geometric series formula.
    total_weight = (1 - F.pow(_WEEKLY_DECAY, F.max(weeks_ago) + 1)) / (
        1 - _WEEKLY_DECAY
    )
    level = F.sum(tickets * F.pow(_WEEKLY_DECAY, weeks_ago)) / total_weight
    return history.groupBy("agency_key").agg(
        level.alias("weekly_level"), array(*shares).alias("weekday_shares")
    )
