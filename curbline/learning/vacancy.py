"""Predict the probability that a space is vacant at each hour of the day.

The estimate uses three levels of hierarchical smoothing: the citywide hourly rate, each space's
odds ratio against that rate, and the space's rate at a given hour. Each level is shrunk towards
its parent, more strongly when it has few polls.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from curbline.datasets import RUN_ID
from curbline.functions import clock
from curbline.models.events import OCCUPIED, VACANT
from curbline.operators.frames import select_without_inlining
from curbline.storage.workspace import materialize

# Prior strength at each level, as an equivalent number of polls.
_CITY_HOUR_PRIOR = 10
_SPACE_PRIOR = 6
_SPACE_HOUR_PRIOR = 15


def predict_vacancy(occupancy: DataFrame, cutoff: datetime) -> DataFrame:
    """Return poll counts and ``p_vacant`` for each space and hour polled at or after ``cutoff``.

    Only earlier runs are used for training. Unseen spaces fall back to the citywide hourly rate.
    """
    counts = materialize(_count_polls(occupancy, clock.make_run_id(cutoff)))
    city_rate = lit(_compute_citywide_hourly_rates(counts))[col("hour")]
    past_polls = col("past_polls")
    past_vacant = col("past_vacant")

    # Each window partition has at most one row per hour of the day.
    by_space = Window.partitionBy("spaceid")
    space_polls = F.sum(past_polls).over(by_space)
    expected = coalesce(
        try_divide(F.sum(past_polls * city_rate).over(by_space), space_polls), city_rate
    )
    observed = _smooth_rate(
        F.sum(past_vacant).over(by_space), space_polls, expected, _SPACE_PRIOR
    )
    odds_df = counts.withColumn(
        "odds", _odds(city_rate) * _odds(observed) / _odds(expected)
    )

    prior = col("odds") / (1 + col("odds"))
    p_vacant = _smooth_rate(past_vacant, past_polls, prior, _SPACE_HOUR_PRIOR).alias(
        "p_vacant"
    )
    scoring_df = odds_df.filter(col("polls") > 0)
    return scoring_df.select("spaceid", "hour", "polls", "vacant_polls", p_vacant)


def _count_polls(occupancy: DataFrame, cutoff_run_id: str) -> DataFrame:
    state = col("occupancystate")
    valid_df = occupancy.filter(
        col("spaceid").isNotNull() & state.isin(VACANT, OCCUPIED)
    )
    polls = valid_df.select(
        "spaceid", RUN_ID, (state == VACANT).alias("is_vacant")
    ).distinct()
    with_hour = select_without_inlining(
        polls, "*", F.hour(clock.run_time(RUN_ID)).alias("hour")
    )
    is_past = col(RUN_ID) < cutoff_run_id
    is_vacant = col("is_vacant")
    return (
        with_hour.filter(col("hour").isNotNull())
        .groupBy("spaceid", "hour")
        .agg(
            count_if(is_past).alias("past_polls"),
            count_if(is_past & is_vacant).alias("past_vacant"),
            count_if(~is_past).alias("polls"),
            count_if(~is_past & is_vacant).alias("vacant_polls"),
        )
    )


def _compute_citywide_hourly_rates(counts: DataFrame) -> list[float]:
    """Return the smoothed citywide vacancy rate for all 24 hours, strictly between 0 and 1."""
    totals = (
        counts.groupBy("hour").agg(F.sum("past_vacant"), F.sum("past_polls")).collect()
    )
    by_hour = {hour: (vacant, polls) for hour, vacant, polls in totals}
    overall_rate = _smooth_rate(
        sum(row[1] for row in totals), sum(row[2] for row in totals), 0.5, 2
    )
    return [
        _smooth_rate(*by_hour.get(hour, (0, 0)), overall_rate, _CITY_HOUR_PRIOR)
        for hour in range(24)
    ]


def _smooth_rate(
    vacant: Column | int, polls: Column | int, prior: Column | float, prior_weight: int
) -> Column | float:
    return (vacant + prior * prior_weight) / (polls + prior_weight)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
