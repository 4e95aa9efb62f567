"""Predict the probability that each space is ticketed in the next four weeks.

A logistic regression uses a space's long-run and recent ticket rates to predict whether it is
cited in the following four weeks. It is trained on snapshots of each space at several earlier
dates, whose labels were all known before the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
)

from curbline.analytics.enforcement import select_dated_tickets
from curbline.models.policies import get_known_space_ids
from curbline.storage.workspace import materialize

HORIZON = timedelta(weeks=4)
RECENT_WINDOW = timedelta(weeks=26)
TRAINING_PERIODS = 3

_FEATURES = ["long_run_rate", "recent_rate"]
# Additive smoothing, so spaces with no citations get a small non-zero rate.
_PRIOR_TICKETS = 0.5


def predict_ticket_risk(
    citations: DataFrame, inventory: DataFrame, cutoff: date
) -> DataFrame:
    """Return each space's ``prior_tickets``, ``cited`` label and ``risk`` as of the cutoff."""
    snapshot_dates = [
        cutoff - periods * HORIZON for periods in range(TRAINING_PERIODS + 1)
    ]
    spaces = materialize(_build_snapshots(citations, inventory, snapshot_dates))
    previously_cited = spaces.filter(col("first_cited") < cutoff)
    history_start = previously_cited.agg(F.min("first_cited")).first()[0] or cutoff

    history_days = greatest(datediff("as_of", lit(history_start)), lit(1))
    features_df = (
        spaces.select("spaceid", inline("snapshots"))
        .fillna({"prior_tickets": 0, "recent_tickets": 0, "cited": False})
        .withColumns(
            {
                "long_run_rate": _log_rate("prior_tickets", history_days),
                "recent_rate": _log_rate(
                    "recent_tickets", least(history_days, lit(RECENT_WINDOW.days))
                ),
            }
        )
    )
    risk = _fit(features_df.filter(col("as_of") < cutoff))
    scoring_df = features_df.filter(col("as_of") == cutoff)
    return scoring_df.select("spaceid", "prior_tickets", "cited", risk.alias("risk"))


def _build_snapshots(
    citations: DataFrame, inventory: DataFrame, dates: list[date]
) -> DataFrame:
    """Build point-in-time ticket counts and next-period labels for each space and date."""
    day = col("citation_date")
    first_day = col("first_day")
    labels = {
        f"cited_{i}": (day >= as_of) & (day < as_of + HORIZON)
        for i, as_of in enumerate(dates)
    }
    tickets = (
        select_dated_tickets(citations, col("meter_id").alias("spaceid"))
        .groupBy("spaceid", "ticket_number")
        .agg(
            F.min(day).alias("first_day"),
            *(bool_or(label).alias(name) for name, label in labels.items()),
        )
    )

    agg_exprs = [F.min(first_day).alias("first_cited")]
    snapshots = []
    for i, as_of in enumerate(dates):
        agg_exprs += [
            count_if(first_day < as_of).alias(f"prior_{i}"),
            count_if((first_day < as_of) & (first_day >= as_of - RECENT_WINDOW)).alias(
                f"recent_{i}"
            ),
            bool_or(f"cited_{i}").alias(f"cited_{i}"),
        ]
        snapshots.append(
            struct(
                lit(as_of).alias("as_of"),
                col(f"prior_{i}").alias("prior_tickets"),
                col(f"recent_{i}").alias("recent_tickets"),
                col(f"cited_{i}").alias("cited"),
            )
        )
    ticket_stats = tickets.groupBy("spaceid").agg(*agg_exprs)
    spaces = get_known_space_ids(inventory).join(ticket_stats, "spaceid", "left")
    return spaces.select("spaceid", "first_cited", array(*snapshots).alias("snapshots"))


def _log_rate(count_col: str, days: Column) -> Column:
    return log((col(count_col) + _PRIOR_TICKETS) / days * HORIZON.days)


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    labelled_df = train_df.withColumn("label", col("cited").cast("double"))
    positive_rate = labelled_df.agg(avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return lit(positive_rate)
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        labelled_df
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(assembled_df)
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
