"""Backtest the models on a directory of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY
from curbline.learning.enforcement_risk import predict_ticket_risk
from curbline.learning.vacancy import predict_vacancy
from curbline.learning.volume_forecast import forecast_agency_volume
from curbline.models.silver import read_typed

CITATION_CUTOFF = date(2023, 2, 1)
POLL_CUTOFF = datetime(2023, 3, 13)


def learn_enforcement_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CITATION_CUTOFF
) -> DataFrame:
    """Return each space's ticket probability and outcome for the four weeks from the cutoff."""
    citations = read_typed(spark, data_dir, CITATIONS)
    return predict_ticket_risk(
        citations, read_typed(spark, data_dir, INVENTORY), cutoff
    )


def learn_vacancy(
    spark: SparkSession, data_dir: str, cutoff: datetime = POLL_CUTOFF
) -> DataFrame:
    """Return predicted and observed vacancy by space and hour, from the cutoff onwards."""
    return predict_vacancy(read_typed(spark, data_dir, OCCUPANCY), cutoff)


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, cutoff: date = CITATION_CUTOFF
) -> DataFrame:
    """Return each agency's forecast and actual daily tickets for the 28 days from the cutoff."""
    return forecast_agency_volume(read_typed(spark, data_dir, CITATIONS), cutoff)
