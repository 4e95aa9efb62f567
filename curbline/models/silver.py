"""Silver layer: cast raw columns to their proper types without filtering or deduplicating rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, Dataset
from curbline.functions import casts, clock
from curbline.sources.bronze import read_raw

CONVERSIONS: dict[Dataset, dict[str, Callable[[str], Column]]] = {
    OCCUPANCY: {"eventtime": casts.to_timestamp},
    INVENTORY: {},
    CITATIONS: {
        "issue_date": casts.to_timestamp,
        "issue_time": clock.pad_hhmm,
        "agency": casts.to_int,
        "fine_amount": casts.to_money,
        "loc_lat": casts.to_double,
        "loc_long": casts.to_double,
    },
}


def clean(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
    """Apply column conversions to a raw batch or streaming DataFrame, preserving ``run_id``."""
    return raw_df.withColumns(
        {name: cast(name) for name, cast in CONVERSIONS[dataset].items()}
    )


def read_typed(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read and clean all runs of a dataset from the raw tables in ``data_dir``."""
    return clean(dataset, read_raw(spark, data_dir, dataset))
