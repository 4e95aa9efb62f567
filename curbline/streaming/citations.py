"""Citation tables that are updated incrementally as bronze files land.

Both tables track data by landing ID, so re-ingesting a run replaces its earlier data instead of
double-counting it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbline.datasets import CITATIONS, Dataset
from curbline.functions import clock
from curbline.functions.measures import total_fines
from curbline.storage import files
from curbline.storage.lake import Lake
from curbline.storage.versions import SnapshotTable
from curbline.streaming.runner import (
    LANDING_ID,
    run_available_now,
    run_foreach_batch,
    get_landing_status,
    read_typed_stream,
)

_DAILY_VOLUME_TABLE = "daily_volume"
_TOTALS_SCHEMA = (
    "citation_date date, daily_ticket_volume bigint, total_fines decimal(20,2)"
)


def append_silver(
    lake: Lake, dataset: Dataset, files_per_batch: int | None = None
) -> DataFrame:
    """Clean new bronze files, append them to the dataset's incremental silver table and read it.

    Spark's file sink logs the files of committed batches, which gives exactly-once output.
    Partitions of superseded landings are released.
    """
    table_name = f"{dataset.name}_incremental"
    path = lake.silver(table_name)
    stream_df = read_typed_stream(lake, dataset, files_per_batch)
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy(LANDING_ID)
        .option("path", path)
    )
    with files.unsorted_writes(lake.spark):
        run_available_now(lake, table_name, writer)

    partition_dirs = lake.partitions(path, LANDING_ID)
    for replaced_id in get_landing_status(lake, dataset, partition_dirs).replaced:
        lake.release(partition_dirs.pop(replaced_id))
    silver_df = lake.spark.read.schema(stream_df.schema).parquet(path)
    return silver_df.filter(col(LANDING_ID).isin(list(partition_dirs))).drop(LANDING_ID)


def get_daily_volume_table(lake: Lake) -> SnapshotTable:
    """Return the table of daily citation counts and fine totals, versioned by micro-batch."""
    return SnapshotTable(
        lake.spark, lake.warehouse(_DAILY_VOLUME_TABLE), _TOTALS_SCHEMA
    )


def add_to_daily_volume(lake: Lake, citations: DataFrame, batch: int) -> None:
    """Add a micro-batch to the previous daily totals and commit. Late data can update any date.

    Subtotals of landings that are no longer in bronze are final, so they are rolled up together.
    """
    state_table = SnapshotTable(
        lake.spark,
        lake.state(_DAILY_VOLUME_TABLE),
        f"{LANDING_ID} string, {_TOTALS_SCHEMA}",
    )
    previous_df = state_table.read(before=batch)
    landing_id = col(LANDING_ID)
    known_ids = [
        value
        for (value,) in previous_df.select(landing_id).dropna().distinct().collect()
    ]
    replaced_ids, removed_ids = get_landing_status(lake, CITATIONS, known_ids)
    retained_df = previous_df.filter(
        landing_id.isNull() | ~landing_id.isin(replaced_ids)
    )
    batch_df = citations.select(
        landing_id,
        clock.date_of("issue_date").alias("citation_date"),
        col("ticket_number").isNotNull().cast("long").alias("daily_ticket_volume"),
        col("fine_amount").alias("total_fines"),
    )
    combined_df = retained_df.withColumn(
        LANDING_ID, when(~landing_id.isin(removed_ids), landing_id)
    ).unionByName(batch_df)
    subtotals_df = state_table.commit(
        batch, _aggregate_daily_totals(combined_df, LANDING_ID)
    )
    get_daily_volume_table(lake).commit(batch, _aggregate_daily_totals(subtotals_df))


def update_daily_volume(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Update the dashboard's daily totals from new bronze files and return them."""
    stream_df = read_typed_stream(lake, CITATIONS, files_per_batch)
    citations_df = stream_df.select(
        LANDING_ID, "ticket_number", "issue_date", "fine_amount"
    )
    run_foreach_batch(
        lake, _DAILY_VOLUME_TABLE, citations_df, partial(add_to_daily_volume, lake)
    )
    return get_daily_volume_table(lake).read()


def _aggregate_daily_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "citation_date").agg(
        F.sum("daily_ticket_volume").alias("daily_ticket_volume"),
        total_fines("total_fines").alias("total_fines"),
    )
