"""Compact silver tables into fewer, time-sorted files so that date filters can skip data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

from curbline.datasets import CITATIONS, OCCUPANCY, Dataset
from curbline.functions import clock
from curbline.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.numbering import RowNumbering
from curbline.plans.layers import read_silver, get_silver_table
from curbline.storage.lake import Lake
from curbline.storage.workspace import materialize

ROWS_PER_FILE = 100_000
TIME_COLUMNS = {CITATIONS: "issue_date", OCCUPANCY: "eventtime"}

# Spark part file names contain the writing task's number and a file counter within that task.
_PART_FILE_PATTERN = r"\Apart-(\d+)-.*c(\d+)\.\w+\.parquet\z"


def compact_silver(
    lake: Lake, dataset: Dataset, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Rewrite a silver table as a new version, sorted by time with nulls last.

    Uses one partition per ``rows_per_file`` rows, and each writes at most one partial file. Rows
    with the same timestamp, which may be an entire high-volume day, can span partitions.
    """
    if rows_per_file < 1:
        raise ValueError("the rows of a file must be positive")
    df = read_silver(lake, dataset)
    num_partitions = max(1, math.ceil(df.count() / rows_per_file))
    by_time = asc_nulls_last(TIME_COLUMNS[dataset])
    # IDs generated directly after a file scan are deterministic across task retries.
    indexed_df = df.withColumn("_row_id", monotonically_increasing_id())
    sorted_df = indexed_df.repartitionByRange(
        num_partitions, by_time, "_row_id"
    ).sortWithinPartitions(by_time)
    get_silver_table(lake, dataset).write(
        sorted_df.drop("_row_id"), maxRecordsPerFile=rows_per_file
    )


def get_file_layout_by_day(lake: Lake, dataset: Dataset) -> DataFrame:
    """Return row counts and the first and last file number per ``day`` of a compacted table."""
    task_id, file_index = (
        regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    file_id = shiftleft(task_id.cast("long"), 32) + file_index.cast("long")
    df = read_silver(lake, dataset).select(
        clock.date_of(TIME_COLUMNS[dataset]).alias("day"),
        file_id.alias("file_id"),
        *(digest.alias(name) for name, digest in fingerprint(*dataset.columns).items()),
    )
    file_numbers_df = RowNumbering(
        materialize(df.select("file_id").distinct()), "file_id"
    ).numbered("file")
    return (
        lookup(df, LookupTable.measured(file_numbers_df, "file_id"))
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*FINGERPRINT_COLUMNS).alias("distinct_rows"),
            F.min("file").cast("int").alias("first_file"),
            F.max("file").cast("int").alias("last_file"),
        )
    )
