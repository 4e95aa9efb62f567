"""The bronze layer: raw strings in Parquet, partitioned by run and load kind.

A run is either a complete snapshot (a ``full`` paginated extract or a CSV ``export``) or part of
an incremental chain: a ``backfill`` and later ``daily`` loads, which together cover the dataset.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, regexp_extract

from curbline.datasets import DATASETS, LOAD_KIND, RUN_ID, Dataset, build_string_schema
from curbline.operators.frames import union_tagged
from curbline.session import run_concurrently
from curbline.storage import files
from curbline.storage.lake import RELEASED_MARKER, Lake, table_path

ROWS_PER_FILE = 20_000
FULL = "full"
EXPORT = "export"
BACKFILL = "backfill"
DAILY = "daily"

_RETENTION_CUTOFF_DIR = "_expired_before"
_RUN_ID_PATTERN = r"run_(\d{8}_\d{6})"


class Landing(NamedTuple):
    """The key of a bronze partition, which is the unit overwritten on reload."""

    run_id: str
    load_kind: str


def read_raw(
    spark: SparkSession, folder: str, dataset: Dataset, *extra_columns: str
) -> DataFrame:
    """Read the declared columns and ``run_id`` of a dataset's unexpired runs from ``folder``.

    File schemas may differ. Columns are matched by name, and missing columns are null. Undeclared
    columns, including ``load_kind``, are read only if listed in ``extra_columns``.
    """
    schema = build_string_schema(*dataset.columns, *extra_columns, RUN_ID)
    df = spark.read.schema(schema).parquet(table_path(folder, dataset.name))
    return filter_unexpired_runs(df, folder, dataset).to(schema)


def read_bronze(lake: Lake, dataset: Dataset, *extra_columns: str) -> DataFrame:
    """Read a dataset from the lake's bronze layer using :func:`read_raw`."""
    return read_raw(lake.spark, lake.bronze_folder, dataset, *extra_columns)


def read_timestamped_files(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    """Read the files in ``folder/<dataset>``, extracting ``run_id`` from each file name.

    Rows from files without ``run_yyyyMMdd_HHmmss`` in the name are kept with a null ``run_id``.
    """
    run_id = regexp_extract("_metadata.file_name", _RUN_ID_PATTERN, 1)
    df = spark.read.schema(dataset.schema).parquet(f"{folder}/{dataset.name}")
    return df.withColumn(RUN_ID, nullif(run_id, lit("")))


def filter_unexpired_runs(df: DataFrame, folder: str, dataset: Dataset) -> DataFrame:
    """Filter out runs that have expired in ``folder``, even if their files still exist."""
    cutoffs = files.list_names(df.sparkSession, f"{folder}/{_RETENTION_CUTOFF_DIR}")
    if not cutoffs:
        return df
    chain = get_incremental_chain(
        _list_table_landings(df.sparkSession, table_path(folder, dataset.name))
    )
    return df.filter((col(RUN_ID) >= cutoffs[-1]) | _is_in_chain(chain))


def advance_retention_cutoff(lake: Lake, cutoff: str) -> None:
    """Write a marker file recording that runs before ``cutoff`` have expired."""
    _check_bronze_writable(lake)
    files.touch(lake.spark, f"{lake.bronze_folder}/{_RETENTION_CUTOFF_DIR}/{cutoff}")


def list_landings(lake: Lake, dataset: Dataset) -> dict[Landing, str]:
    """Return the partition path of each landing that is not marked as released."""
    return _list_table_landings(lake.spark, lake.bronze(dataset))


def get_incremental_chain(landings: Collection[Landing]) -> list[Landing]:
    """Return the latest backfill and subsequent daily loads.

    These never expire, because no later load repeats their data.
    """
    start_run = max((run for run, kind in landings if kind == BACKFILL), default="")
    incremental_loads = (
        landing for landing in landings if landing.load_kind in (BACKFILL, DAILY)
    )
    return sorted(
        landing for landing in incremental_loads if landing.run_id >= start_run
    )


def land_runs(
    lake: Lake,
    dataset: Dataset,
    df: DataFrame,
    rows_per_file: int = ROWS_PER_FILE,
    offered: Collection[Landing] = (),
) -> None:
    """Write the runs in ``df`` to the bronze layer, defaulting ``load_kind`` to ``full``.

    Only partitions with the same run and load kind are overwritten. Partitions listed in
    ``offered`` are replaced even if ``df`` has no rows for them.
    """
    _check_bronze_writable(lake)
    kind = coalesce(LOAD_KIND, lit(FULL)) if LOAD_KIND in df.columns else lit(FULL)
    writer = files.partition_writer(df.withColumn(LOAD_KIND, kind), RUN_ID, LOAD_KIND)
    existing = list_landings(lake, dataset) if offered else {}
    paths_to_replace = [existing[landing] for landing in offered if landing in existing]
    with (
        files.replacing(lake.spark, paths_to_replace, build_string_schema(dataset.key)),
        files.unsorted_writes(lake.spark),
    ):
        writer.option("maxRecordsPerFile", rows_per_file).save(lake.bronze(dataset))


def import_raw_tables(lake: Lake, folder: str) -> None:
    """Load every run of the three raw tables in ``folder`` into bronze, unchanged."""

    def import_dataset(dataset: Dataset) -> None:
        land_runs(lake, dataset, read_raw(lake.spark, folder, dataset, LOAD_KIND))

    run_concurrently(lake.spark, import_dataset, DATASETS)


def import_timestamped_files(lake: Lake, folder: str, default_run_id: str) -> None:
    """Load the output of :func:`read_timestamped_files` into bronze.

    Files without a timestamp in their name are assigned ``default_run_id``.
    """

    def import_dataset(dataset: Dataset) -> None:
        df = read_timestamped_files(lake.spark, folder, dataset)
        land_runs(lake, dataset, df.fillna(default_run_id, RUN_ID))

    run_concurrently(lake.spark, import_dataset, DATASETS)


def list_run_ids(df: DataFrame) -> list[str]:
    """Return the distinct run IDs, oldest first. Using them as filter literals prunes the scan."""
    return sorted(run for (run,) in df.select(RUN_ID).distinct().collect())


def get_run_id_range(df: DataFrame) -> tuple[str | None, str | None]:
    """Return the minimum and maximum ``run_id``, or ``(None, None)`` if ``df`` is empty."""
    runs = list_run_ids(df) or [None]
    return runs[0], runs[-1]


def read_latest_run(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset's latest run, even if incomplete, and its incremental chain if it has one.

    The run is identified from partition paths, falling back to a scan only if there are none.
    """
    df = read_bronze(lake, dataset, LOAD_KIND)
    landings = list_landings(lake, dataset)
    if not landings:
        is_latest = col(RUN_ID) == get_run_id_range(df)[1]
    elif (latest := max(landings)) in (chain := get_incremental_chain(landings)):
        is_latest = _is_in_chain(chain)
    else:
        is_latest = (col(RUN_ID) == latest.run_id) & (
            col(LOAD_KIND) == latest.load_kind
        )
    return df.filter(is_latest).drop(LOAD_KIND)


def count_rows_by_run(lake: Lake) -> DataFrame:
    """Return the ``row_count`` per ``run_id`` for each ``dataset`` in the lake."""
    datasets = [
        dataset
        for dataset in DATASETS
        if files.exists(lake.spark, lake.bronze(dataset))
    ]
    if not datasets:
        raise FileNotFoundError(f"nothing has landed in {lake.bronze_folder}")
    df = union_tagged(
        {dataset.name: read_bronze(lake, dataset) for dataset in datasets}, "dataset"
    )
    return df.groupBy("dataset", RUN_ID).agg(count("*").alias("row_count"))


def count_rows_by_file(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Return the ``row_count`` of every bronze ``file``, by ``dataset`` and ``run_id``."""
    file_path = col("_metadata.file_path").alias("file")
    tables = {
        dataset.name: read_bronze(lake, dataset).select(RUN_ID, file_path)
        for dataset in datasets
    }
    df = union_tagged(tables, "dataset")
    return df.groupBy("dataset", RUN_ID, "file").agg(count("*").alias("row_count"))


def build_load_report(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Count rows and files per dataset and run. Dataset totals have a null ``run_id``."""
    grouping_sets = [["dataset", RUN_ID], ["dataset"]]
    return (
        count_rows_by_file(lake, datasets)
        .groupingSets(grouping_sets, "dataset", RUN_ID)
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("file_count"),
            F.max("row_count").alias("largest_file_rows"),
        )
    )


def _list_table_landings(spark: SparkSession, path: str) -> dict[Landing, str]:
    pattern = f"{path}/{RUN_ID}=*/{LOAD_KIND}=*"
    released_markers = set(files.glob_paths(spark, f"{pattern}/{RELEASED_MARKER}"))
    return {
        Landing(
            *(unquote(part.partition("=")[2]) for part in folder.split("/")[-2:])
        ): folder
        for folder in sorted(files.glob_paths(spark, pattern))
        if f"{folder}/{RELEASED_MARKER}" not in released_markers
    }


def _is_in_chain(chain: Sequence[Landing]) -> Column:
    if not chain:
        return lit(False)
    return (col(RUN_ID) >= chain[0].run_id) & col(LOAD_KIND).isin(BACKFILL, DAILY)


def _check_bronze_writable(lake: Lake) -> None:
    if lake.bronze_source:
        raise ValueError(
            f"the raw tables in {lake.bronze_source} are not this lake's to change"
        )
