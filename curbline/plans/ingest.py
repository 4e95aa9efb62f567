"""Ingest portal data into the bronze layer."""

import itertools
import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbline.datasets import (
    CITATIONS,
    DATASETS,
    LOAD_KIND,
    OCCUPANCY,
    RUN_ID,
    Dataset,
    build_string_schema,
)
from curbline.functions import casts, clock
from curbline.operators.frames import create_small_df
from curbline.sources import crawler, records
from curbline.sources.bronze import (
    EXPORT,
    FULL,
    ROWS_PER_FILE,
    Landing,
    land_runs,
    list_run_ids,
)
from curbline.sources.csv_exports import parse_occupancy_lines, read_export_lines
from curbline.sources.portal import PAGE_SIZE, PagedSource
from curbline.storage import files
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from curbline.storage.workspace import materialized

logger = logging.getLogger(__name__)

CITATIONS_SINCE = date(2021, 1, 1)
LANDED = "landed"
FAILED = "failed"
SKIPPED = "skipped"

_EXPORT_QUARANTINE = "occupancy_export"
_OUTCOMES = "ingest_outcomes"


@dataclass(frozen=True)
class ExtractOptions:
    """Options for reading a paginated source, filtering its records and writing them to bronze.

    Citations issued on or after ``citations_since`` are kept; ``None`` disables the filter.
    ``fold_case`` matches keys case-insensitively, so ``Make`` populates the column ``make``. The
    daily job retries a failed extract up to ``retries`` times, waiting ``retry_delay`` before each.
    """

    page_size: int = PAGE_SIZE
    readers: int | None = None
    rows_per_file: int = ROWS_PER_FILE
    citations_since: date | None = CITATIONS_SINCE
    fold_case: bool = False
    retries: int = 1
    retry_delay: timedelta = timedelta(minutes=5)


DEFAULT_OPTIONS = ExtractOptions()


def fetch_records(
    spark: SparkSession, source: PagedSource, options: ExtractOptions, start: int = 0
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding the parsed records from offset ``start`` onward.

    The records are read twice, since schema discovery must scan all keys before the write. Remote
    records are materialized in scratch space to avoid refetching; stored sources are not copied.
    """
    pages_df = source.pages(spark, options.page_size, options.readers, start)
    parsed_df = records.parse_records(pages_df.select("row_id", "payload"))
    return nullcontext(parsed_df) if source.is_stored else materialized(parsed_df)


def land_records(
    lake: Lake,
    dataset: Dataset,
    records_df: DataFrame,
    landing: Landing,
    options: ExtractOptions,
    extra_cols: Sequence[str] = (),
    expected_keys: Sequence[str] = (),
) -> None:
    """Filter records and write them to bronze with one column per key, plus ``extra_cols``.

    Each of ``expected_keys`` gets a column even if no record contains it.
    """
    filtered_df = records_df.filter(col("fields").isNotNull())
    if dataset == CITATIONS and options.citations_since:
        issue_date = clock.date_of(casts.to_timestamp(col("fields")["issue_date"]))
        filtered_df = filtered_df.filter(issue_date >= options.citations_since)
    field_cols = records.discover_fields(
        filtered_df, dataset, options.fold_case, extra_cols, expected_keys
    )
    partition_cols = (
        lit(value).alias(name) for name, value in landing._asdict().items()
    )
    run_df = filtered_df.select(*field_cols, *extra_cols, *partition_cols)
    land_runs(lake, dataset, run_df, options.rows_per_file, offered=[landing])


def extract(
    lake: Lake,
    dataset: Dataset,
    source: PagedSource,
    started_at: datetime,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> None:
    """Load a full dataset as the bronze run for ``started_at``. Writes nothing if a page fails."""
    with fetch_records(lake.spark, source, options) as records_df:
        land_records(
            lake,
            dataset,
            records_df,
            Landing(clock.make_run_id(started_at), FULL),
            options,
        )


def ingest_all(
    lake: Lake,
    sources: Mapping[Dataset, PagedSource],
    started_at: datetime,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> list[crawler.ColumnChange]:
    """Run the daily extracts sequentially to limit load on the portal, then update the catalog.

    Only the failed dataset is retried. If its retries are exhausted, the job raises: earlier
    datasets stay in bronze, later ones are skipped, and the catalog is unchanged. Every attempt is
    recorded for :func:`ingest_outcomes`.
    """
    datasets = [dataset for dataset in DATASETS if dataset in sources]
    outcomes_dir = f"{lake.state(_OUTCOMES)}/{clock.make_run_id(started_at)}"
    marker_ids = itertools.count(len(files.list_names(lake.spark, outcomes_dir)))

    def record_status(dataset: Dataset, attempts: int, status: str) -> None:
        files.touch(
            lake.spark,
            f"{outcomes_dir}/{next(marker_ids):06}.{dataset.name}.{attempts}.{status}",
        )

    def attempt_extract(dataset: Dataset, attempt: int) -> None:
        # Mark the attempt as failed up front, in case the application crashes before it completes.
        record_status(dataset, attempt, FAILED)
        extract(lake, dataset, sources[dataset], started_at, options)
        record_status(dataset, attempt, LANDED)

    for dataset in datasets:
        record_status(dataset, 0, SKIPPED)
    for dataset in datasets:
        run_with_retries(partial(attempt_extract, dataset), options)
    return crawler.crawl(Catalog(lake), datasets)


def run_with_retries(
    job: Callable[[int], None], options: ExtractOptions = DEFAULT_OPTIONS
) -> None:
    """Run an extract, retrying if the Spark job fails, e.g. during a brief portal outage.

    ``job`` receives the attempt number, starting at 1.
    """
    for attempt in itertools.count(1):
        try:
            return job(attempt)
        except (PySparkException, Py4JJavaError) as error:
            if attempt > options.retries:
                raise
            logger.warning(
                "the extract failed; retrying in %s: %s", options.retry_delay, error
            )
            time.sleep(options.retry_delay.total_seconds())


def ingest_outcomes(lake: Lake) -> DataFrame:
    """Return ``attempts`` and ``status`` per run and dataset, from each run's latest execution."""
    latest_outcomes = {}
    for path in sorted(files.glob_paths(lake.spark, f"{lake.state(_OUTCOMES)}/*/*")):
        run_id, marker = path.split("/")[-2:]
        _, dataset, attempts, status = marker.split(".")
        latest_outcomes[run_id, dataset] = run_id, dataset, int(attempts), status
    schema = f"{RUN_ID} string, dataset string, attempts int, status string"
    return create_small_df(lake.spark, latest_outcomes.values(), schema)


def ingest_exports(
    lake: Lake, lines_df: DataFrame, run_ids: Collection[str] | None = None
) -> None:
    """Parse each occupancy export's ``csv_line`` into a bronze snapshot under its ``run_id``.

    Exports use a different timestamp format from the paginated feed. Timestamps are normalized here
    so that both kinds of run share one schema. Lines with too many fields are quarantined.

    The snapshot and quarantine of each run in ``run_ids`` (default: those in ``lines_df``) are
    overwritten even if there are no new rows for them. A paginated run with the same ID is kept.
    """
    run_ids = list_run_ids(lines_df) if run_ids is None else run_ids
    parsed_df, rejected_df = parse_occupancy_lines(lines_df.select(RUN_ID, "csv_line"))
    lake.replace_runs(lake.quarantine(_EXPORT_QUARANTINE), rejected_df, run_ids)
    iso_time = clock.twelve_hour_to_iso("eventtime")
    snapshots_df = parsed_df.withColumns(
        {"eventtime": iso_time, LOAD_KIND: lit(EXPORT)}
    )
    land_runs(
        lake,
        OCCUPANCY,
        snapshots_df,
        offered=[Landing(run_id, EXPORT) for run_id in run_ids],
    )


def ingest_export_files(lake: Lake, folder: str) -> None:
    """Run :func:`ingest_exports` on the CSV files in ``folder/run_id=<id>/``, even empty ones."""
    ingest_exports(
        lake, read_export_lines(lake.spark, folder), lake.partitions(folder, RUN_ID)
    )


def read_rejected_lines(lake: Lake) -> DataFrame:
    """Read ``csv_line`` and ``run_id`` of the export lines quarantined for too many fields."""
    schema = build_string_schema("csv_line", RUN_ID)
    return files.read_existing(lake.spark, schema, lake.quarantine(_EXPORT_QUARANTINE))
