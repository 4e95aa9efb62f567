"""Round-trip queries for each source and sink, run on a directory of raw tables and captured feeds."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.sources import bronze
from curbline.sources.feeds import CapturedSource, read_captured_exports, read_feed
from curbline.sources.portal import PAGE_SIZE
from curbline.sources.records import select_declared_fields
from curbline.storage.lake import Lake


def paged_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the occupancy feed page by page, including each record's ``position`` in the source."""
    source = CapturedSource.of(read_feed(spark, data_dir, OCCUPANCY))
    return select_declared_fields(source.pages(spark, PAGE_SIZE), OCCUPANCY, "position")


def inventory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inventory feed's sparse JSON records into the declared columns."""
    return select_declared_fields(
        read_feed(spark, data_dir, INVENTORY), INVENTORY, "row_id"
    )


def raw_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all runs of the raw occupancy table with its declared schema."""
    return bronze.read_raw(spark, data_dir, OCCUPANCY)


def landed_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each run of raw citations in size-limited bronze files and read them back."""
    lake = Lake.scratch(spark)
    bronze.land_runs(lake, CITATIONS, bronze.read_raw(spark, data_dir, CITATIONS))
    return bronze.read_bronze(lake, CITATIONS)


def raw_run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per run for the existing raw tables, with a total for each dataset."""
    report_df = bronze.build_load_report(Lake.scratch(spark, data_dir))
    return report_df.select("dataset", RUN_ID, "row_count")
