"""Captured feeds: portal responses stored as tables of ``row_id`` and ``payload``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from curbline.datasets import DATASETS, RUN_ID, Dataset
from curbline.operators.numbering import RowNumbering, with_range_index
from curbline.session import run_concurrently
from curbline.sources.portal import FEED_SCHEMA
from curbline.storage.lake import table_path


def read_feed(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's captured feed."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, dataset.feed))


def read_captured_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured occupancy exports as ``line_id``, ``run_id`` and ``csv_line``."""
    schema = f"line_id bigint, {RUN_ID} string, csv_line string"
    return spark.read.schema(schema).parquet(table_path(folder, "occupancy_export"))


@dataclass(frozen=True)
class CapturedSource:
    """A paginated source that reads the first ``size`` records of a captured feed in place.

    Records are ordered by ``row_id``, so a limit and offset map to an ID range. An index of the
    IDs gives each page's range, and a single parallel scan reads all pages up to the first empty
    one. Payloads are shuffled only if the ``position`` column is used.
    """

    feed: DataFrame
    index: RowNumbering
    size: int

    is_stored = True

    @classmethod
    def of(cls, feed: DataFrame) -> "CapturedSource":
        """Create a source by indexing the feed's row IDs."""
        index = RowNumbering(feed, "row_id")
        return cls(feed, index, index.row_count)

    def pages(
        self,
        spark: SparkSession,
        page_size: int,
        readers: int | None = None,
        start: int = 0,
    ) -> DataFrame:
        """Return the records from offset ``start`` onward, each with its ``page_offset``."""
        if page_size < 1:
            raise ValueError("the page size must be positive")
        page_start_ids = self.index.ids_at(range(start, self.size, page_size))
        in_range = col("row_id") >= page_start_ids[0] if page_start_ids else lit(False)
        if self.size < self.index.row_count:
            in_range &= (
                col("row_id") < self.index.ids_at(range(self.size, self.size + 1))[0]
            )
        paged = with_range_index(
            self.feed.filter(in_range), "row_id", page_start_ids, "page"
        )
        offset = start + page_size * col("page").cast("long")
        index_in_page = (
            row_number().over(Window.partitionBy("page").orderBy("row_id")) - 1
        )
        return paged.withColumns(
            {"position": offset + index_in_page, "page_offset": offset}
        ).drop("page")


def build_captured_sources(
    spark: SparkSession, folder: str, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, CapturedSource]:
    """Build a paginated source for each dataset's captured feed in ``folder``."""
    feeds = [read_feed(spark, folder, dataset) for dataset in datasets]
    return dict(
        zip(datasets, run_concurrently(spark, CapturedSource.of, feeds), strict=True)
    )
