"""Clean bronze data into silver, and load silver into the warehouse's staging tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from curbline.datasets import DATASETS, Dataset
from curbline.functions.json_text import is_object
from curbline.models.silver import clean
from curbline.models.staging import JSON_COLUMNS, stage
from curbline.operators.frames import union_all
from curbline.session import run_concurrently
from curbline.sources.bronze import read_bronze, read_latest_run
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from curbline.storage.versions import SILVER_PREFIX, VersionedTable


def get_silver_table(lake: Lake, dataset: Dataset) -> VersionedTable:
    """Return a dataset's versioned silver table."""
    return VersionedTable(lake, f"{SILVER_PREFIX}{dataset.short_name}")


def staging_table(dataset: Dataset) -> str:
    """Return the name of a dataset's staging table."""
    return f"staging_{dataset.name}"


def staging_view_name(dataset: Dataset) -> str:
    """Return the name of the view that models use to read a staging table."""
    return f"raw_{dataset.name}"


def clean_runs(lake: Lake, dataset: Dataset, latest_only: bool = False) -> DataFrame:
    """Clean all bronze runs of a dataset, or only the latest, into its typed, declared columns."""
    bronze_df = (
        read_latest_run(lake, dataset) if latest_only else read_bronze(lake, dataset)
    )
    return clean(dataset, bronze_df).select(*dataset.columns)


def write_silver(lake: Lake, dataset: Dataset, latest_only: bool = False) -> DataFrame:
    """Overwrite a silver table with the output of :func:`clean_runs`, and read it back."""
    return get_silver_table(lake, dataset).write(clean_runs(lake, dataset, latest_only))


def clean_all(
    lake: Lake, datasets: Sequence[Dataset] = DATASETS, latest_only: bool = False
) -> dict[Dataset, DataFrame]:
    """Run :func:`write_silver` for each dataset concurrently."""
    tables = run_concurrently(
        lake.spark, lambda dataset: write_silver(lake, dataset, latest_only), datasets
    )
    return dict(zip(datasets, tables, strict=True))


def read_silver(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a silver table, selecting its declared columns by name."""
    return get_silver_table(lake, dataset).read().select(*dataset.columns)


def load_staging(catalog: Catalog, dataset: Dataset) -> DataFrame:
    """Overwrite a staging table with the silver rows, then publish and return its view."""
    table_name = staging_table(dataset)
    catalog.replace(table_name, stage(dataset, read_silver(catalog.lake, dataset)))
    return catalog.publish_view(staging_view_name(dataset), table_name, dataset.columns)


def read_staging(catalog: Catalog, dataset: Dataset) -> DataFrame:
    """Read a stored staging table through its view, even if the session's catalog is empty."""
    catalog.attach(staging_table(dataset))
    return catalog.publish_view(
        staging_view_name(dataset), staging_table(dataset), dataset.columns
    )


def stage_all(
    lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Run :func:`load_staging` for each dataset concurrently."""
    catalog = Catalog(lake)
    views = run_concurrently(
        lake.spark, lambda dataset: load_staging(catalog, dataset), datasets
    )
    return dict(zip(datasets, views, strict=True))


def summarize_staging(views: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count each staging view's columns, rows, and rows whose JSON column holds an object."""

    def summarize_view(dataset: Dataset, view_df: DataFrame) -> DataFrame:
        has_json = (
            is_object(JSON_COLUMNS[dataset]) if dataset in JSON_COLUMNS else lit(False)
        )
        return view_df.agg(
            lit(staging_table(dataset)).alias("table_name"),
            lit(staging_view_name(dataset)).alias("view_name"),
            lit(len(view_df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_if(has_json).alias("json_rows"),
        )

    return union_all(
        summarize_view(dataset, view_df) for dataset, view_df in views.items()
    )
