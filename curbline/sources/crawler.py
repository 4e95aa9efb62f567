"""Synchronize the catalog with the actual schemas of the bronze files."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbline.datasets import DATASETS, Dataset, build_string_schema
from curbline.operators.frames import count_non_nulls, create_small_df, union_tagged
from curbline.session import run_concurrently
from curbline.sources.bronze import Landing, list_landings
from curbline.storage.catalog import Catalog

logger = logging.getLogger(__name__)


class ColumnChange(NamedTuple):
    """A column's status after a crawl: ``added``, ``missing`` or ``unchanged``."""

    table_name: str
    column_name: str
    data_type: str
    change: str


def register_bronze_table(catalog: Catalog, dataset: Dataset) -> None:
    """Register a dataset's bronze table with its declared columns, unless already registered."""
    schema = build_string_schema(*dataset.columns, *Landing._fields)
    catalog.create(dataset.name, schema, catalog.lake.bronze(dataset), *Landing._fields)


def crawl(
    catalog: Catalog, datasets: Sequence[Dataset] = DATASETS
) -> list[ColumnChange]:
    """Register each dataset's partitions and any new columns found across its Parquet footers.

    Columns missing from every file are logged but not dropped, so existing queries keep working.
    """
    results = run_concurrently(
        catalog.spark, lambda dataset: _crawl_dataset(catalog, dataset), datasets
    )
    return [change for changes in results for change in changes]


def crawl_report(catalog: Catalog) -> DataFrame:
    """Run a crawl and report each column's change and ``filled_count`` in the updated table."""
    schema = build_string_schema(*ColumnChange._fields)
    changes = create_small_df(catalog.spark, crawl(catalog), schema)
    tables = {dataset.name: catalog.read(dataset.name) for dataset in DATASETS}
    counts = {name: count_non_nulls(df, df.columns) for name, df in tables.items()}
    non_null_counts = union_tagged(counts, "table_name").select(
        "table_name", "column_name", "filled_count"
    )
    return changes.join(non_null_counts, ["table_name", "column_name"])


def _crawl_dataset(catalog: Catalog, dataset: Dataset) -> list[ColumnChange]:
    lake = catalog.lake
    register_bronze_table(catalog, dataset)
    landings = list_landings(lake, dataset)
    schema = (
        lake.spark.read.parquet(lake.bronze(dataset), mergeSchema=True).schema
        if landings
        else []
    )
    file_fields = {field.name: field for field in schema}
    catalog_fields = {field.name: field for field in catalog.read(dataset.name).schema}

    catalog.add_columns(
        dataset.name,
        [file_fields[name] for name in file_fields if name not in catalog_fields],
    )
    catalog.add_partitions(dataset.name, map(Landing._asdict, landings))

    changes = []
    for name, field in (catalog_fields | file_fields).items():
        if name in Landing._fields:
            continue
        change = (
            "added"
            if name not in catalog_fields
            else "unchanged" if name in file_fields else "missing"
        )
        if change == "missing":
            logger.warning("no file of %s has the column %s", dataset.name, name)
        changes.append(
            ColumnChange(dataset.name, name, field.dataType.simpleString(), change)
        )
    return changes
