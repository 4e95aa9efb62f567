"""Full and selective warehouse rebuilds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from curbline.datasets import DATASETS, Dataset
from curbline.models.staging import stage
from curbline.models.star import GOLD_TABLES, build_gold_tables, get_input_datasets
from curbline.operators.frames import count_rows_by_table, create_small_df
from curbline.plans.layers import clean_runs, load_staging, read_staging, write_silver
from curbline.session import run_concurrently
from curbline.storage import files
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from curbline.storage.versions import VersionedTable


def refresh(lake: Lake, latest_only: bool = False, build_id: str | None = None) -> None:
    """Rebuild silver, staging and gold, each from its stored upstream layer.

    Every run is a full extract, so fact rows appear once per run unless ``latest_only`` is set.
    With a ``build_id``, a build that failed while writing gold resumes with the remaining tables,
    reusing the existing staging data.
    """
    catalog = Catalog(lake)
    is_resumed = build_id is not None and _count_attempts(lake, build_id) > 0

    def prepare_staging(dataset: Dataset) -> DataFrame:
        if is_resumed:
            return read_staging(catalog, dataset)
        write_silver(lake, dataset, latest_only)
        return load_staging(catalog, dataset)

    inputs = dict(
        zip(
            DATASETS,
            run_concurrently(lake.spark, prepare_staging, DATASETS),
            strict=True,
        )
    )
    store_gold(lake, build_gold_tables(inputs), build_id)


def build_models(lake: Lake, names: Sequence[str] = GOLD_TABLES) -> None:
    """Build the named gold tables from the staging views only, leaving other tables unchanged."""
    catalog = Catalog(lake)
    inputs = {
        dataset: read_staging(catalog, dataset) for dataset in get_input_datasets(names)
    }
    store_gold(lake, build_gold_tables(inputs, names))


def refresh_selected(
    lake: Lake, names: Sequence[str], latest_only: bool = False
) -> None:
    """Rebuild the named gold tables directly from bronze, leaving all other tables unchanged."""
    inputs = {
        dataset: stage(dataset, clean_runs(lake, dataset, latest_only))
        for dataset in get_input_datasets(names)
    }
    store_gold(lake, build_gold_tables(inputs, names))


def store_gold(
    lake: Lake, tables: Mapping[str, DataFrame], build_id: str | None = None
) -> None:
    """Overwrite gold tables: first the dimensions concurrently, then the facts in the given order.

    This ensures a fact table is never newer than a dimension it references. With a ``build_id``, a
    completion marker is created after each write commits, and completed tables are skipped.
    """
    catalog = Catalog(lake)
    completed = get_completed_tables(lake, build_id) if build_id else {}
    attempt = _begin_attempt(lake, build_id) if build_id else None

    def write_table(name: str) -> None:
        catalog.replace(name, tables[name])
        if build_id:
            files.touch(
                lake.spark, f"{_progress_path(lake, build_id)}/tables/{name}.{attempt}"
            )

    pending = [name for name in tables if name not in completed]
    fact_names = [name for name in pending if name.startswith("fact_")]
    run_concurrently(
        lake.spark, write_table, [name for name in pending if name not in fact_names]
    )
    for name in fact_names:
        write_table(name)


def get_completed_tables(lake: Lake, build_id: str) -> dict[str, int]:
    """Map each completed table of a build to the attempt number that wrote it."""
    markers = files.list_names(lake.spark, f"{_progress_path(lake, build_id)}/tables")
    return {
        name: int(attempt)
        for name, attempt in (marker.split(".") for marker in markers)
    }


def build_report(lake: Lake, build_id: str) -> DataFrame:
    """Report each table of a finished build with its row count and successful ``attempt``."""
    completed = get_completed_tables(lake, build_id)
    attempts_df = create_small_df(
        lake.spark, completed.items(), "table_name string, attempt int"
    )
    return attempts_df.join(
        count_rows_by_table(read_gold(lake, *completed)), "table_name"
    )


def read_gold(lake: Lake, *names: str) -> dict[str, DataFrame]:
    """Read the named gold tables (default: all), even if the session's catalog is empty."""
    names = names or GOLD_TABLES
    tables = run_concurrently(
        lake.spark, lambda name: VersionedTable(lake, name).read(), names
    )
    return dict(zip(names, tables, strict=True))


def _progress_path(lake: Lake, build_id: str) -> str:
    return lake.state(f"builds/{build_id}")


def _count_attempts(lake: Lake, build_id: str) -> int:
    return len(
        files.list_names(lake.spark, f"{_progress_path(lake, build_id)}/attempts")
    )


def _begin_attempt(lake: Lake, build_id: str) -> int:
    attempt = _count_attempts(lake, build_id) + 1
    files.touch(lake.spark, f"{_progress_path(lake, build_id)}/attempts/{attempt}")
    return attempt
