"""Directory layout of the data lake."""

import logging
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from curbline.datasets import RUN_ID, Dataset
from curbline.storage import files
from curbline.storage.workspace import Workspace

logger = logging.getLogger(__name__)

RELEASED_MARKER = "_RELEASED"


def table_path(base_dir: str, name: str) -> str:
    """Return the path of raw table ``name``, which may be a single file or a directory."""
    return f"{base_dir}/{name}.parquet"


class Lake:
    """A data lake: the root directory of all layers and the catalog namespace of their tables.

    ``bronze_source`` points to raw tables that were landed elsewhere. ``workspace`` is set for a
    scratch lake, which the running job created and may delete files from.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "parking",
        bronze_source: str | None = None,
        workspace: Workspace | None = None,
    ):
        self.spark = spark
        self.root = files.qualified(spark, root)
        self.namespace = namespace
        self.bronze_source = bronze_source
        self.workspace = workspace

    @classmethod
    def scratch(cls, spark: SparkSession, bronze_source: str | None = None) -> "Lake":
        """Create an empty lake with a unique namespace, deleted when the application exits."""
        workspace = Workspace(spark)
        return cls(spark, workspace.root, workspace.name, bronze_source, workspace)

    @property
    def bronze_folder(self) -> str:
        """The directory containing the raw tables."""
        return self.bronze_source or f"{self.root}/bronze"

    def bronze(self, dataset: Dataset) -> str:
        """Return the path of a bronze table, which holds raw extracted text partitioned by run."""
        return table_path(self.bronze_folder, dataset.name)

    def silver(self, name: str) -> str:
        """Return the path of a typed silver table."""
        return f"{self.root}/silver/{name}"

    def warehouse(self, name: str) -> str:
        """Return the path of a staging, gold or summary table."""
        return f"{self.root}/warehouse/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path for a job's rejected rows."""
        return f"{self.root}/quarantine/{name}"

    def state(self, name: str) -> str:
        """Return the path for state that a job persists between runs."""
        return f"{self.root}/state/{name}"

    def partitions(self, table_dir: str, partition_col: str) -> dict[str, str]:
        """Map each unreleased partition's value to its directory, without reading data files."""
        prefix = f"{partition_col}="
        return {
            unquote(name.removeprefix(prefix)): f"{table_dir}/{name}"
            for name in files.list_names(self.spark, table_dir)
            if name.startswith(prefix)
            and not files.exists(self.spark, f"{table_dir}/{name}/{RELEASED_MARKER}")
        }

    def replace_runs(
        self, table_dir: str, df: DataFrame, run_ids: Collection[str]
    ) -> None:
        """Overwrite the given runs' partitions with ``df``, emptying any that have no new rows."""
        run_dirs = [
            path
            for run_id, path in self.partitions(table_dir, RUN_ID).items()
            if run_id in run_ids
        ]
        with files.replacing(self.spark, run_dirs, df.drop(RUN_ID).schema):
            files.partition_writer(df, RUN_ID).save(table_dir)

    def release(self, partition_dir: str) -> None:
        """Delete an obsolete partition directory or mark it for deletion.

        It is deleted only in a scratch lake, which the running job created. In a persistent lake
        it is marked and logged, and deletion is left to the lake's owner.
        """
        if self.workspace and self.workspace.owns(partition_dir):
            self.workspace.remove(partition_dir)
        else:
            files.touch(self.spark, f"{partition_dir}/{RELEASED_MARKER}")
            logger.warning("%s is no longer needed and can be deleted", partition_dir)
