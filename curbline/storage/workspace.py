"""Scratch space on shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from curbline.session import is_local
from curbline.storage import files

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbline-"))
    return sc.getCheckpointDir()


class Workspace:
    """A temporary directory on shared storage, deleted when the application exits.

    This is the only place where the library deletes files: everything inside was created by the
    running job.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"curbline_{uuid4().hex}"
        self.root = files.qualified(spark, f"{get_checkpoint_dir(spark)}/{self.name}")
        fs, hadoop_path = files.resolve_hadoop_path(spark, self.root)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def owns(self, path: str) -> bool:
        """Return whether ``path`` is inside the workspace."""
        return path.startswith(f"{self.root}/") and ".." not in path.split("/")

    def remove(self, path: str) -> None:
        """Delete a file or directory, raising ``ValueError`` if it is outside the workspace."""
        if not self.owns(path):
            raise ValueError(f"{path} was not made by this job")
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        fs.delete(hadoop_path, True)

    def close(self) -> None:
        """Delete the workspace now instead of when the application exits."""
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, self.root)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or else at application exit.
    """
    if scope := _SCOPE.get():
        return scope.enter_context(materialized(rows))
    return files.store(rows, Workspace(rows.sparkSession).path("rows"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialized within the block."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch table when the block exits."""
    workspace = Workspace(rows.sparkSession)
    try:
        yield files.store(rows, workspace.path("rows"))
    finally:
        workspace.close()
