"""Directory, marker file and Parquet helpers for any Hadoop-compatible file system."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from curbline.session import preferring

SUCCESS_MARKER = "_SUCCESS"
DATA_FILE_GLOB = "*part-*.parquet"
OPEN_FILES_PER_TASK = 32

_WRITE_CHUNK_BYTES = 4 * 1024 * 1024


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Only its name matters, so it cannot be partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a file at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        for offset in range(0, len(content), _WRITE_CHUNK_BYTES):
            stream.write(content[offset : offset + _WRITE_CHUNK_BYTES])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to ``folder`` was committed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that overwrites the whole table and writes a success marker."""
    options = {
        "compression": "snappy",
        "partitionOverwriteMode": "STATIC",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.format("parquet").mode("overwrite").options(**options)


def partition_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a Parquet writer that overwrites only the partitions present in ``rows``.

    Files are moved into place after every task has succeeded, so a failed job changes nothing.
    """
    return (
        table_writer(rows)
        .option("partitionOverwriteMode", "DYNAMIC")
        .partitionBy(*columns)
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers, so tasks keep one file open per output partition.

    Spark would otherwise buffer and sort all of a task's rows before writing any. It still falls
    back to sorting the remaining rows once a task reaches ``OPEN_FILES_PER_TASK`` partitions.
    """
    return preferring(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
    )


@contextmanager
def replacing(
    spark: SparkSession, folders: Iterable[str], schema: StructType
) -> Iterator[None]:
    """Wrap a :func:`partition_writer` write to ensure all the given partitions are overwritten.

    Dynamic overwrite skips partitions with no new rows, so those are replaced with an empty file.
    """
    initial_listings = {folder: list_names(spark, folder) for folder in folders}
    yield
    for folder, file_names in initial_listings.items():
        if file_names and file_names == list_names(spark, folder):
            table_writer(create_empty_df(spark, schema)).save(folder)


def replace_partitions(rows: DataFrame, partition_col: str, path: str) -> None:
    """Write distinct rows with :func:`partition_writer`, avoiding small files and task skew.

    Each task writes a range of partitions, and large partitions are split across tasks.
    """
    balanced_df = rows.repartitionByRange(partition_col, xxhash64(*rows.columns))
    partition_writer(balanced_df, partition_col).save(path)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    table_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_existing(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read the Parquet paths that exist, or return an empty DataFrame if none do."""
    if existing_paths := [path for path in paths if exists(spark, path)]:
        return spark.read.schema(schema).parquet(*existing_paths)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
