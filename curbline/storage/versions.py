"""Versioned tables and batch logs that stay consistent when a write fails or is retried."""

import json
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from curbline.storage import files
from curbline.storage.lake import Lake

SILVER_PREFIX = "silver_"
RETAINED_VERSIONS = 3
MERGED_AT_ONCE = 4

_NUM_SLOTS = 3
_VERSION_MARKER_PREFIX = "_VERSION_"
_VERSION = "version"
_PUBLISHED = "_published"
_SCHEMA_FILE = "_schema.json"
_BATCH_DIR_PREFIX = "batch="


def _numbers(names: list[str], prefix: str) -> list[int]:
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully rewritten while its last committed version stays readable.

    Each write goes to a new directory and becomes current only once a marker file publishes it.
    All but the ``RETAINED_VERSIONS`` most recently published versions are released.
    """

    lake: Lake
    name: str

    @property
    def path(self) -> str:
        """The directory containing all versions."""
        layer_path = (
            self.lake.silver
            if self.name.startswith(SILVER_PREFIX)
            else self.lake.warehouse
        )
        return layer_path(self.name)

    def write(
        self, rows: DataFrame, *partition_by: str, **options: object
    ) -> DataFrame:
        """Write ``rows`` as the new current version and read it back."""
        existing_versions = _numbers(
            files.list_names(self.lake.spark, self.path), f"{_VERSION}="
        )
        version = max(existing_versions, default=0) + 1
        version_dir = f"{self.path}/{_VERSION}={version}"
        writer = files.table_writer(rows).mode("errorifexists").options(**options)
        with files.unsorted_writes(self.lake.spark) if partition_by else nullcontext():
            writer.partitionBy(*partition_by).save(version_dir)
        files.write_bytes(
            self.lake.spark,
            f"{version_dir}/{_SCHEMA_FILE}",
            rows.schema.json().encode(),
        )
        retained = [*dict.fromkeys(reversed(self._publish(version)))][
            :RETAINED_VERSIONS
        ]
        if set(existing_versions) - set(retained):
            for old_version, old_dir in self.lake.partitions(
                self.path, _VERSION
            ).items():
                if (
                    int(old_version) in existing_versions
                    and int(old_version) not in retained
                ):
                    self.lake.release(old_dir)
        return self.lake.spark.read.schema(rows.schema).parquet(version_dir)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a retained version (default: the current one), ignoring non-data files."""
        spark = self.lake.spark
        version_dir = self.folder(version)
        schema = StructType.fromJson(
            json.loads(files.read_bytes(spark, f"{version_dir}/{_SCHEMA_FILE}"))
        )
        return spark.read.schema(schema).parquet(
            version_dir, pathGlobFilter=files.DATA_FILE_GLOB
        )

    def folder(self, version: int | None = None) -> str:
        """Return the directory of a retained version (default: the current one)."""
        published = self._published()
        if not published:
            raise FileNotFoundError(f"{self.path} is not a complete table")
        if version is not None and version not in self.versions():
            raise ValueError(f"{self.name} has only the versions {self.versions()}")
        return f"{self.path}/{_VERSION}={published[-1] if version is None else version}"

    def versions(self) -> list[int]:
        """List the retained versions, oldest first, excluding failed writes."""
        unreleased_versions = map(int, self.lake.partitions(self.path, _VERSION))
        return sorted(set(self._published()).intersection(unreleased_versions))

    def restore(self, version: int | None = None) -> DataFrame:
        """Restore a retained version (default: the previous one) without modifying data files."""
        if version is None:
            earlier_versions = [v for v in self.versions() if v < self._published()[-1]]
            if not earlier_versions:
                raise ValueError(f"{self.name} has no earlier version")
            version = earlier_versions[-1]
        restored_df = self.read(version)
        self._publish(version)
        return restored_df

    def _published(self) -> list[int]:
        markers = files.list_names(self.lake.spark, f"{self.path}/{_PUBLISHED}")
        return [int(marker.partition(".")[2]) for marker in markers]

    def _publish(self, version: int) -> list[int]:
        published = self._published()
        files.touch(
            self.lake.spark, f"{self.path}/{_PUBLISHED}/{len(published):09}.{version}"
        )
        return [*published, version]


@dataclass(frozen=True)
class SnapshotTable:
    """A table in which each version is computed from the previous one.

    A job cannot overwrite the Parquet directory it is reading, so versions rotate through three
    slots: one is being written, one is current, and one lets slow readers finish. A version is
    committed once its marker file exists.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def commit(self, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as ``version``, unless it is already committed, and read it back."""
        versions = self._versions()
        if version not in versions:
            if version < max(versions, default=version):
                raise ValueError(
                    f"{self.path} is past version {version}; was a checkpoint lost?"
                )
            files.table_writer(rows).save(self._folder(version))
            files.touch(
                self.spark, f"{self._folder(version)}/{_VERSION_MARKER_PREFIX}{version}"
            )
        return self.read(before=version + 1)

    def commit_next(self, rows: DataFrame) -> DataFrame:
        """Commit ``rows`` as the next version and read it back."""
        return self.commit(max(self._versions(), default=-1) + 1, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below ``before``. Empty if there is none."""
        versions = [v for v in self._versions() if before is None or v < before]
        return files.read_existing(
            self.spark, self.schema, *map(self._folder, versions[-1:])
        )

    def _versions(self) -> list[int]:
        slot_listings = (
            files.list_names(self.spark, self._folder(slot))
            for slot in range(_NUM_SLOTS)
        )
        return _numbers(
            [name for names in slot_listings for name in names], _VERSION_MARKER_PREFIX
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot={version % _NUM_SLOTS}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table that writes each micro-batch to its own directory.

    Every ``MERGED_AT_ONCE`` directories of the same tier are compacted into one, so read and write
    amplification grow only logarithmically with the batch count. Compacted directories are
    partitioned by ``partition_by``, and ``combine`` may aggregate their rows, e.g. by summing.
    """

    lake: Lake
    path: str
    schema: StructType | str
    partition_by: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._is_complete(range(batch_id, batch_id + 1))

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as this batch, unless it is already committed, and read it back."""
        batch_range = range(batch_id, batch_id + 1)
        if not self.has(batch_id):
            files.table_writer(rows).save(self._folder(batch_range))
        self._merge_before(batch_id)
        return self._read([batch_range])

    def read(self, before: int | None = None) -> DataFrame:
        """Read and combine all batches, or those below ``before``, which must be a recent batch ID."""
        if before is None:
            batch_ids = _numbers(
                files.list_names(self.lake.spark, self.path), _BATCH_DIR_PREFIX
            )
            before = max(batch_ids, default=-1) + 1
        return self.combine(self._read(self._cover(range(before))))

    def _merge_before(self, batch_id: int) -> None:
        """Compact earlier batches. ``batch_id`` is excluded because only it can still be retried."""
        target_range = next(iter(_get_compaction_ranges(batch_id)), range(0))
        if (
            len(target_range) > 1
            and len(source_ranges := self._cover(target_range)) > 1
        ):
            combined_df = self.combine(self._read(source_ranges))
            balanced_df = combined_df.repartitionByRange(
                *self.partition_by, xxhash64(*combined_df.columns)
            )
            files.table_writer(balanced_df).partitionBy(*self.partition_by).save(
                self._folder(target_range)
            )
            for source_range in source_ranges:
                self.lake.release(self._folder(source_range))

    def _cover(self, batch_ids: range) -> list[range]:
        """Return the fewest committed batch ranges that cover ``batch_ids``."""
        spans, end = [], batch_ids.stop
        while end > batch_ids.start:
            span = next(filter(self._is_complete, _get_compaction_ranges(end)), None)
            spans += [span] if span else []
            end = span.start if span else end - 1
        return spans

    def _is_complete(self, span: range) -> bool:
        return files.is_complete(self.lake.spark, self._folder(span))

    def _folder(self, span: range) -> str:
        name = (
            f"{_BATCH_DIR_PREFIX}{span[0]}"
            if len(span) == 1
            else f"batches={span[0]}-{span[-1]}"
        )
        return f"{self.path}/{name}"

    def _read(self, spans: list[range]) -> DataFrame:
        spark = self.lake.spark
        empty_df = files.create_empty_df(spark, self.schema)
        batch_dfs = (
            spark.read.schema(self.schema).parquet(self._folder(span)) for span in spans
        )
        return reduce(DataFrame.unionByName, batch_dfs, empty_df)


def _get_compaction_ranges(end: int) -> list[range]:
    """Return the candidate compaction ranges ending at ``end`` (exclusive), longest first."""
    sizes = (MERGED_AT_ONCE**level for level in reversed(range(end.bit_length())))
    return [range(end - size, end) for size in sizes if end % size == 0]
