"""Incrementally upsert citation runs into a table with one current row per ticket.

A daily extract repeats nearly every ticket unchanged, so rows are compared by digest and the
table is stored in three parts. The wide *rows* table is partitioned by bucket, and only buckets
with a changed ticket are rewritten. The narrow *history* table tracks each ticket's first run,
last run and revision count. The *sightings* table stores one observation (a digest) per ticket
and run, used to rebuild the history when a run arrives late or is reprocessed.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    greatest,
    lag,
    left,
    length,
    lit,
    max_by,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType

from curbline.datasets import CITATIONS, RUN_ID
from curbline.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from curbline.operators.frames import union_all
from curbline.operators.lookup import LookupTable, lookup, narrowed
from curbline.operators.ranking import first_per_key, min_row_per_key
from curbline.storage import files
from curbline.storage.lake import Lake
from curbline.storage.versions import SnapshotTable
from curbline.storage.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

UNNUMBERED_TABLE = "unnumbered_citations"
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000
ROWS_PER_TASK = 250_000

_TICKET_KEY = CITATIONS.key
_OBSERVATION_KEY = [_TICKET_KEY, RUN_ID]
_ROWS_SCHEMA = CITATIONS.schema.add("digest", LongType()).add("bucket", IntegerType())
_OBSERVATIONS_SCHEMA = f"{_TICKET_KEY} string, digest bigint, {RUN_ID} string"
_HISTORY_SCHEMA = f"{_TICKET_KEY} string, digest bigint, first_run_id string, last_run_id string, revisions bigint"


class CurrentCitations:
    """The latest raw row for each ticket, with its first run, last run and revision count."""

    def __init__(self, lake: Lake):
        self._lake, self._spark = lake, lake.spark
        self.path = lake.warehouse("current_citations")
        self._history = SnapshotTable(
            lake.spark, f"{self.path}/history", _HISTORY_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return all 22 columns of each ticket, joined with its history."""
        history = self._history.read().drop("digest")
        return self._rows().select(*CITATIONS.columns).join(history, _TICKET_KEY)

    def merge(self, raw_df: DataFrame) -> None:
        """Merge raw runs in any order, skipping only those already merged with identical rows.

        Duplicate tickets within a run resolve to the minimum row. Tickets missing from a run are
        retained, because runs can be incomplete. Rows without a ticket number are quarantined.
        Run markers are written last, so a failed merge can safely be retried.
        """
        markers = files.list_names(self._spark, f"{self.path}/merged")
        merged = dict(marker.partition(".")[2].rsplit(".", 1) for marker in markers)
        run_stats = raw_df.groupBy(RUN_ID).agg(
            F.count("*"), F.sum(_row_digest().cast("decimal(20,0)"))
        )
        summaries = {
            run: (count, f"{count}_{total}")
            for run, count, total in run_stats.collect()
        }
        pending = sorted(
            run
            for run, (_, checksum) in summaries.items()
            if merged.get(run) != checksum
        )
        logger.info("merging %d of %d runs", len(pending), len(summaries))
        if not pending:
            return

        rows = raw_df.filter(col(RUN_ID).isin(pending))
        has_key = col(_TICKET_KEY).isNotNull()
        self._lake.replace_runs(
            self._lake.quarantine(UNNUMBERED_TABLE), rows.filter(~has_key), pending
        )
        with scratch_scope():
            versions = _versions(rows.filter(has_key))
            observations = materialize(versions.select(_TICKET_KEY, "digest", RUN_ID))
            history = self._update_history(observations, pending)
            self._update_rows(
                versions, history, max(count for count, _ in summaries.values())
            )
        for sequence, run in enumerate(pending, start=len(markers)):
            files.touch(
                self._spark,
                f"{self.path}/merged/{sequence:09}.{run}.{summaries[run][1]}",
            )

    def _update_history(self, observations: DataFrame, runs: list[str]) -> DataFrame:
        path = f"{self.path}/sightings"
        history = self._history.read()
        if all(run < runs[0] for run in self._lake.partitions(path, RUN_ID)):
            files.partition_writer(observations, RUN_ID).save(path)
            return self._history.commit_next(_continued(history, observations))

        existing = self._sightings().filter(col(RUN_ID).isin(runs))
        merged = materialize(
            union_all(
                [observations, existing.join(observations, _OBSERVATION_KEY, "anti")]
            )
        )
        files.partition_writer(merged, RUN_ID).save(path)
        unaffected_history = history.join(merged, _TICKET_KEY, "anti")
        to_replay = self._sightings().join(merged, _TICKET_KEY, "semi")
        return self._history.commit_next(_continued(unaffected_history, to_replay))

    def _update_rows(
        self, versions: DataFrame, history: DataFrame, run_size: int
    ) -> None:
        """Upsert each ticket's latest row, using a single shuffle to deduplicate and bucket."""
        path = f"{self.path}/rows"
        num_buckets = self._bucket_count(run_size)
        candidates = versions.withColumn("bucket", _ticket_bucket(num_buckets)).select(
            *_ROWS_SCHEMA.names, RUN_ID
        )
        if files.exists(self._spark, path):
            changed = self._changed(candidates, history)
            buckets = [
                bucket for (bucket,) in changed.select("bucket").distinct().collect()
            ]
            candidates = union_all(
                [changed, self._rows().filter(col("bucket").isin(buckets))]
            )
        (max_bucket_rows,) = (
            candidates.groupBy("bucket").count().agg(F.max("count")).first()
        )
        if not max_bucket_rows:
            return

        tasks_per_bucket = math.ceil(max_bucket_rows / ROWS_PER_TASK)
        task_id = col("bucket") * tasks_per_bucket + pmod(
            F.hash(_TICKET_KEY), lit(tasks_per_bucket)
        )
        partitioned = candidates.withColumn("task", task_id).repartitionById(
            num_buckets * tasks_per_bucket, "task"
        )
        latest = first_per_key(
            partitioned, ["bucket", "task", _TICKET_KEY], [desc_nulls_last(RUN_ID)]
        )
        files.partition_writer(latest.to(_ROWS_SCHEMA), "bucket").save(path)

    def _changed(self, versions: DataFrame, history: DataFrame) -> DataFrame:
        """Return each ticket's latest version if it differs from the stored row."""
        outdated = history.join(self._rows(), [_TICKET_KEY, "digest"], "anti")
        changed_keys = materialize(
            outdated.select(_TICKET_KEY, col("last_run_id").alias(RUN_ID))
        )
        return materialize(
            narrowed(versions, changed_keys).join(
                changed_keys, _OBSERVATION_KEY, "semi"
            )
        )

    def _bucket_count(self, run_size: int) -> int:
        """Return the bucket count, which the first merge derives from the run size and persists."""
        folder = f"{self.path}/buckets"
        if not files.list_names(self._spark, folder):
            num_buckets = max(MIN_BUCKETS, math.ceil(run_size / ROWS_PER_BUCKET))
            files.touch(self._spark, f"{folder}/{num_buckets}")
        (num_buckets,) = map(int, files.list_names(self._spark, folder))
        return num_buckets

    def _sightings(self) -> DataFrame:
        return files.read_existing(
            self._spark, _OBSERVATIONS_SCHEMA, f"{self.path}/sightings"
        )

    def _rows(self) -> DataFrame:
        return files.read_existing(self._spark, _ROWS_SCHEMA, f"{self.path}/rows")


def upsert_runs(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Merge raw citation runs into the lake's :class:`CurrentCitations` and return the result."""
    table = CurrentCitations(lake)
    table.merge(raw_df)
    return table.read()


def _row_digest() -> Column:
    return fingerprint(*CITATIONS.columns)[FINGERPRINT_COLUMNS[0]]


def _ticket_bucket(num_buckets: int) -> Column:
    """Hash the ticket number's prefix. Numbers are sequential, so new tickets share buckets."""
    prefix = left(_TICKET_KEY, greatest(length(_TICKET_KEY) - 4, lit(1)))
    return pmod(xxhash64(prefix), lit(num_buckets)).cast("int")


def _versions(rows: DataFrame) -> DataFrame:
    """Deduplicate to the minimum row per ticket and run, and add its digest.

    Duplicates within a run are rare. If their keys can be broadcast, no other rows are shuffled.
    """
    keyed = rows.withColumn("_sighting", xxhash64(*_OBSERVATION_KEY))
    counts = keyed.groupBy("_sighting").count()
    duplicate_keys = LookupTable.measured(
        counts.filter("count > 1").drop("count"), "_sighting"
    )
    if not duplicate_keys.is_small:
        return materialize(
            min_row_per_key(rows, *_OBSERVATION_KEY).withColumn("digest", _row_digest())
        )
    unique_rows = lookup(keyed, duplicate_keys, how="anti").drop("_sighting")
    duplicate_rows = lookup(keyed, duplicate_keys, how="semi").drop("_sighting")
    deduplicated = materialize(min_row_per_key(duplicate_rows, *_OBSERVATION_KEY))
    return union_all([unique_rows, deduplicated]).withColumn("digest", _row_digest())


def _continued(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Apply newer observations to each ticket's history. The window holds one row per run."""
    run = col(RUN_ID)
    updates = observations.withColumns(
        {"first_run_id": run, "last_run_id": run, "revisions": lit(0)}
    )
    previous_digest = lag("digest").over(
        Window.partitionBy(_TICKET_KEY).orderBy("last_run_id")
    )
    return (
        union_all([history, updates])
        .withColumn("is_revision", col("digest") != previous_digest)
        .groupBy(_TICKET_KEY)
        .agg(
            max_by("digest", "last_run_id").alias("digest"),
            F.min("first_run_id").alias("first_run_id"),
            F.max("last_run_id").alias("last_run_id"),
            (F.sum("revisions") + count_if("is_revision")).alias("revisions"),
        )
    )
