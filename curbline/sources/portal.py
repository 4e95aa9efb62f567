"""Parallel reads from sources that use limit/offset pagination."""

import itertools
import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar, Protocol
from urllib import parse, request

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGE_SIZE = 20_000
FEED_SCHEMA = "row_id bigint, payload string"
PAGE_SCHEMA = pa.schema([("row_id", pa.int64()), ("payload", pa.string())])


class PagedSource(Protocol):
    """A source with stable record ordering and limit/offset pagination.

    ``is_stored`` is true if rereading the source makes no requests and returns the same records.
    """

    is_stored: ClassVar[bool]

    def pages(
        self,
        spark: SparkSession,
        page_size: int,
        num_readers: int | None = None,
        start: int = 0,
    ) -> DataFrame:
        """Read all pages from offset ``start`` as ``row_id``, ``payload`` and ``position``."""


class RemoteSource(ABC):
    """A source fetched one page at a time. It is serialized to executors, which make the requests."""

    is_stored = False

    @abstractmethod
    def fetch(self, offset: int, limit: int) -> pa.Table:
        """Fetch up to ``limit`` records starting at ``offset``, as a table with ``PAGE_SCHEMA``."""

    def pages(
        self,
        spark: SparkSession,
        page_size: int,
        num_readers: int | None = None,
        start: int = 0,
    ) -> DataFrame:
        """See :func:`read_pages`."""
        return read_pages(spark, self, page_size, num_readers, start)


@dataclass(frozen=True)
class HttpSource(RemoteSource):
    """A dataset's JSON endpoint on an open-data portal.

    ``where`` is a server-side filter. The portal's record IDs are opaque, so ``row_id`` is the
    record's offset.
    """

    url: str
    app_token: str | None = field(default=None, repr=False)
    where: str | None = None
    timeout_s: float = 120.0

    def fetch(self, offset: int, limit: int) -> pa.Table:
        """Fetch one page. HTTP errors propagate so that Spark retries the task or fails the job."""
        # Portal-specific pagination parameters and token header.
        query = {
            "$limit": limit,
            "$offset": offset,
            "$order": ":id",
            "$where": self.where,
        }
        headers = {"X-App-Token": self.app_token} if self.app_token else {}
        params = {name: value for name, value in query.items() if value is not None}
        page_request = request.Request(
            f"{self.url}?{parse.urlencode(params)}", headers=headers
        )
        with request.urlopen(page_request, timeout=self.timeout_s) as response:
            records = json.load(response)
        if not isinstance(records, list):
            raise ValueError(f"{self.url} did not answer with a list of records")
        row_ids = list(range(offset, offset + len(records)))
        return pa.table(
            [row_ids, [json.dumps(record) for record in records]], schema=PAGE_SCHEMA
        )


def read_pages(
    spark: SparkSession,
    source: RemoteSource,
    page_size: int = PAGE_SIZE,
    num_readers: int | None = None,
    start: int = 0,
) -> DataFrame:
    """Read all records from offset ``start`` as ``row_id``, ``payload`` and ``position``.

    The total record count need not be known. With ``n`` readers, reader ``r`` fetches pages ``r``,
    ``r + n`` and so on until it gets an empty page, holding one page in memory at a time.
    ``num_readers`` therefore also caps concurrent requests; it defaults to one reader per core.
    """
    num_readers = num_readers or spark.sparkContext.defaultParallelism
    if page_size < 1 or num_readers < 1:
        raise ValueError("the page size and the number of readers must be positive")

    def fetch_pages(reader_id: int) -> Iterator[pa.RecordBatch]:
        for offset in itertools.count(
            start + reader_id * page_size, num_readers * page_size
        ):
            end = offset + page_size
            # The portal may return a partial page; only an empty response marks the end of the data.
            while offset < end:
                page = source.fetch(offset, end - offset)
                if page.num_rows == 0:
                    return
                positions = pa.array(range(offset, offset + page.num_rows), pa.int64())
                yield from page.append_column("position", positions).to_batches()
                offset += page.num_rows

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reader_id in batch["id"].to_pylist():
                yield from fetch_pages(reader_id)

    reader_ids_df = spark.range(num_readers, numPartitions=num_readers)
    return reader_ids_df.mapInArrow(read_partition, f"{FEED_SCHEMA}, position bigint")
