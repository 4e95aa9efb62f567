"""Helpers for building test input and inspecting results."""

import json
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import tests
from curbline.datasets import RUN_ID, Dataset
from curbline.models.silver import clean
from curbline.models.staging import stage
from curbline.operators.frames import create_small_df
from curbline.sources.portal import PAGE_SCHEMA, RemoteSource

cloudpickle.register_pickle_by_value(tests)

FIRST_RUN = "20230301_060000"
SECOND_RUN = "20230302_060000"
THIRD_RUN = "20230303_060000"


def make_raw_df(
    spark: SparkSession, dataset: Dataset, *records: dict, run: str = FIRST_RUN
) -> DataFrame:
    """Build a raw DataFrame from records, filling unspecified columns with null."""
    schema = dataset.bronze_schema
    run_records = [{RUN_ID: run} | record for record in records]
    return create_small_df(
        spark, [list(map(record.get, schema.names)) for record in run_records], schema
    )


def make_typed_df(spark: SparkSession, dataset: Dataset, *records: dict) -> DataFrame:
    return clean(dataset, make_raw_df(spark, dataset, *records))


def make_staged_df(spark: SparkSession, dataset: Dataset, *records: dict) -> DataFrame:
    return stage(dataset, make_typed_df(spark, dataset, *records))


def make_sensor_reading(
    space_id: str | None, event_time: str | None, state: str | None
) -> dict:
    return {"spaceid": space_id, "eventtime": event_time, "occupancystate": state}


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def values(frame: DataFrame, column: str) -> list:
    return [value for (value,) in rows(frame, column)]


def to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def get_parquet_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``path``."""
    return {
        file: file.stat().st_mtime_ns
        for file in to_local_path(path).rglob("part-*.parquet")
    }


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@dataclass
class ListSource(RemoteSource):
    """An in-memory paginated source that can fail at a given offset or limit its page size."""

    records: list
    fail_at: int | None = None
    max_page: int = 10**9

    def fetch(self, offset: int, limit: int) -> pa.Table:
        page = self.records[offset : offset + min(limit, self.max_page)]
        if self.fail_at is not None and offset <= self.fail_at < offset + len(page):
            raise ConnectionError("the portal is down")
        payloads = [
            record if isinstance(record, str) else json.dumps(record) for record in page
        ]
        return pa.table(
            [list(range(offset, offset + len(page))), payloads], schema=PAGE_SCHEMA
        )
