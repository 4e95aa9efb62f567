"""Tests for the end-to-end daily job and compaction of its output."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from curbline.datasets import CITATIONS, DATASETS, OCCUPANCY
from curbline.plans import ingest, queries
from curbline.plans.daily import run_daily
from curbline.sources.bronze import land_runs, read_bronze
from tests.builders import ListSource, get_parquet_mtimes, make_raw_df, rows
from tests.comparison import connect_duckdb

OPTIONS = ingest.ExtractOptions(readers=1, retries=0)


def test_daily_job_aborts_on_extract_failure_and_is_idempotent(spark, lake):
    land_runs(lake, OCCUPANCY, make_raw_df(spark, OCCUPANCY, {}))
    source = ListSource([{"ticket_number": "1", "issue_date": "2023-01-05"}])
    sources = dict.fromkeys(DATASETS, source)
    run_time = queries.RUN_TIME + timedelta(days=90)
    with pytest.raises(PySparkException, match="the portal is down"):
        run_daily(
            lake, {CITATIONS: ListSource(source.records, fail_at=0)}, run_time, OPTIONS
        )
    assert read_bronze(lake, OCCUPANCY).count() == 1 and not get_parquet_mtimes(
        lake.warehouse("")
    )

    first_result, second_result = (
        rows(run_daily(lake, sources, run_time, OPTIONS)) for _ in range(2)
    )
    assert (
        first_result == second_result
        and ("daily_volume", "2023-01-05", 1) in first_result
    )
