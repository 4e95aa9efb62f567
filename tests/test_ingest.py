"""Tests for extracts, retries, incremental loads and retention."""

from contextlib import nullcontext
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from curbline.datasets import CITATIONS, DATASETS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.plans import incremental_ingest, ingest
from curbline.plans.incremental_ingest import backfill_citations, load_new_citations
from curbline.plans.retention import expire_runs
from curbline.sources.bronze import land_runs, read_bronze, read_latest_run
from curbline.sources.crawler import crawl
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from tests.builders import (
    FIRST_RUN,
    SECOND_RUN,
    ListSource,
    get_parquet_mtimes,
    make_raw_df,
    rows,
    values,
)

DAY_1, DAY_2, DAY_3 = (datetime(2023, 3, day, 6) for day in (1, 2, 3))
SMALL_PAGE_OPTIONS = ingest.ExtractOptions(
    page_size=2, readers=2, retry_delay=timedelta()
)


def tickets(*ticket_numbers):
    return [
        {"ticket_number": number, "issue_date": "2022-05-17"}
        for number in ticket_numbers
    ]


def test_ingest_all_lands_and_registers_all_datasets(spark, lake):
    sources = {
        dataset: ListSource([{dataset.key: "A"}, "timeout"]) for dataset in DATASETS
    }
    dates = ["2021-01-01T00:00:00.000", "2020-12-31T23:59:59", "N/A", None]
    sources[CITATIONS] = ListSource(
        [{"issue_date": date, "photos": ["p"]} for date in dates]
    )
    ingest.ingest_all(lake, sources, DAY_1, SMALL_PAGE_OPTIONS)

    citations_df = spark.table(f"{lake.namespace}.parking_citations")
    assert rows(citations_df, "issue_date", "photos", RUN_ID) == [
        (dates[0], '["p"]', FIRST_RUN)
    ]
    assert values(spark.table(f"{lake.namespace}.meter_occupancy"), "spaceid") == ["A"]
    for file in get_parquet_mtimes(lake.bronze_folder):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_failed_extract_leaves_existing_run_unchanged(lake):
    ingest.extract(lake, CITATIONS, ListSource(tickets("1")), DAY_1, SMALL_PAGE_OPTIONS)
    with pytest.raises(PySparkException, match="the portal is down"):
        ingest.extract(
            lake,
            CITATIONS,
            ListSource(tickets(*"234"), fail_at=2),
            DAY_1,
            SMALL_PAGE_OPTIONS,
        )
    assert values(read_bronze(lake, CITATIONS), "ticket_number") == ["1"]


@pytest.mark.parametrize("failures", [1, 2])
def test_retries_only_failed_dataset_once(lake, monkeypatch, failures):
    original_extract, attempts = ingest.extract, []

    def flaky_extract(lake, dataset, source, *args):
        attempts.append(dataset)
        should_fail = dataset == INVENTORY and attempts.count(dataset) <= failures
        original_extract(
            lake, dataset, ListSource(source.records, 0 if should_fail else None), *args
        )

    monkeypatch.setattr(ingest, "extract", flaky_extract)
    sources = dict.fromkeys(DATASETS, ListSource(tickets("1")))
    with pytest.raises(PySparkException) if failures == 2 else nullcontext():
        ingest.ingest_all(lake, sources, DAY_1, SMALL_PAGE_OPTIONS)
    remaining_outcomes = (
        [(1, "landed"), (2, "landed")]
        if failures == 1
        else [(0, "skipped"), (2, "failed")]
    )
    assert [row[2:] for row in rows(ingest.ingest_outcomes(lake))] == [
        (1, "landed"),
        *remaining_outcomes,
    ]
    assert attempts == [OCCUPANCY, INVENTORY, INVENTORY, CITATIONS][: 5 - failures]
    assert read_bronze(lake, OCCUPANCY).count() == 1
    assert Catalog(lake).has(OCCUPANCY.name) == (failures == 1)


def test_wide_record_is_ingested_and_crawled(spark, lake):
    record = {f"key{number}": str(number) for number in range(1500)}
    schema_changes = ingest.ingest_all(
        lake, {OCCUPANCY: ListSource([record])}, DAY_1, SMALL_PAGE_OPTIONS
    )
    assert {
        entry.column_name for entry in schema_changes if entry.change == "added"
    } == set(record)
    assert values(Catalog(lake).read(OCCUPANCY.name), "key1499") == ["1499"]


def test_empty_extract_overwrites_existing_run(lake):
    for ticket_numbers in ("12", ""):
        ingest.extract(
            lake,
            CITATIONS,
            ListSource(tickets(*ticket_numbers)),
            DAY_1,
            SMALL_PAGE_OPTIONS,
        )
    assert read_bronze(lake, CITATIONS).isEmpty()


def test_backfill_and_incremental_loads_form_one_snapshot_until_next_backfill(lake):
    backfill_citations(lake, ListSource(tickets(*"123")), DAY_1, SMALL_PAGE_OPTIONS)
    load_new_citations(lake, ListSource(tickets(*"1234")), DAY_2, SMALL_PAGE_OPTIONS)
    after_retention = DAY_1 + timedelta(days=90)
    assert expire_runs(lake, after_retention)[CITATIONS.name] == []
    assert values(read_latest_run(lake, CITATIONS), "ticket_number") == list("1234")
    for file in get_parquet_mtimes(lake.bronze(CITATIONS)):
        assert set(CITATIONS.columns) <= set(pq.read_schema(file).names)

    backfill_citations(
        lake, ListSource(tickets(*"24")), after_retention, SMALL_PAGE_OPTIONS
    )
    assert expire_runs(lake, after_retention)[CITATIONS.name] == [FIRST_RUN, SECOND_RUN]
    load_new_citations(
        lake,
        ListSource(tickets(*"245")),
        after_retention + timedelta(1),
        SMALL_PAGE_OPTIONS,
    )
    assert values(read_bronze(lake, CITATIONS), "ticket_number") == list("245")


def test_incremental_load_fetches_only_new_records(lake):
    backfill_citations(lake, ListSource(tickets(*"123")), DAY_1, SMALL_PAGE_OPTIONS)
    updated_source = ListSource(tickets(*"12345"), fail_at=2)
    for started_at in (DAY_2, DAY_2, DAY_3):
        load_new_citations(lake, updated_source, started_at, SMALL_PAGE_OPTIONS)
    bronze_rows = rows(
        read_bronze(lake, CITATIONS, "load_kind"), "ticket_number", "load_kind", RUN_ID
    )
    backfill_rows = [(number, "backfill", FIRST_RUN) for number in "123"]
    assert bronze_rows == backfill_rows + [
        (number, "daily", SECOND_RUN) for number in "45"
    ]


@pytest.mark.parametrize("dies_after_landing", [False, True])
def test_incremental_load_recovers_without_data_loss_or_duplicates(
    lake, monkeypatch, dies_after_landing
):
    def failing_land_records(*args):
        if dies_after_landing:
            ingest.land_records(*args)
        raise OSError("killed")

    backfill_citations(lake, ListSource(tickets("1")), DAY_1, SMALL_PAGE_OPTIONS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental_ingest, "land_records", failing_land_records)
        load_new_citations(lake, ListSource(tickets(*"12")), DAY_2, SMALL_PAGE_OPTIONS)
    load_new_citations(lake, ListSource(tickets(*"123")), DAY_3, SMALL_PAGE_OPTIONS)
    assert values(read_bronze(lake, CITATIONS), "ticket_number") == list("123")


def test_incremental_load_requires_backfill(lake):
    with pytest.raises(ValueError, match="backfill"):
        load_new_citations(lake, ListSource([]), DAY_1)


def test_corrected_or_empty_export_overwrites_only_its_own_snapshot(
    spark, lake, tmp_path
):
    land_runs(lake, OCCUPANCY, make_raw_df(spark, OCCUPANCY, {"spaceid": "paged"}))
    partition_dir = tmp_path / "exports" / f"{RUN_ID}={FIRST_RUN}"
    partition_dir.mkdir(parents=True)
    for csv_text, space_ids, rejected_count in [
        ("A,,\nB,,,", "A", 1),
        ("A,,\nB,,", "AB", 0),
        ("", "", 0),
    ]:
        (partition_dir / "export.csv").write_text(csv_text)
        ingest.ingest_export_files(lake, str(partition_dir.parent))
        assert values(read_bronze(lake, OCCUPANCY), "spaceid") == [*space_ids, "paged"]
        assert ingest.read_rejected_lines(lake).count() == rejected_count


@pytest.mark.parametrize("is_scratch", [True, False])
def test_retention_expires_old_runs_and_deletes_files_only_in_scratch_lake(
    spark, lake, is_scratch
):
    lake = Lake.scratch(spark) if is_scratch else lake
    land_runs(lake, OCCUPANCY, make_raw_df(spark, OCCUPANCY, {}, {RUN_ID: SECOND_RUN}))
    catalog = Catalog(lake)
    crawl(catalog, [OCCUPANCY])
    original_mtimes = get_parquet_mtimes(lake.bronze(OCCUPANCY))

    as_of = DAY_2 + timedelta(days=30)
    assert expire_runs(lake, as_of)[OCCUPANCY.name] == [FIRST_RUN]
    assert expire_runs(lake, as_of)[OCCUPANCY.name] == []
    crawl(catalog, [OCCUPANCY])
    assert values(read_bronze(lake, OCCUPANCY), RUN_ID) == [SECOND_RUN]
    assert values(catalog.read(OCCUPANCY.name), RUN_ID) == [SECOND_RUN]
    retained_mtimes = {
        file: mtime
        for file, mtime in original_mtimes.items()
        if SECOND_RUN in str(file)
    }
    assert get_parquet_mtimes(lake.bronze(OCCUPANCY)) == (
        retained_mtimes if is_scratch else original_mtimes
    )
