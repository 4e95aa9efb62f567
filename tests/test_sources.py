"""Tests for readers and writers. The portal URL, token and malformed records are synthetic."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from curbline.datasets import DATASETS, OCCUPANCY, RUN_ID, build_string_schema
from curbline.operators.frames import create_small_df
from curbline.sources import bronze, crawler, portal, records
from curbline.sources.feeds import CapturedSource
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from tests.builders import (
    FIRST_RUN,
    SECOND_RUN,
    ListSource,
    get_parquet_mtimes,
    physical_plan,
    make_raw_df,
    rows,
    values,
)


@pytest.mark.parametrize(
    ("count", "page_size", "readers", "max_page"),
    [(0, 5, 3, 99), (23, 5, 1, 99), (20, 5, 3, 99), (23, 100, 4, 99), (23, 5, 2, 2)],
)
def test_pagination_reads_each_record_once(spark, count, page_size, readers, max_page):
    source = ListSource([f"record {i}" for i in range(count)], max_page=max_page)
    pages = portal.read_pages(spark, source, page_size, readers)
    assert rows(pages, "position", "payload") == list(enumerate(source.records))


def test_read_pages_propagates_fetch_errors(spark):
    with pytest.raises(PythonException, match="the portal is down"):
        portal.read_pages(spark, ListSource(["{}"] * 20, fail_at=12), 5, 2).collect()


def test_http_source_requests_page_in_stable_order(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO('[{"a": "é"}, {"b": {"c": 1}}]')

    monkeypatch.setattr(portal.request, "urlopen", fake_urlopen)
    source = portal.HttpSource(
        "https://portal.example/data.json", "made-up", where="a > '1'"
    )
    page = source.fetch(40, 20).to_pydict()
    assert page["row_id"] == [40, 41]
    assert list(map(json.loads, page["payload"])) == [{"a": "é"}, {"b": {"c": 1}}]
    expected = {
        "$limit": ["20"],
        "$offset": ["40"],
        "$order": [":id"],
        "$where": ["a > '1'"],
    }
    assert parse_qs(urlparse(requests[0].full_url).query) == expected
    assert requests[0].get_header("X-app-token") == "made-up"
    assert "made-up" not in repr(source)


def test_http_errors_are_raised(monkeypatch):
    def failing_urlopen(request, timeout):
        raise HTTPError(request.full_url, 503, "busy", {}, None)

    monkeypatch.setattr(portal.request, "urlopen", failing_urlopen)
    with pytest.raises(HTTPError):
        portal.HttpSource("https://portal.example/data.json").fetch(0, 10)


def test_captured_source_paginates_in_id_order_without_materializing(spark):
    feed = spark.range(50, 0, -2).select(
        col("id").alias("row_id"), lit("{}").alias("payload")
    )
    source = CapturedSource.of(feed)
    pages = replace(source, size=23).pages(spark, 7, start=5)
    expected = [(pos, 5 + (pos - 5) // 7 * 7, 2 * pos + 2) for pos in range(5, 23)]
    assert rows(pages, "position", "page_offset", "row_id") == expected
    assert not pages.inputFiles() and "Exchange" not in physical_plan(
        pages.select("payload")
    )
    assert source.pages(spark, 10, start=25).isEmpty()


@pytest.mark.parametrize(
    ("fold_case", "expected"),
    [
        (False, {"spaceid": None, "spaceid_2": "B", "run_id_2": "x", "a.b": "1"}),
        (True, {"spaceid": "B", "run_id_2": "x", "a.b": "1"}),
    ],
)
def test_json_keys_map_to_unique_column_names(spark, fold_case, expected):
    payload = json.dumps({"spaceid": None, "SpaceID": "B", "run_id": "x", "a.b": "1"})
    parsed_df = records.parse_records(
        create_small_df(spark, [[payload]], "payload string")
    )
    result_df = parsed_df.select(
        records.discover_fields(parsed_df, OCCUPANCY, fold_case)
    )
    assert result_df.first().asDict() == expected


def test_malformed_json_lines_are_quarantined_verbatim(spark, tmp_path):
    truncated = '{"spaceid": "B", "eventti'
    (tmp_path / "in.jsonl").write_text(
        f'{{"spaceid": "A", "other": [1]}}\n \n{truncated}\n'
    )
    quarantine_path = str(tmp_path / "quarantine")
    df = records.read_json_lines(
        spark, str(tmp_path / "in.jsonl"), OCCUPANCY, quarantine_path
    )
    assert rows(df) == [("A", None, None, None), (None, None, None, truncated)]
    assert values(spark.read.parquet(quarantine_path), "raw_text") == [truncated]


def test_reingesting_run_overwrites_only_its_partition(spark, lake):
    bronze.land_runs(lake, OCCUPANCY, make_raw_df(spark, OCCUPANCY, {"spaceid": "A"}))
    mtimes_before = get_parquet_mtimes(lake.bronze(OCCUPANCY))
    for space_id in ("B", "C"):
        bronze.land_runs(
            lake,
            OCCUPANCY,
            make_raw_df(spark, OCCUPANCY, {"spaceid": space_id}, run=SECOND_RUN),
        )
    bronze_df = bronze.read_bronze(lake, OCCUPANCY)
    assert rows(bronze_df, "spaceid", RUN_ID) == [("A", FIRST_RUN), ("C", SECOND_RUN)]
    assert values(bronze.read_latest_run(lake, OCCUPANCY), "spaceid") == ["C"]
    assert mtimes_before.items() <= get_parquet_mtimes(lake.bronze(OCCUPANCY)).items()


def test_import_parses_run_id_from_file_names(spark, lake, tmp_path):
    old_lake = tmp_path / f"run_{SECOND_RUN}"
    for dataset in DATASETS:
        (old_lake / dataset.name).mkdir(parents=True)
    for name in (f"run_{FIRST_RUN}_chunk_00000", f"run_{FIRST_RUN}", "run_2023_1"):
        pq.write_table(
            pa.table({"spaceid": ["A"]}), old_lake / OCCUPANCY.name / f"{name}.parquet"
        )
    legacy_df = bronze.read_timestamped_files(spark, str(old_lake), OCCUPANCY)
    assert rows(legacy_df) == [
        ("A", None, None, run) for run in (FIRST_RUN, FIRST_RUN, None)
    ]
    bronze.import_timestamped_files(lake, str(old_lake), SECOND_RUN)
    assert values(bronze.read_bronze(lake, OCCUPANCY), RUN_ID) == [
        FIRST_RUN,
        FIRST_RUN,
        SECOND_RUN,
    ]


def test_load_report_reflects_rows_per_file_limit(spark, lake):
    bronze.land_runs(
        lake,
        OCCUPANCY,
        make_raw_df(spark, OCCUPANCY, *[{}] * 7).coalesce(1),
        rows_per_file=3,
    )
    bronze.land_runs(lake, OCCUPANCY, make_raw_df(spark, OCCUPANCY, {}, run=SECOND_RUN))
    report = bronze.build_load_report(lake, [OCCUPANCY]).drop("dataset")
    assert rows(report) == [
        (FIRST_RUN, 7, 3, 3),
        (SECOND_RUN, 1, 1, 1),
        (None, 8, 4, 3),
    ]


def test_external_bronze_tables_are_read_only(spark, tmp_path):
    with pytest.raises(ValueError, match="not this lake's"):
        bronze.land_runs(
            Lake.scratch(spark, str(tmp_path)),
            OCCUPANCY,
            make_raw_df(spark, OCCUPANCY, {}),
        )


def test_crawl_adds_new_columns_and_only_logs_missing_ones(spark, lake, caplog):
    for run, extra_col in ((FIRST_RUN, "eventtime"), (SECOND_RUN, "battery")):
        drifted_df = create_small_df(
            spark, [("A", "x", run)], build_string_schema("spaceid", extra_col, RUN_ID)
        )
        bronze.land_runs(lake, OCCUPANCY, drifted_df)
    catalog = Catalog(lake)

    def crawl():
        return {
            entry.column_name: entry.change
            for entry in crawler.crawl(catalog, [OCCUPANCY])
        }

    known_cols = {
        "spaceid": "unchanged",
        "eventtime": "unchanged",
        "occupancystate": "missing",
    }
    assert crawl() == known_cols | {"battery": "added"}
    assert crawl() == known_cols | {"battery": "unchanged"}
    assert "occupancystate" in caplog.text
    result_df = catalog.read(OCCUPANCY.name)
    assert rows(result_df, "battery", "occupancystate") == [("x", None), (None, None)]
