"""Tests for warehouse table refreshes and upserts."""

import shutil
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import VariantType

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.models import dimensions
from curbline.models.facts import fact_citation
from curbline.models.star import (
    GOLD_TABLES,
    MODELS,
    GoldModel,
    read_star,
    denormalize_citations,
)
from curbline.operators import lookup
from curbline.plans import compaction, layers, location_merge, monthly_fact, upsert
from curbline.plans.refresh import (
    build_models,
    get_completed_tables,
    read_gold,
    refresh,
    refresh_selected,
)
from curbline.quality.validation import validate_bronze
from curbline.sources.bronze import land_runs, read_bronze
from curbline.storage import files
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from tests.builders import (
    FIRST_RUN,
    SECOND_RUN,
    THIRD_RUN,
    get_parquet_mtimes,
    make_raw_df,
    make_sensor_reading,
    rows,
    make_staged_df,
    make_typed_df,
    values,
)


@pytest.fixture
def landed(spark, lake):
    """Return a lake with one record per dataset, duplicated across two runs."""
    records = {
        CITATIONS: {"ticket_number": "1", "issue_date": "2023-01-05", "agency": "7"},
        INVENTORY: {"spaceid": "A", "latlng": '{"latitude": "1", "longitude": "2"}'},
        OCCUPANCY: make_sensor_reading("A", "2023-03-01T05:00:00", "VACANT"),
    }
    for dataset, record in records.items():
        land_runs(
            lake,
            dataset,
            make_raw_df(spark, dataset, record, record | {RUN_ID: SECOND_RUN}),
        )
    return lake


def test_staging_is_overwritten_from_data_files_only(landed):
    layers.write_silver(landed, INVENTORY)
    file = next(
        iter(get_parquet_mtimes(layers.get_silver_table(landed, INVENTORY).folder()))
    )
    shutil.copy(file, file.with_name("backup.parquet"))
    for _ in range(2):
        view = layers.load_staging(Catalog(landed), INVENTORY)
    assert view.count() == 2
    assert view.schema["latlng"].dataType == VariantType()


def test_staging_rejects_incomplete_silver_table(landed):
    with pytest.raises(FileNotFoundError, match="complete"):
        layers.load_staging(Catalog(landed), INVENTORY)


def test_selective_refresh_rewrites_only_selected_tables(spark, landed):
    refresh(landed)
    mtimes_before = get_parquet_mtimes(landed.root)
    refresh_selected(landed, ["fact_citation"], latest_only=True)
    changed_files = get_parquet_mtimes(landed.root).items() ^ mtimes_before.items()
    assert {file.parents[1].name for file, _ in changed_files} == {"fact_citation"}
    assert spark.table(f"{landed.namespace}.fact_citation").count() == 1
    assert spark.table(f"{landed.namespace}.fact_occupancy").count() == 2


def test_models_build_from_staging_only_even_in_new_catalog(spark, landed):
    layers.write_silver(landed, CITATIONS)
    layers.stage_all(landed, [CITATIONS])
    land_runs(landed, CITATIONS, make_raw_df(spark, CITATIONS, {}, run=THIRD_RUN))
    spark.sql(f"DROP TABLE {landed.namespace}.{layers.staging_table(CITATIONS)}")
    mtimes_before = get_parquet_mtimes(landed.root)
    build_models(landed, ["fact_citation"])
    changed_files = get_parquet_mtimes(landed.root).items() ^ mtimes_before.items()
    assert {file.parents[1].name for file, _ in changed_files} == {"fact_citation"}
    assert spark.table(f"{landed.namespace}.fact_citation").count() == 2


def test_compaction_preserves_and_sorts_rows_within_file_limits(spark, lake):
    times = (
        [None] * 7
        + ["2023-03-02"] * 30
        + ["2023-03-03T00:00:00", "2023-03-01T23:59:59"] * 8
    )
    readings = make_typed_df(
        spark, OCCUPANCY, *(make_sensor_reading("A", ts, None) for ts in times)
    )
    table = layers.get_silver_table(lake, OCCUPANCY)
    table.write(readings.drop(RUN_ID))
    compaction.compact_silver(lake, OCCUPANCY, rows_per_file=10)
    assert rows(table.read()) == rows(readings.drop(RUN_ID))

    output_files = sorted(get_parquet_mtimes(table.folder()))
    times_per_file = [
        pq.read_table(file)["eventtime"].to_pylist() for file in output_files
    ]
    output_times = [ts for file_times in times_per_file for ts in file_times]
    assert len(times_per_file) <= 12 and max(map(len, times_per_file)) <= 10
    assert output_times == values(readings, "eventtime")
    days = rows(compaction.get_file_layout_by_day(lake, OCCUPANCY))
    assert [day[1:3] for day in days] == [(8, 1), (30, 1), (8, 1), (7, 1)]
    assert (days[0][0], days[0][3], days[-1][4]) == (
        date(2023, 3, 1),
        0,
        len(times_per_file) - 1,
    )


def test_unknown_tables_are_rejected_before_any_write(landed):
    with pytest.raises(ValueError, match="dim_weather"):
        refresh_selected(landed, ["dim_date", "dim_weather"])
    assert not get_parquet_mtimes(landed.warehouse("dim_date"))


def test_resumed_build_skips_completed_tables(spark, landed, monkeypatch):
    def failing_fact(citations):
        return citations.select(
            raise_error(lit("disk full")).cast("string").alias("value")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setitem(MODELS, "fact_citation", GoldModel(failing_fact, (CITATIONS,)))
        refresh(landed, build_id="tonight")
    assert not Catalog(landed).has("fact_citation")
    with pytest.raises(FileNotFoundError):
        read_gold(landed, "fact_citation")
    mtimes_before = get_parquet_mtimes(landed.warehouse("dim_date"))

    land_runs(landed, CITATIONS, make_raw_df(spark, CITATIONS, {}, run=THIRD_RUN))
    refresh(landed, build_id="tonight")
    expected = {name: 1 if name.startswith("dim_") else 2 for name in GOLD_TABLES}
    assert get_completed_tables(landed, "tonight") == expected
    assert get_parquet_mtimes(landed.warehouse("dim_date")) == mtimes_before
    assert read_gold(landed)["fact_citation"].count() == 2


def test_every_citation_is_either_accepted_or_quarantined(spark, data_dir):
    lake = Lake.scratch(spark, data_dir)
    valid_df, quarantine_df = validate_bronze(lake)
    key_cols = ["ticket_number", "location", RUN_ID]
    combined_df = valid_df.select(key_cols).union(quarantine_df.select(key_cols))
    assert rows(combined_df) == rows(read_bronze(lake, CITATIONS), *key_cols)
    assert dict(valid_df.dtypes)["fine_amount"] == "decimal(10,2)"
    assert quarantine_df.drop("reasons").schema == CITATIONS.bronze_schema


def test_incremental_upserts_match_single_batch_upsert(spark, lake):
    history = make_raw_df(
        spark,
        CITATIONS,
        *({"ticket_number": number, "make": "A"} for number in ("1", "2", None)),
        {"ticket_number": "1", "make": None, RUN_ID: SECOND_RUN},
        *(
            {"ticket_number": "1", "make": make, RUN_ID: THIRD_RUN}
            for make in (None, "B", "A")
        ),
    )
    for run in (FIRST_RUN, SECOND_RUN, THIRD_RUN, THIRD_RUN, FIRST_RUN):
        incremental_df = upsert.upsert_runs(lake, history.filter(col(RUN_ID) == run))
    assert rows(incremental_df) == rows(
        upsert.upsert_runs(Lake.scratch(spark), history)
    )
    assert rows(
        incremental_df,
        "ticket_number",
        "make",
        "first_run_id",
        "last_run_id",
        "revisions",
    ) == [
        ("1", "A", FIRST_RUN, THIRD_RUN, 2),
        ("2", "A", FIRST_RUN, FIRST_RUN, 0),
    ]
    assert spark.read.parquet(lake.quarantine(upsert.UNNUMBERED_TABLE)).count() == 1


def test_upsert_merges_reingested_and_late_runs_without_rewriting_files(spark, lake):
    def merge(run, **makes):
        records = (
            {"ticket_number": number, "make": make} for number, make in makes.items()
        )
        return upsert.upsert_runs(
            lake, make_raw_df(spark, CITATIONS, *records, run=run)
        )

    merge(SECOND_RUN, a="FORD")
    rows_path = f"{upsert.CurrentCitations(lake).path}/rows"
    mtimes_before = get_parquet_mtimes(rows_path)
    merge(SECOND_RUN, a="FORD", b="KIA")
    merged_df = merge(FIRST_RUN, a="FROD", c="BMW")
    assert rows(
        merged_df, "ticket_number", "make", "first_run_id", "last_run_id", "revisions"
    ) == [
        ("a", "FORD", FIRST_RUN, SECOND_RUN, 1),
        ("b", "KIA", SECOND_RUN, SECOND_RUN, 0),
        ("c", "BMW", FIRST_RUN, FIRST_RUN, 0),
    ]
    assert (
        mtimes_before and mtimes_before.items() < get_parquet_mtimes(rows_path).items()
    )


def test_initial_upsert_writes_full_rows_only_once(spark, lake, monkeypatch):
    original_writer = files.table_writer
    row_counts = []

    def counting_writer(df):
        row_counts.append(df.count() if "make" in df.columns else 0)
        return original_writer(df)

    monkeypatch.setattr(files, "table_writer", counting_writer)
    runs = (FIRST_RUN, SECOND_RUN)
    records = (
        {"ticket_number": str(i), RUN_ID: run} for i in range(50) for run in runs
    )
    assert (
        upsert.upsert_runs(lake, make_raw_df(spark, CITATIONS, *records)).count() == 50
    )
    assert sum(row_counts) == 50


def test_upsert_with_broadcast_disabled_and_bucket_split_across_tasks(
    spark, lake, monkeypatch
):
    def merge(run, *tickets):
        records = ({"ticket_number": number, "make": make} for number, make in tickets)
        return upsert.upsert_runs(
            lake, make_raw_df(spark, CITATIONS, *records, run=run)
        )

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(upsert, "ROWS_PER_TASK", 2)
    merge(SECOND_RUN, ("11", "B"), ("11", "A"), ("12", "A"), ("13", "A"))
    merge(THIRD_RUN, ("12", None), ("12", None), ("13", "A"))
    merged_df = merge(FIRST_RUN, ("11", "C"), ("14", "D"))
    assert rows(merged_df, "ticket_number", "make", "revisions") == [
        ("11", "A", 1),
        ("12", None, 1),
        ("13", "A", 0),
        ("14", "D", 0),
    ]


def test_later_inventory_address_overrides_citation_address_even_if_null(spark, lake):
    def merge(citation_addresses, inventory_addresses):
        latlng = '{"latitude": 1, "longitude": 2}'
        citations = (
            {"loc_lat": "1.0", "loc_long": "2", "location": address}
            for address in citation_addresses
        )
        spaces = (
            {"latlng": latlng, "blockface": address} for address in inventory_addresses
        )
        merged_df = location_merge.merge_locations(
            lake,
            make_staged_df(spark, CITATIONS, *citations),
            make_staged_df(spark, INVENTORY, *spaces),
        )
        return rows(merged_df, "address_number_street", "source_origin", "change")

    assert merge(["B", "A"], []) == [("A", "citation", "inserted")]
    assert merge([], [None]) == [("UNKNOWN ADDRESS", "policy", "updated")]
    assert merge(["0"], ["Z"]) == [("Z", "policy", "updated")]
    assert merge(["0"], ["Z"]) == [("Z", "policy", "unchanged")]


def test_location_keys_match_across_facts_and_dimensions(spark):
    citations = make_staged_df(
        spark, CITATIONS, {"loc_lat": "34.038266795", "loc_long": "-118.29959251"}
    )
    latlng = '{"longitude": -118.29959251, "latitude": "34.0382668"}'
    inventory = make_staged_df(spark, INVENTORY, {"spaceid": "A", "latlng": latlng})
    locations = dimensions.dim_location(citations, inventory)
    for df in (locations, fact_citation(citations), dimensions.dim_meter(inventory)):
        assert values(df, "location_key") == ["f460692fa6173375cda686feb2a9c268"]


@pytest.mark.parametrize("is_scratch", [True, False])
def test_only_changed_month_partitions_are_rewritten(spark, lake, is_scratch):
    lake = Lake.scratch(spark) if is_scratch else lake

    def refresh_fact(*fines):
        records = (
            {"issue_date": f"2023-{month}-01", "fine_amount": fine}
            for month, fine in fines
        )
        return monthly_fact.refresh_months(
            lake, fact_citation(make_typed_df(spark, CITATIONS, *records))
        )

    refresh_fact(("01", "1"), ("02", "2"), ("03", "3"))
    january_path = f"{lake.warehouse(monthly_fact.MONTHLY_FACT)}/issue_month=2023-01"
    mtimes_before = get_parquet_mtimes(january_path)
    assert rows(refresh_fact(("01", "1"), ("01", "1"), ("02", "5"), ("13", None))) == [
        ("2023-01", "untouched", 1, 1, Decimal("1.00")),
        ("2023-02", "rewritten", 1, 1, Decimal("5.00")),
        ("2023-03", "dropped", 1, 0, None),
        ("unknown", "added", 0, 1, None),
    ]
    assert mtimes_before and get_parquet_mtimes(january_path) == mtimes_before
    fact_df = Catalog(lake).read(monthly_fact.MONTHLY_FACT)
    assert values(fact_df, "fine_amount") == [Decimal("1.00"), Decimal("5.00"), None]

    spark.sql(f"DROP TABLE {lake.namespace}.{monthly_fact.MONTHLY_FACT}")
    report_after_drop = refresh_fact(
        ("01", "1"), ("02", "5"), ("03", "4"), ("13", None)
    )
    assert rows(report_after_drop.filter("action <> 'untouched'")) == [
        ("2023-03", "added", 0, 1, Decimal("4.00"))
    ]
