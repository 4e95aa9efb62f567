"""Trial runs of the batch jobs on a directory of raw tables and captured feeds.

Each query populates a scratch lake and reports on its contents.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from curbline.datasets import (
    CITATIONS,
    DATASETS,
    INVENTORY,
    LOAD_KIND,
    OCCUPANCY,
    RUN_ID,
    Dataset,
)
from curbline.functions import clock
from curbline.models.events import sensor_events
from curbline.models.facts import fact_citation
from curbline.models.silver import clean, read_typed
from curbline.models.staging import read_staged
from curbline.models.star import GOLD_TABLES, read_star
from curbline.operators.frames import (
    count_non_nulls,
    count_rows_by_table,
    create_small_df,
    union_tagged,
)
from curbline.plans import compaction, daily, ingest, layers, monthly_fact, upsert
from curbline.plans.location_merge import merge_locations
from curbline.plans.refresh import refresh, refresh_selected, store_gold
from curbline.plans.retention import expire_runs
from curbline.quality.audits import summarize_cleaning
from curbline.session import run_concurrently
from curbline.sources import bronze, crawler
from curbline.sources.bronze import read_bronze, read_raw
from curbline.sources.feeds import build_captured_sources, read_captured_exports
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake

RUN_TIME = datetime(2023, 3, 16, 6)
MERGE_FROM = datetime(2023, 3, 1)


def ingest_daily(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily extract, and count the non-null values loaded into each declared column."""
    lake = Lake.scratch(spark)
    ingest.ingest_all(lake, build_captured_sources(spark, data_dir), started_at)
    catalog = Catalog(lake)
    counts = {
        dataset.name: count_non_nulls(catalog.read(dataset.name), dataset.columns)
        for dataset in DATASETS
    }
    run_id = lit(clock.make_run_id(started_at)).alias(RUN_ID)
    return union_tagged(counts, "dataset").select(
        "dataset", "column_name", run_id, "row_count", "filled_count"
    )


def ingest_citations_paged(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_TIME
) -> DataFrame:
    """Extract the citations issued since 2021 page by page, and read them back from bronze."""
    lake = Lake.scratch(spark)
    source = build_captured_sources(spark, data_dir, [CITATIONS])[CITATIONS]
    ingest.extract(lake, CITATIONS, source, started_at)
    return read_bronze(lake, CITATIONS)


def catalog_crawl(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the feeds unfiltered, and report schema drift from the declared columns."""
    lake = Lake.scratch(spark)
    sources = build_captured_sources(spark, data_dir)
    options = ingest.ExtractOptions(citations_since=None, fold_case=True)
    run_concurrently(
        spark,
        lambda dataset: ingest.extract(
            lake, dataset, sources[dataset], started_at, options
        ),
        DATASETS,
    )
    return crawler.crawl_report(Catalog(lake))


def crawl_imported_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw tables into a lake with an empty catalog, and report what a crawl registers."""
    return crawler.crawl_report(Catalog(_create_imported_lake(spark, data_dir)))


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw tables, and report row and file counts per run, with totals."""
    return bronze.build_load_report(_create_imported_lake(spark, data_dir))


def bronze_expire_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Apply 30-day retention to a copy of the raw tables, and report kept and expired runs."""
    lake = _create_imported_lake(spark, data_dir)
    counts_before = bronze.count_rows_by_run(lake).collect()
    expired_runs = expire_runs(lake, as_of)
    runs_df = create_small_df(
        spark,
        [
            (name, run_id, "expired" if run_id in expired_runs[name] else "kept", n)
            for name, run_id, n in counts_before
        ],
        "dataset string, run_id string, action string, rows_before bigint",
    )
    counts_after_df = bronze.count_rows_by_run(lake).withColumnRenamed(
        "row_count", "rows_after"
    )
    return runs_df.join(counts_after_df, ["dataset", RUN_ID], "left").fillna(
        0, "rows_after"
    )


def export_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each occupancy export as a snapshot, and count its ``landed`` and ``rejected`` lines."""
    lake = Lake.scratch(spark)
    ingest.ingest_exports(lake, read_captured_exports(spark, data_dir))
    lines_by_outcome = {
        "landed": read_bronze(lake, OCCUPANCY),
        "rejected": ingest.read_rejected_lines(lake),
    }
    grouped_lines = union_tagged(lines_by_outcome, "outcome").groupBy(RUN_ID, "outcome")
    return grouped_lines.agg(count("*").alias("row_count"))


def clean_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all datasets twice, and compare silver with bronze for row counts and lost values."""
    lake = Lake.scratch(spark, data_dir)
    layers.clean_all(lake)
    summaries = {
        dataset.name: summarize_cleaning(dataset, read_bronze(lake, dataset), silver_df)
        for dataset, silver_df in layers.clean_all(lake).items()
    }
    return union_tagged(summaries, "dataset")


def silver_of_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all inventory runs to silver, then overwrite the table with only the latest run."""
    lake = Lake.scratch(spark, data_dir)
    layers.write_silver(lake, INVENTORY)
    return layers.write_silver(lake, INVENTORY, latest_only=True)


def silver_occupancy_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean paginated extracts and CSV snapshots together; count each event's rows by source."""
    lake = Lake.scratch(spark)
    bronze.land_runs(lake, OCCUPANCY, read_raw(spark, data_dir, OCCUPANCY))
    ingest.ingest_exports(lake, read_captured_exports(spark, data_dir))
    cleaned_df = clean(OCCUPANCY, read_bronze(lake, OCCUPANCY, LOAD_KIND))
    silver_df = layers.get_silver_table(lake, OCCUPANCY).write(cleaned_df)

    is_csv = col(LOAD_KIND) == bronze.EXPORT
    events_df = sensor_events(silver_df, "occupancystate", LOAD_KIND, RUN_ID)
    return events_df.groupBy(*OCCUPANCY.columns).agg(
        count_if(~is_csv).alias("paged_rows"),
        count_if(is_csv).alias("csv_rows"),
        F.min(RUN_ID).alias("first_run_id"),
    )


def staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the staging tables, and list each column's type and non-null count."""
    lake = Lake.scratch(spark, data_dir)
    layers.clean_all(lake)
    column_stats = {
        layers.staging_table(dataset): count_non_nulls(view_df, dataset.columns)
        for dataset, view_df in layers.stage_all(lake).items()
    }
    return union_tagged(column_stats, "table_name")


def staging_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the silver rows of all runs into staging, and summarise the tables."""
    lake = Lake.scratch(spark, data_dir)
    layers.clean_all(lake)
    return layers.summarize_staging(layers.stage_all(lake))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from bronze, and count the stored rows of each table."""
    lake = Lake.scratch(spark, data_dir)
    refresh(lake)
    catalog = Catalog(lake)
    tables_by_layer = {
        "silver": {
            dataset.name: layers.read_silver(lake, dataset) for dataset in DATASETS
        },
        "staging": {
            name: catalog.read(name) for name in map(layers.staging_table, DATASETS)
        },
        "gold": _read_gold_tables(catalog),
    }
    return union_tagged(
        {
            layer: count_rows_by_table(tables)
            for layer, tables in tables_by_layer.items()
        },
        "layer",
    )


def portal_to_dashboard(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline on a lake seeded with the earlier runs, and return the dashboard."""
    lake = _create_imported_lake(spark, data_dir)
    return daily.run_daily(lake, build_captured_sources(spark, data_dir), started_at)


def compact_silver_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by run, compact it in time order, and report each day's files."""
    lake = Lake.scratch(spark)

    def compact_dataset(dataset: Dataset) -> tuple[str, DataFrame]:
        layers.get_silver_table(lake, dataset).write(
            read_typed(spark, data_dir, dataset), RUN_ID
        )
        compaction.compact_silver(lake, dataset)
        return dataset.name, compaction.get_file_layout_by_day(lake, dataset)

    return union_tagged(
        dict(run_concurrently(spark, compact_dataset, compaction.TIME_COLUMNS)),
        "dataset",
    )


def refresh_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only a full warehouse's fact tables from the latest run, and compare row counts."""
    fact_names = ("fact_citation", "fact_occupancy")
    catalog = Catalog(Lake.scratch(spark, data_dir))
    store_gold(catalog.lake, read_star(spark, data_dir))
    counts_before = count_rows_by_table(_read_gold_tables(catalog)).collect()
    counts_before_df = create_small_df(
        spark, counts_before, "table_name string, rows_before bigint"
    )

    refresh_selected(catalog.lake, fact_names, latest_only=True)
    return counts_before_df.join(
        count_rows_by_table(_read_gold_tables(catalog)), "table_name"
    ).select(
        "table_name",
        col("table_name").isin(*fact_names).alias("rebuilt"),
        "rows_before",
        col("row_count").alias("rows_after"),
    )


def upsert_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier citation runs, then the last run twice, and return one row per ticket."""
    lake = Lake.scratch(spark)
    raw_df = read_raw(spark, data_dir, CITATIONS)
    _, last_run_id = bronze.get_run_id_range(raw_df)
    upsert.upsert_runs(lake, raw_df.filter(col(RUN_ID) < last_run_id))
    upsert.upsert_runs(lake, raw_df.filter(col(RUN_ID) == last_run_id))
    replayed_df = upsert.upsert_runs(lake, raw_df.filter(col(RUN_ID) == last_run_id))
    output_cols = [
        "ticket_number",
        "issue_date",
        "meter_id",
        "make",
        "location",
        "fine_amount",
    ]
    return clean(CITATIONS, replayed_df).select(
        *output_cols, "first_run_id", "last_run_id", "revisions"
    )


def merge_dim_location(
    spark: SparkSession, data_dir: str, since: datetime = MERGE_FROM
) -> DataFrame:
    """Load locations from the runs before ``since``, upsert the rest, and report the changes."""
    lake = Lake.scratch(spark)
    citations_df, inventory_df = (
        read_staged(spark, data_dir, dataset) for dataset in (CITATIONS, INVENTORY)
    )
    is_before_cutoff = col(RUN_ID) < clock.make_run_id(since)
    merge_locations(
        lake,
        citations_df.filter(is_before_cutoff),
        inventory_df.filter(is_before_cutoff),
    )
    return merge_locations(
        lake,
        citations_df.filter(~is_before_cutoff),
        inventory_df.filter(~is_before_cutoff),
    )


def fact_citation_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly fact from the first run, refresh it from the last, and report by month."""
    lake = Lake.scratch(spark)
    citations_df = read_typed(spark, data_dir, CITATIONS)
    first_df, last_df = (
        citations_df.filter(col(RUN_ID) == run_id)
        for run_id in bronze.get_run_id_range(citations_df)
    )
    monthly_fact.refresh_months(lake, fact_citation(first_df))
    return monthly_fact.refresh_months(lake, fact_citation(last_df))


def _create_imported_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    bronze.import_raw_tables(lake, data_dir)
    return lake


def _read_gold_tables(catalog: Catalog) -> Mapping[str, DataFrame]:
    return {name: catalog.read(name) for name in GOLD_TABLES}
