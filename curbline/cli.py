"""The command line: one command for each job, to be started by hand or by any scheduler."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from curbline.analytics import reports
from curbline.datasets import CITATIONS, DATASETS, INVENTORY, OCCUPANCY, RUN_ID, Dataset
from curbline.models.facts import fact_citation
from curbline.models.silver import clean
from curbline.models.staging import stage
from curbline.models.star import GOLD_TABLES, denormalize_citations
from curbline.plans import ingest, layers, relational, retention, upsert
from curbline.plans.compaction import ROWS_PER_FILE, TIME_COLUMNS, compact_silver
from curbline.plans.daily import run_daily
from curbline.plans.incremental_ingest import (
    backfill_citations,
    load_new_citations,
    read_loaded_citations,
)
from curbline.plans.location_merge import merge_locations
from curbline.plans.monthly_fact import ISSUE_MONTH, refresh_months
from curbline.plans.refresh import (
    build_models,
    build_report,
    read_gold,
    refresh,
    refresh_selected,
)
from curbline.quality.file_check import check_citation_files
from curbline.quality.validation import validate_bronze
from curbline.queries import get_all_queries
from curbline.session import build_session
from curbline.sources import bronze, crawler
from curbline.sources.csv_exports import read_export_file
from curbline.sources.database import Database
from curbline.sources.feeds import build_captured_sources
from curbline.sources.portal import PAGE_SIZE, HttpSource, PagedSource
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from curbline.streaming import citations, sensors, turnover, vacating

TOKEN_ENV_VAR = "CURBLINE_APP_TOKEN"
PASSWORD_ENV_VAR = "CURBLINE_DATABASE_PASSWORD"

Command = Callable[[Lake, argparse.Namespace], DataFrame | None]

_DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or store its result if it has one."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    lake = Lake(build_session(args.master), args.lake, args.namespace, args.bronze)
    try:
        result = args.command(lake, args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"curbline: {error}") from error
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=40)


def _daily(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Extract the datasets, expire old runs, rebuild every layer and show the dashboard."""
    sources = _build_sources(lake, args, DATASETS)
    return run_daily(
        lake, sources, args.run_time, _build_extract_options(args), args.keep_days
    )


def _ingest(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Extract the datasets page by page as one bronze run, and update the catalog."""
    sources = _build_sources(lake, args, DATASETS)
    ingest.ingest_all(lake, sources, args.run_time, _build_extract_options(args))
    return bronze.build_load_report(lake, list(sources)).orderBy(
        desc(RUN_ID), "dataset"
    )


def _ingest_history(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show how often each run tried each dataset, and with what outcome."""
    return ingest.ingest_outcomes(lake).orderBy(desc(RUN_ID), "dataset")


def _ingest_new(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Extract only the citations added since the last such load, or all with --backfill."""
    source = _build_sources(lake, args, [CITATIONS])[CITATIONS]
    load = backfill_citations if args.backfill else load_new_citations
    options = _build_extract_options(args)
    ingest.run_with_retries(
        lambda _: load(lake, source, args.run_time, options), options
    )
    return read_loaded_citations(lake).groupBy("load_kind").count()


def _ingest_exports(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land the occupancy CSV exports in FOLDER/run_id=<stamp>/, and show the rejected lines."""
    ingest.ingest_export_files(lake, args.folder)
    return ingest.read_rejected_lines(lake)


def _import_tables(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land the runs of raw tables that were extracted elsewhere."""
    bronze.import_raw_tables(lake, args.folder)
    return bronze.build_load_report(lake).orderBy(RUN_ID, "dataset")


def _import_files(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Land the files in FOLDER/<dataset>/ that carry their run only in their name."""
    bronze.import_timestamped_files(lake, args.folder, args.unstamped_run)
    return bronze.build_load_report(lake).orderBy(RUN_ID, "dataset")


def _load_records(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Replace a dataset's table in a relational database by the portal's records."""
    dataset = _DATASETS_BY_NAME[args.dataset]
    source = _build_sources(lake, args, [dataset], recent_only=False)[dataset]
    pages = source.pages(lake.spark, args.page_size, args.readers)
    relational.load_records(_build_database(args), dataset, pages)
    return _build_database(args).read_table(lake.spark, dataset.name)


def _load_export(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Replace the occupancy table in a relational database by a CSV export."""
    relational.load_export(
        _build_database(args), read_export_file(lake.spark, args.file)
    )
    return _build_database(args).read_table(lake.spark, OCCUPANCY.name)


def _crawl(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Register the bronze runs and any new columns in the catalog."""
    return crawler.crawl_report(Catalog(lake))


def _expire(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Expire old bronze runs, and show those that are left."""
    retention.expire_runs(lake, args.as_of, args.keep_days)
    return bronze.count_rows_by_run(lake).orderBy(RUN_ID, "dataset")


def _validate(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Split the raw citations into accepted rows and a quarantine, and count the reasons."""
    _, quarantine = validate_bronze(lake)
    return quarantine.groupBy("reasons").count()


def _check_files(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Read JSON-lines files of citations, and set the malformed lines aside in a new folder."""
    return check_citation_files(lake.spark, args.folder, args.quarantine)


def _clean(lake: Lake, args: argparse.Namespace) -> None:
    """Replace the silver tables."""
    layers.clean_all(lake, latest_only=args.latest_only)


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Rewrite a silver table as few files in time order."""
    compact_silver(lake, _DATASETS_BY_NAME[args.dataset], args.rows_per_file)


def _stage(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Load the staging tables from silver and publish their views."""
    return layers.summarize_staging(layers.stage_all(lake))


def _refresh(lake: Lake, args: argparse.Namespace) -> DataFrame | None:
    """Rebuild silver, staging and gold from bronze, or only selected gold tables."""
    if args.select:
        refresh_selected(lake, args.select, args.latest_only)
    else:
        refresh(lake, args.latest_only, args.build_id)
    return build_report(lake, args.build_id) if args.build_id else None


def _build(lake: Lake, args: argparse.Namespace) -> None:
    """Build all gold tables, or only selected ones, from the stored staging tables."""
    build_models(lake, args.select)


def _restore(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Go back to a table's previous version, or to a given one."""
    return Catalog(lake).restore(args.table, args.version).groupBy().count()


def _widen(lake: Lake, args: argparse.Namespace) -> None:
    """Replace the table citation_wide from the stored gold tables."""
    Catalog(lake).replace("citation_wide", denormalize_citations(read_gold(lake)))


def _upsert(lake: Lake, args: argparse.Namespace) -> None:
    """Merge the new citation runs into the table of current tickets."""
    upsert.upsert_runs(lake, bronze.read_bronze(lake, CITATIONS))


def _merge_locations(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Merge the runs from --since on into the stored locations, and count the changes."""
    new_rows = (
        stage(
            each,
            clean(
                each, bronze.read_bronze(lake, each).filter(col(RUN_ID) >= args.since)
            ),
        )
        for each in (CITATIONS, INVENTORY)
    )
    return merge_locations(lake, *new_rows).groupBy("change").count()


def _refresh_months(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Bring the month-partitioned fact to the latest run, rewriting only months that differ."""
    latest = layers.clean_runs(lake, CITATIONS, latest_only=True)
    return refresh_months(lake, fact_citation(latest)).orderBy(ISSUE_MONTH)


_STREAMS: dict[str, Callable[[Lake], DataFrame]] = {
    "silver-citations": lambda lake: citations.append_silver(lake, CITATIONS),
    "daily-volume": citations.update_daily_volume,
    "sensor-events": sensors.update_event_log,
    "space-status": sensors.update_space_status,
    "block-turnover": lambda lake: turnover.update_block_turnover(
        lake, bronze.read_bronze(lake, INVENTORY)
    ),
    "ticket-vacancies": vacating.update_ticket_vacancies,
}


def _stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Let a stream catch up with the bronze files, and show its table."""
    return _STREAMS[args.name](lake)


def _report(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Answer a dashboard question from the stored gold tables."""
    report, tables = reports.DASHBOARD_REPORTS[args.name]
    return report(*read_gold(lake, *tables).values())


def _query(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on the raw tables."""
    return get_all_queries()[args.name](lake.spark, lake.bronze_folder)


def _build_sources(
    lake: Lake,
    args: argparse.Namespace,
    datasets: Sequence[Dataset],
    recent_only: bool = True,
) -> dict[Dataset, PagedSource]:
    if args.captured:
        return build_captured_sources(lake.spark, args.captured, datasets)
    urls = dict(args.endpoint)
    wanted = [dataset for dataset in datasets if dataset.name in urls]
    if len(wanted) < len(urls):
        raise ValueError(
            f"--endpoint takes {' or '.join(each.name for each in datasets)} here"
        )
    recent = (
        f"issue_date >= '{ingest.CITATIONS_SINCE}T00:00:00'" if recent_only else None
    )
    token = os.environ.get(TOKEN_ENV_VAR)
    return {
        dataset: HttpSource(
            urls[dataset.name], token, recent if dataset == CITATIONS else None
        )
        for dataset in wanted
    }


def _build_extract_options(args: argparse.Namespace) -> ingest.ExtractOptions:
    retry = {
        "retries": args.retries,
        "retry_delay": timedelta(seconds=args.retry_delay),
    }
    return ingest.ExtractOptions(
        args.page_size, args.readers, args.rows_per_file, **retry
    )


def _build_database(args: argparse.Namespace) -> Database:
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        args.jdbc_url, {name: value for name, value in login.items() if value}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lake's folder")
    parser.add_argument(
        "--bronze", help="read raw tables from this folder instead of the lake"
    )
    parser.add_argument(
        "--namespace", default="parking", help="the lake's catalog namespace"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--output", help="store the result in this new Parquet folder")
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        text = command.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    time = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "ISO time, UTC",
    }
    portal = argparse.ArgumentParser(add_help=False)
    source = portal.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--endpoint", nargs=2, action="append", metavar=("DATASET", "URL")
    )
    source.add_argument(
        "--captured", metavar="FOLDER", help="replay the feeds captured here"
    )
    portal.add_argument("--page-size", type=int, default=PAGE_SIZE)
    portal.add_argument(
        "--readers", type=int, default=4, help="how many pages to fetch at once"
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument("--run-time", **time)
    landing.add_argument("--rows-per-file", type=int, default=bronze.ROWS_PER_FILE)
    landing.add_argument(
        "--retries", type=int, default=1, help="for each failed dataset"
    )
    landing.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    keeping = argparse.ArgumentParser(add_help=False)
    keeping.add_argument("--keep-days", type=int, default=retention.RETENTION_DAYS)
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument("--jdbc-url", required=True)
    database.add_argument(
        "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
    )
    runs = argparse.ArgumentParser(add_help=False)
    runs.add_argument(
        "--latest-only", action="store_true", help="read only the latest run"
    )

    add(_daily, portal, landing, keeping)
    add(_ingest, portal, landing)
    add(_ingest_history)
    add(_ingest_new, portal, landing).add_argument("--backfill", action="store_true")
    add(_ingest_exports).add_argument("folder")
    add(_import_tables).add_argument("folder")
    import_files = add(_import_files)
    import_files.add_argument("folder")
    import_files.add_argument(
        "--unstamped-run", required=True, help="for files without a stamp"
    )
    add(_load_records, portal, database).add_argument(
        "dataset", choices=_DATASETS_BY_NAME
    )
    add(_load_export, database).add_argument("file")
    add(_crawl)
    add(_expire, keeping).add_argument("--as-of", **time)
    add(_validate)
    check_files = add(_check_files)
    check_files.add_argument("folder")
    check_files.add_argument("quarantine")
    add(_clean, runs)
    compact = add(_compact)
    compact.add_argument("dataset", choices=[dataset.name for dataset in TIME_COLUMNS])
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add(_stage)
    add(_build).add_argument(
        "--select", nargs="+", choices=GOLD_TABLES, default=GOLD_TABLES
    )
    restore = add(_restore)
    restore.add_argument("table", help="such as silver_citations or fact_citation")
    restore.add_argument("--version", type=int)
    rebuild = add(_refresh, runs).add_mutually_exclusive_group()
    rebuild.add_argument("--select", nargs="+", choices=GOLD_TABLES)
    rebuild.add_argument(
        "--build-id", help="run again with the same id to resume after a failure"
    )
    add(_widen)
    add(_upsert)
    add(_merge_locations).add_argument("--since", default="", metavar="RUN_ID")
    add(_refresh_months)
    add(_stream).add_argument("name", choices=_STREAMS)
    add(_report).add_argument("name", choices=reports.DASHBOARD_REPORTS)
    query = add(_query)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {each.__doc__}" for name, each in get_all_queries().items()
    )
    return parser
