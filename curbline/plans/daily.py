"""The end-to-end daily pipeline, from portal ingestion to the dashboard."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.analytics import reports
from curbline.datasets import Dataset
from curbline.operators.frames import count_rows_by_table, union_tagged
from curbline.plans import ingest
from curbline.plans.refresh import read_gold, refresh
from curbline.plans.retention import RETENTION_DAYS, expire_runs
from curbline.sources.portal import PagedSource
from curbline.storage.lake import Lake


def run_daily(
    lake: Lake,
    sources: Mapping[Dataset, PagedSource],
    started_at: datetime,
    options: ingest.ExtractOptions = ingest.DEFAULT_OPTIONS,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Extract, expire old runs, rebuild every layer, and return the :func:`build_dashboard` result.

    A failed step raises and stops the pipeline. Rerunning with the same ``started_at`` is
    idempotent: it overwrites that run and produces the same results.
    """
    ingest.ingest_all(lake, sources, started_at, options)
    expire_runs(lake, started_at, retention_days)
    refresh(lake)
    return build_dashboard(lake)


def build_dashboard(lake: Lake) -> DataFrame:
    """Return gold table row counts and both reports as ``section``, ``item`` and ``total``."""
    gold_tables = read_gold(lake)
    sections = {
        "gold": count_rows_by_table(gold_tables),
        "top_makes": reports.top_makes(
            gold_tables["fact_citation"], gold_tables["dim_vehicle"]
        ),
        "daily_volume": reports.daily_volume(gold_tables["fact_citation"]),
    }
    return union_tagged(
        {name: _to_dashboard_items(df) for name, df in sections.items()}, "section"
    )


def _to_dashboard_items(report_df: DataFrame) -> DataFrame:
    return report_df.toDF("item", "total").withColumn(
        "item", col("item").cast("string")
    )
