"""Maintain a month-partitioned citation fact table, overwriting only the changed partitions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, count_if, when

from curbline.functions import clock
from curbline.functions.keys import fingerprint
from curbline.functions.measures import total_fines
from curbline.operators.frames import create_small_df, union_tagged
from curbline.storage import files
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake
from curbline.storage.workspace import materialized

MONTHLY_FACT = "fact_citation_by_month"
ISSUE_MONTH = "issue_month"


def refresh_months(lake: Lake, fact_df: DataFrame) -> DataFrame:
    """Sync the month-partitioned citation fact table with the deduplicated rows of ``fact_df``.

    Only changed months are written, and months with no rows are dropped. Returns each month's
    ``action``, its row counts before and after, and its total fines after the refresh.
    """
    catalog = Catalog(lake)
    monthly_df = fact_df.distinct().withColumn(
        ISSUE_MONTH, clock.format_year_month("date_key")
    )
    with materialized(monthly_df) as source_df:
        actions_df = _replace_changed_months(catalog, source_df)
    aggregations = [count("*").alias("rows_after"), total_fines().alias("fines_after")]
    totals_df = catalog.read(MONTHLY_FACT).groupBy(ISSUE_MONTH).agg(*aggregations)
    return actions_df.join(totals_df, ISSUE_MONTH, "left").fillna(0, "rows_after")


def _replace_changed_months(catalog: Catalog, source_df: DataFrame) -> DataFrame:
    lake = catalog.lake
    path = lake.warehouse(MONTHLY_FACT)
    catalog.create(MONTHLY_FACT, source_df.schema, path, ISSUE_MONTH)
    catalog.add_partitions(
        MONTHLY_FACT, _partition_specs(lake.partitions(path, ISSUE_MONTH))
    )

    comparison_df = _compare_months(catalog.read(MONTHLY_FACT), source_df)
    month_actions = comparison_df.collect()
    if months_to_write := [
        month for month, action, _ in month_actions if action in ("added", "rewritten")
    ]:
        files.replace_partitions(
            source_df.filter(col(ISSUE_MONTH).isin(months_to_write)), ISSUE_MONTH, path
        )
        catalog.add_partitions(MONTHLY_FACT, _partition_specs(months_to_write))
    months_to_drop = [
        month for month, action, _ in month_actions if action == "dropped"
    ]
    catalog.drop_partitions(MONTHLY_FACT, _partition_specs(months_to_drop))
    for month in months_to_drop:
        lake.release(f"{path}/{ISSUE_MONTH}={month}")
    return create_small_df(lake.spark, month_actions, comparison_df.schema)


def _partition_specs(months: Iterable[str]) -> list[dict[str, str]]:
    return [{ISSUE_MONTH: month} for month in months]


def _compare_months(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Compare two deduplicated DataFrames month by month, without shuffling their rows.

    Row fingerprints are aggregated with XOR, so a row present on both sides cancels out.
    """
    combined_df = union_tagged({"stored": target_df, "wanted": source_df}, "side")
    is_source = col("side") == "wanted"
    target_count = count_if(~is_source)
    source_count = count_if(is_source)
    xor_high, xor_low = map(bit_xor, fingerprint(*source_df.columns).values())
    action = (
        when(target_count == 0, "added")
        .when(source_count == 0, "dropped")
        .when(
            (target_count == source_count) & (xor_high == 0) & (xor_low == 0),
            "untouched",
        )
        .otherwise("rewritten")
    )
    return combined_df.groupBy(ISSUE_MONTH).agg(
        action.alias("action"), target_count.alias("rows_before")
    )
