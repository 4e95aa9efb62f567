"""Global and per-key top-k operators."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_last,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def asc_nulls_last_order(*columns: str) -> list[Column]:
    """Return the library's standard tie-break order: ascending by each column, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def row_sort_key(*columns: str) -> Column:
    """Build a struct that sorts like :func:`asc_nulls_last_order`, for use with ``min``."""
    pairs = ((col(name).isNull().alias(f"{name}_is_null"), name) for name in columns)
    return struct(*chain.from_iterable(pairs))


def top_k(df: DataFrame, measure: str, k: int, tiebreak: str) -> DataFrame:
    """Return the top ``k`` rows by descending ``measure``. Each task keeps only its local top k."""
    return df.orderBy(desc_nulls_last(measure), *asc_nulls_last_order(tiebreak)).limit(
        k
    )


def numbered_top_k(df: DataFrame, measure: str, k: int, tiebreak: str) -> DataFrame:
    """Return :func:`top_k` with a 1-based ``position`` column prepended."""
    value = col(measure)
    entry = struct(
        value.isNull(), -value, row_sort_key(tiebreak), struct("*").alias("row")
    )
    entries_df = top_k(df, measure, k, tiebreak).select(entry.alias("entry"))
    collected_df = entries_df.agg(sort_array(collect_list("entry")).alias("entries"))
    ranked_df = collected_df.select(posexplode("entries").alias("index", "entry"))
    return ranked_df.select((col("index") + 1).alias("position"), "entry.row.*")


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``rank_column``.

    Spark applies the limit map-side before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``k`` rows per key regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= k
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def min_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum row per key, comparing non-key columns in schema order, nulls last."""
    non_key_columns = [name for name in df.columns if name not in keys]
    return first_per_key(df, keys, asc_nulls_last_order(*non_key_columns))
