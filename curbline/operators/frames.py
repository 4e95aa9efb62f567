"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.functions.columns import ColumnOrName, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name and deduplicate the result."""
    return union_all(dfs).distinct()


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames, prepending each row's source name as ``tag_column``."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def select_without_inlining(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select expensive expressions without re-evaluating them in downstream filters or joins.

    Predicate pushdown inlines an expression into every filter that references it, which can parse
    the same value several times. Wrapping the projection in a generator blocks the pushdown.
    """
    selected_df = df.select(*columns)
    return selected_df.select(inline(array(F.struct("*"))))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a job summary."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a one-row DataFrame of literals, e.g. to represent an empty group in a union."""
    return spark.range(1, numPartitions=1).select(
        *(lit(v).alias(n) for n, v in values.items())
    )


def create_date_range(
    spark: SparkSession, start: date, end: date, name: str
) -> DataFrame:
    """Create one row per date from ``start`` to ``end`` inclusive, in the column ``name``."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(name))


def count_rows_by_table(
    dfs: Mapping[str, DataFrame], tag_column: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each named table, including empty tables."""
    row_count = count("*").alias("row_count")
    return union_tagged(
        {name: df.agg(row_count) for name, df in dfs.items()}, tag_column
    )


def count_non_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's name, data type, row count and non-null count (``filled_count``)."""

    def summarize_column(name: str) -> Column:
        return F.struct(
            lit(name).alias("column_name"),
            lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count(quoted(name)).alias("filled_count"),
        )

    summary_df = df.agg(array(*map(summarize_column, columns)).alias("summaries"))
    return summary_df.select(inline("summaries"))
