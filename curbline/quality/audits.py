"""Audits of raw tables, data cleaning and the star schema's referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from curbline.datasets import RUN_ID, Dataset
from curbline.functions import clock
from curbline.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from curbline.functions.text import is_blank
from curbline.models.silver import CONVERSIONS
from curbline.operators.frames import (
    create_single_row_df,
    select_without_inlining,
    union_all,
    union_tagged,
)

# Foreign key columns of each gold table: ``x_key`` references ``dim_x``.
FOREIGN_KEYS = {
    "fact_citation": (
        "date_key",
        "agency_key",
        "meter_key",
        "time_of_day_key",
        "violation_key",
        "location_key",
        "vehicle_key",
    ),
    "fact_occupancy": ("meter_key", "date_key", "time_of_day_key"),
    "dim_meter": ("location_key",),
}

MIN_COMPLETE_PERCENT = 90


def find_cast_failures(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
    """Return each raw value that casts to null, with its row count and first run."""
    cells = [
        struct(
            lit(name).alias("column_name"),
            when(convert(name).isNull(), col(name)).alias("raw_value"),
        )
        for name, convert in CONVERSIONS[dataset].items()
    ]
    return (
        raw_df.select(inline(array(*cells)), RUN_ID)
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min(RUN_ID).alias("first_run_id"))
    )


def summarize_cleaning(
    dataset: Dataset, raw_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Return row counts before and after cleaning, and the number of values set to null."""
    non_null_count = sum(
        (count(name) for name in CONVERSIONS[dataset]), lit(0).cast("long")
    )
    before = raw_df.agg(count("*").alias("bronze_rows"), non_null_count.alias("values"))
    after = silver_df.agg(
        count("*").alias("silver_rows"), (-non_null_count).alias("values")
    )
    return union_all([before, after]).agg(
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("silver_rows").alias("silver_rows"),
        lit(len(silver_df.columns)).alias("column_count"),
        F.sum("values").alias("values_nulled"),
    )


def check_run_completeness(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count duplicate rows and keys per run, flagging runs with far fewer keys than a prior one.

    Rows are compared by fingerprint. Each key's run array and the window both hold only one
    entry per run.
    """
    fingerprints = union_tagged(
        {
            dataset.name: df.withColumns(fingerprint(*dataset.columns)).select(
                col(dataset.key).alias("key"), RUN_ID, *FINGERPRINT_COLUMNS
            )
            for dataset, df in raw_tables.items()
        },
        "dataset",
    )
    row_counts = fingerprints.groupBy("dataset", RUN_ID).agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct(*FINGERPRINT_COLUMNS)).alias("repeated_rows"),
    )
    key_counts = (
        fingerprints.filter(col("key").isNotNull())
        .groupBy("dataset", "key")
        .agg(sort_array(collect_set(RUN_ID)).alias("runs"))
        .select("dataset", posexplode("runs").alias("earlier_runs", RUN_ID))
        .groupBy("dataset", RUN_ID)
        .agg(
            count("*").alias("distinct_keys"),
            count_if(col("earlier_runs") == 0).alias("new_keys"),
        )
    )
    run_stats = row_counts.join(key_counts, ["dataset", RUN_ID], "left").fillna(0)
    run_window = Window.partitionBy("dataset").orderBy(RUN_ID)
    max_prior_keys = F.max("distinct_keys").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_partial = col("distinct_keys") * 100 < max_prior_keys * MIN_COMPLETE_PERCENT
    return run_stats.withColumn("is_partial", coalesce(is_partial, lit(False)))


def summarize_runs(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count rows, distinct keys and non-null cells per dataset and run, including null run IDs."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        return (
            raw_tables[dataset]
            .groupBy(RUN_ID)
            .agg(
                count("*").alias("row_count"),
                count_distinct(dataset.key).alias("distinct_keys"),
                F.sum(size(array_compact(array(*dataset.columns)))).alias(
                    "filled_cells"
                ),
            )
        )

    return union_tagged(
        {dataset.name: summarize_dataset(dataset) for dataset in raw_tables}, "dataset"
    )


def compute_reporting_lag(citations: DataFrame, late_days: int = 30) -> DataFrame:
    """Compute the reporting lag and late-arrival count for tickets first seen in each run.

    This shows how long a dashboard undercounts recent days. The first run holds the backlog.
    A ticket whose date is unparseable or later than its run counts as new but has a null lag.
    """
    numbered = citations.filter(col("ticket_number").isNotNull())
    tickets = numbered.groupBy("ticket_number").agg(
        F.min(RUN_ID).alias(RUN_ID), F.min(clock.date_of("issue_date")).alias("issued")
    )
    lag = datediff(clock.date_of(clock.run_time(RUN_ID)), "issued")
    return (
        select_without_inlining(tickets, RUN_ID, lag.alias("lag"))
        .withColumn("lag", when(col("lag") >= 0, col("lag")))
        .groupBy(RUN_ID)
        .agg(
            count("*").alias("new_tickets"),
            count_if(col("lag") > late_days).alias("late_tickets"),
            avg("lag").alias("mean_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, maximum length and mode."""
    value = col("value")
    row_count = col("row_count")
    most_frequent = F.min(when(value.isNotNull(), struct(-row_count, value, row_count)))
    return (
        _value_counts(df, "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(is_blank(value)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(most_frequent["row_count"], lit(0)).alias("top_count"),
        )
    )


def check_referential_integrity(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count rows where it is null, orphaned or matches multiple parents."""
    child_counts = {
        name: _value_counts(star_tables[name].select(*keys), "key_column")
        for name, keys in FOREIGN_KEYS.items()
    }
    parent_keys = {
        key: star_tables["dim_" + key.removesuffix("_key")]
        .select(col(key).cast("string"))
        .toDF("value")
        for keys in FOREIGN_KEYS.values()
        for key in keys
    }
    parent_counts = (
        union_tagged(parent_keys, "key_column").groupBy("key_column", "value").count()
    )
    is_orphan = col("value").isNotNull() & col("count").isNull()
    return (
        union_tagged(child_counts, "child_table")
        .join(parent_counts, ["key_column", "value"], "left")
        .groupBy("child_table", "key_column")
        .agg(
            F.sum("row_count").alias("child_rows"),
            _count_rows_where(col("value").isNull()).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            _count_rows_where(col("count") > 1).alias("ambiguous_rows"),
        )
    )


def _value_counts(df: DataFrame, label_column: str) -> DataFrame:
    """Return the ``row_count`` per column and ``value`` in one scan. Null is always included."""
    columns = df.columns
    null_row = create_single_row_df(df.sparkSession, _weight=0)
    weighted = union_all([df.withColumn("_weight", lit(1)), null_row])
    cells = posexplode(array(*(col(name).cast("string") for name in columns)))
    return (
        weighted.select(cells.alias("place", "value"), "_weight")
        .groupBy("place", "value")
        .agg(F.sum("_weight").alias("row_count"))
        .select(lit(columns)[col("place")].alias(label_column), "value", "row_count")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("row_count")).otherwise(0))
