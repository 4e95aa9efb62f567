"""Approximate aggregations using fixed-size sketches, in one pass and with minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from curbline.functions import clock
from curbline.functions.keys import serialize_key
from curbline.functions.text import is_blank, squeezed_upper
from curbline.models.events import stays
from curbline.models.policies import get_current_policies
from curbline.models.star_keys import VEHICLE_PROFILE
from curbline.operators.lookup import LookupTable, lookup

ALL_MONTHS = "ALL"

# 2^14 registers take 16 KiB and have a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# The sketch has 16,384 slots, so the count error is at most 3.5 / 16,384 of all rows.
_MAX_TRACKED_ADDRESSES = 12_000
_MERGE_GROUPS = 256


def monthly_sketches(citations: DataFrame) -> DataFrame:
    """Compute each month's ``row_count`` and HLL sketches of tickets and vehicle profiles."""

    def build_sketch(condition: Column, value: Column) -> Column:
        return hll_sketch_agg(when(condition, xxhash64(value)), _HLL_PRECISION)

    ticket = col("ticket_number")
    has_profile = (
        col("rp_state_plate").isNotNull() & col("plate_expiry_date").isNotNull()
    )
    return citations.groupBy(
        clock.format_year_month("issue_date").alias("issue_month")
    ).agg(
        count("*").alias("row_count"),
        build_sketch(ticket.isNotNull(), ticket).alias("tickets"),
        build_sketch(has_profile, serialize_key(*VEHICLE_PROFILE)).alias("profiles"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickets and profiles per month and overall (``ALL``) from the sketches.

    A month may have several rows, so sketches from a new run can be appended to the table.
    """
    aggregations = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("tickets")).alias("approx_tickets"),
        hll_sketch_estimate(hll_union_agg("profiles")).alias("approx_profiles"),
    ]
    overall = sketches.agg(lit(ALL_MONTHS).alias("issue_month"), *aggregations)
    return sketches.groupBy("issue_month").agg(*aggregations).unionByName(overall)


def estimate_stay_quantiles(
    occupancy: DataFrame,
    inventory: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Count stays and estimate their duration percentiles for each posted time limit."""
    limit_lookup = LookupTable.measured(
        get_current_policies(inventory, "timelimit"), "spaceid"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("micros") / 1e6, probabilities, _QUANTILE_ACCURACY
    )
    columns = [
        quantiles[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate(percentiles)
    ]
    stays_with_limits = lookup(stays(occupancy), limit_lookup)
    return stays_with_limits.groupBy("timelimit").agg(
        count("*").alias("stays"), *columns
    )


def estimate_frequent_addresses(
    citations: DataFrame, min_share: float = 0.00075
) -> DataFrame:
    """Return addresses estimated to appear in at least ``min_share`` of rows with an address.

    The error is under 0.025% of the rows, so by default every address with at least 0.1% is
    returned and none below 0.05%. Partial sketches are merged in two stages because a single task
    could not handle the sketches of a whole cluster.
    """
    with_location = citations.filter(~is_blank("location"))
    addresses = with_location.select(squeezed_upper("location").alias("address"))
    partial_sketches = addresses.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(address, {_MAX_TRACKED_ADDRESSES})").alias(
            "sketch"
        ),
        count("*").alias("row_count"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ADDRESSES})"
    # Without a grouping key, Spark 4.1 fails to merge sketches whenever a task has none.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate({merge_expr}, {_MAX_TRACKED_ADDRESSES})").alias(
            "found"
        ),
        F.sum("row_count").alias("total_rows"),
    )
    address_counts = merged.select(
        inline("found").alias("address", "approx_rows"), "total_rows"
    )
    return address_counts.filter(col("approx_rows") >= min_share * col("total_rows"))
