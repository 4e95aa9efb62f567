"""Test sketch estimates against exact results and documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, rand, when

from curbline.analytics import estimates
from curbline.datasets import CITATIONS
from tests.builders import rows, make_typed_df
from tests.comparison import run_reference_sql


def test_distinct_estimates_are_zero_for_month_without_tickets(spark):
    sketches_df = estimates.monthly_sketches(
        make_typed_df(spark, CITATIONS, {"make": "A"})
    )
    assert rows(estimates.estimate_distinct_counts(sketches_df)) == [
        ("ALL", 1, 0, 0),
        ("unknown", 1, 0, 0),
    ]


def _assert_frequency_estimates(estimate_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {address for address, n in exact_counts.items() if n >= total / 1000} <= {
        a for a, *_ in estimate_rows
    }
    for address, estimate, total_rows in estimate_rows:
        assert total_rows == total
        assert exact_counts[address] >= total / 2000
        assert abs(estimate - exact_counts[address]) <= total / 2000


def test_frequency_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    rank = floor(F.pow(200_000, rand(1)))
    location = when(col("id") % 5 > 0, concat(rank.cast("string"), lit(" ÑOR ST")))
    citations_df = spark.range(500_000, numPartitions=4).select(
        location.alias("location")
    )
    exact_counts = dict(citations_df.dropna().groupBy("location").count().collect())
    assert len(exact_counts) > 50_000
    _assert_frequency_estimates(
        rows(estimates.estimate_frequent_addresses(citations_df)), exact_counts
    )
