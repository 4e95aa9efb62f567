"""Test the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from curbline.analytics import queries as analytics
from curbline.datasets import INVENTORY
from curbline.models.policies import get_current_policies
from curbline.models.silver import read_typed
from curbline.models.star import read_star
from curbline.operators.queries import page_of_citations
from curbline.quality import queries as quality
from curbline.queries import get_all_queries
from curbline.storage import files
from tests.builders import physical_plan

ANALYSIS_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__ in (analytics.__name__, quality.__name__)
}


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_cross_joins_python_udfs_and_global_windows(
    spark, tiny_dir, monkeypatch, name
):
    original_writer = files.table_writer
    written_dfs = []
    monkeypatch.setattr(
        files, "table_writer", lambda df: written_dfs.append(df) or original_writer(df)
    )
    result_df = ANALYSIS_QUERIES[name](spark, tiny_dir)
    for plan in map(physical_plan, [*written_dfs, result_df]):
        assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("fact_citation", 0),
        ("fact_occupancy", 0),
        ("dim_location", 1),
        ("dim_vehicle", 1),
    ],
)
def test_gold_tables_avoid_unnecessary_shuffles(spark, tiny_dir, name, shuffles):
    assert (
        physical_plan(read_star(spark, tiny_dir, name)[name]).count("Exchange")
        == shuffles
    )


def test_report_prunes_unused_columns(spark, tiny_dir):
    report_df = analytics.report_daily_volume(spark, tiny_dir)
    assert get_scanned_columns(report_df) == [{"ticket_number", "issue_date"}]
    assert "md5" not in physical_plan(report_df)


def test_timestamp_filter_does_not_repeat_parsing(spark, tiny_dir):
    fact_df = read_star(spark, tiny_dir, "fact_occupancy")["fact_occupancy"]
    assert physical_plan(fact_df).count("RLIKE") == 1


def test_deduplication_applies_partial_window_group_limit_before_shuffle(
    spark, tiny_dir
):
    policies_df = get_current_policies(
        read_typed(spark, tiny_dir, INVENTORY), "blockface"
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan(policies_df)
    )
    assert get_scanned_columns(policies_df) == [{"spaceid", "blockface", "run_id"}]


def test_deep_pagination_pushes_down_id_range_filter(spark, data_dir):
    assert "GreaterThanOrEqual(row_id" in physical_plan(
        page_of_citations(spark, data_dir)
    )
