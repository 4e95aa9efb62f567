"""Compare query results with their reference SQL specs."""

from pathlib import Path

import pytest

import curbline
from curbline.queries import get_all_queries
from curbline.specs import load_sql_spec
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL_SPEC = sorted(
    path.stem
    for path in Path(curbline.__file__).parent.glob("*/sql/*.sql")
    if path.stem in QUERIES
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec_on_sample_data(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql_spec(name), data_dir)


# These queries return one row per day, column, table, key or total even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "daily_volume_trend": 803,
    "ingest_daily": 32,
    "catalog_crawl": 32,
    "crawl_imported_tables": 32,
    "staging_columns": 32,
    "profile_columns": 32,
    "refresh_warehouse": 15,
    "audit_star_keys": 11,
    "refresh_selected_models": 9,
    "portal_to_dashboard": 9,
    "clean_datasets": 3,
    "staging_sizes": 3,
    "report_grouping_sets": 1,
    "report_rollup": 1,
    "approx_monthly_distincts": 1,
}
