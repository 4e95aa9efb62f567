"""Tests comparing the predefined text queries with reference SQL on the sample tables."""

import pytest

from curbline.llm import queries
from curbline.specs import load_sql_spec
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    ["quality_verdicts", "url_verdicts", "repeated_passages", "near_duplicate_groups"],
)
def test_query_matches_sql_spec_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), load_sql_spec(name), data_dir
    )
