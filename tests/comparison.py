"""Compare Spark results with DuckDB reference queries over the same tables."""

import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def run_reference_sql(data_dir: str | Path, sql: str, **views: str) -> list[tuple]:
    """Run a query over the tables in ``data_dir`` and the given views, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        for name, statement in views.items():
            connection.execute(f"CREATE VIEW {name} AS {statement}")
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the query, including order if it ends in ORDER BY."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in (str(t).lower() for t in relation.types)
        ]
        assert result.dtypes == list(zip(relation.columns, types, strict=True))
        expected = relation.fetchall()
    assert expected, "a comparison without rows proves nothing"
    is_ordered = re.search(r"\nORDER BY .*\n(LIMIT .*\n)?\)?\Z", sql) is not None
    assert_same_rows([tuple(row) for row in result.collect()], expected, is_ordered)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], is_ordered: bool = False
) -> None:
    """Assert that two lists contain the same rows, within floating-point tolerance."""
    assert len(actual) == len(expected)
    if not is_ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_values_match, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 8) if isinstance(v, float) else v) for v in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=5e-9)
    return got == wanted
