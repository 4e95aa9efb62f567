"""Helpers for column references and expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape ``name`` as an identifier, safe for names that come from the data."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array that stays a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda x: func(x))[0]
