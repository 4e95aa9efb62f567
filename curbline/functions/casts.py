"""Cast raw strings to typed values. Malformed or out-of-range values become null.

Spark's casts also accept ``2023``, ``1d`` and ``NaN``, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

from curbline.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(10,2)"

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?"
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?\d{1,308}(?:\.\d+)?"
_SCIENTIFIC_PATTERN = r"[+-]?\d{1,200}(?:\.\d+)?(?:[eE][+-]?\d\d?)?"


def _read(value: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(value)
    return when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast(data_type))


def to_timestamp(value: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as a timezone-naive ``timestamp_ntz``."""
    return _read(value, _TIMESTAMP_PATTERN, "timestamp_ntz")


def to_int(value: ColumnOrName) -> Column:
    """Parse an integer: ``021`` becomes 21, while ``21.0`` becomes null."""
    return _read(value, _INTEGER_PATTERN, "int")


def to_money(value: ColumnOrName) -> Column:
    """Parse a plain decimal number, rounding half up to cents."""
    return _read(value, _NUMBER_PATTERN, MONEY_TYPE)


def to_double(value: ColumnOrName, allow_exponent: bool = False) -> Column:
    """Parse a decimal number as a finite double."""
    return _read(
        value, _SCIENTIFIC_PATTERN if allow_exponent else _NUMBER_PATTERN, "double"
    )
