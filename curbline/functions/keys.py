"""Surrogate keys.

Each key is a hash of its natural key values, so a fact table derives its keys from its own
columns and needs no dimension join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, xxhash64

from curbline.functions.columns import ColumnOrName, as_column

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


def serialize_key(*values: ColumnOrName) -> Column:
    """Serialize values in order as one delimited string, distinguishing nulls from empty strings."""
    # Outside ANSI mode a plain cast would format small decimals as 1E-8; try_cast never does.
    parts = [
        coalesce(as_column(value).try_cast("string"), lit(_NULL_SENTINEL))
        for value in values
    ]
    return concat_ws(_SEPARATOR, *parts)


def surrogate_key(*values: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the values serialized by :func:`serialize_key`."""
    return md5(serialize_key(*values))


def fingerprint(*columns: str) -> dict[str, Column]:
    """Compute a 128-bit row hash as two columns, to shuffle instead of the full row."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = [col(name).isNull() for name in columns]
    return {
        name: xxhash64(lit(name), *columns, *null_flags) for name in FINGERPRINT_COLUMNS
    }
