"""Column helpers for normalising free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper, when

from curbline.functions.columns import ColumnOrName


def is_blank(value: ColumnOrName) -> Column:
    """Return whether the text is empty or only spaces. Null input returns null."""
    return trim(value) == ""


def trim_or_default(value: ColumnOrName, default: str) -> Column:
    """Trim the text, falling back to ``default`` if it is null or blank."""
    return when(~is_blank(value), trim(value)).otherwise(default)


def squeezed_upper(value: ColumnOrName) -> Column:
    """Trim and uppercase the text and collapse repeated spaces. Blank input returns null."""
    return when(~is_blank(value), regexp_replace(upper(trim(value)), "  +", " "))
