"""Column expressions for splitting text into words on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from curbline.functions.columns import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Return the words in order, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words, or 0 for null text."""
    return size(words(text)).cast("long")
