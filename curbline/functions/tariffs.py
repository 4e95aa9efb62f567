"""Parse meter rates and time limits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    trim,
    upper,
    when,
)

from curbline.functions.casts import MONEY_TYPE
from curbline.functions.columns import ColumnOrName

# Possessive quantifiers prevent backtracking, which would match "$1" in "$12/DAY" as hourly.
_AMOUNT_PATTERN = r"(?i)\$(\d++(?:\.\d++)?+)"


def _extract_amounts(text: ColumnOrName, lookahead: str) -> Column:
    matches = regexp_extract_all(text, lit(_AMOUNT_PATTERN + lookahead), 1)
    return transform(matches, lambda amount: amount.try_cast(MONEY_TYPE))


def parse_hourly_rates(rate_range: ColumnOrName) -> Column:
    """Parse text such as ``$1 - $4.50`` into an array of hourly rates. ``FREE`` maps to zero."""
    is_free = upper(trim(rate_range)) == "FREE"
    free_rates = array(lit(0).cast(MONEY_TYPE))
    return when(is_free, free_rates).otherwise(_extract_amounts(rate_range, "(?!/DAY)"))


def day_cap(rate_range: ColumnOrName) -> Column:
    """The most that a day costs, as in ``$3.00/H - $12/DAY``."""
    return array_max(_extract_amounts(rate_range, "(?=/DAY)"))


def limit_minutes(time_limit: ColumnOrName) -> Column:
    """Convert a time limit such as ``30MIN`` or ``2 hr`` to minutes."""
    text = upper(replace(time_limit, lit(" ")))
    quantity = regexp_extract(text, r"\A(\d{1,6})(?:MIN|HR)\z", 1).try_cast("int")
    return quantity * when(text.endswith("HR"), 60).otherwise(1)
