"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from curbline.functions.columns import ColumnOrName


def citation_count() -> Column:
    """Count rows with a non-null ticket number; a ticket is counted once per extract."""
    return count("ticket_number")


def ticket_count() -> Column:
    """Count distinct tickets, regardless of how often each was extracted."""
    return count_distinct("ticket_number")


def total_fines(fine: ColumnOrName = "fine_amount") -> Column:
    """Sum the fines as an exact decimal, or return null if there are none."""
    return F.sum(fine).cast("decimal(20,2)")
