"""Validate raw citations and quarantine invalid rows with their rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, substring, when

from curbline.datasets import CITATIONS, RUN_ID
from curbline.functions import clock, geo
from curbline.functions.text import is_blank
from curbline.models.silver import CONVERSIONS
from curbline.operators.frames import select_without_inlining
from curbline.session import run_concurrently
from curbline.sources.bronze import read_bronze
from curbline.storage import files
from curbline.storage.lake import Lake


def _typed_column(name: str) -> Column:
    return col(f"typed_{name}")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by rejection reason."""
    issue_date = _typed_column("issue_date")
    issue_time = _typed_column("issue_time")
    issue_day = substring(clock.format_as_run_id(issue_date), 1, 8)
    run_day = substring(RUN_ID, 1, 8)
    is_all_digits = col("issue_time").rlike(r"\A\d{1,4}\z")
    return {
        "no_ticket": ~is_blank("ticket_number"),
        "bad_date": issue_date.isNotNull(),
        "future_date": issue_date.isNull() | (issue_day <= run_day),
        "bad_time": is_all_digits & clock.is_valid_time(*clock.split_hhmm(issue_time)),
        "bad_fine": _typed_column("fine_amount") >= 0,
        "bad_point": geo.is_valid_point(
            _typed_column("loc_lat"), _typed_column("loc_long")
        ),
    }


def split_citations(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split citations into typed accepted rows and raw rejected rows with their ``reasons``."""
    conversions = CONVERSIONS[CITATIONS]
    typed_df = raw_df.withColumns(
        {f"typed_{name}": convert(name) for name, convert in conversions.items()}
    )
    failures = [
        when(is_valid, None).otherwise(reason)
        for reason, is_valid in _validation_rules().items()
    ]
    checked = select_without_inlining(
        typed_df, "*", concat_ws(",", *failures).alias("reasons")
    )
    is_accepted = col("reasons") == ""
    accepted = checked.filter(is_accepted).withColumns(
        {name: _typed_column(name) for name in conversions}
    )
    return accepted.select(raw_df.columns), checked.filter(~is_accepted).select(
        *raw_df.columns, "reasons"
    )


def validate_bronze(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Rebuild the accepted and quarantine tables from all bronze runs, and return both."""
    paths = (lake.silver("accepted_citations"), lake.quarantine(CITATIONS.name))
    outputs = zip(split_citations(read_bronze(lake, CITATIONS)), paths, strict=True)
    accepted, rejected = run_concurrently(
        lake.spark, lambda output: files.store(*output), outputs
    )
    return accepted, rejected
