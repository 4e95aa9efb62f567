"""A one-off citation backfill and daily incremental loads.

The portal appends new records, including late-arriving tickets, so the last offset read is the
only state that a load needs to checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from curbline.datasets import CITATIONS, LOAD_KIND, RUN_ID, build_string_schema
from curbline.functions import clock
from curbline.plans.ingest import (
    DEFAULT_OPTIONS,
    ExtractOptions,
    fetch_records,
    land_records,
)
from curbline.sources.bronze import (
    BACKFILL,
    DAILY,
    Landing,
    list_landings,
    filter_unexpired_runs,
)
from curbline.sources.portal import PagedSource
from curbline.storage import files
from curbline.storage.lake import Lake

_OFFSETS = "citation_offsets"


def backfill_citations(
    lake: Lake,
    source: PagedSource,
    started_at: datetime,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> None:
    """Load all citations from the source into bronze and checkpoint the end offset."""
    _load_from_offset(
        lake, source, Landing(clock.make_run_id(started_at), BACKFILL), options, start=0
    )


def load_new_citations(
    lake: Lake,
    source: PagedSource,
    started_at: datetime,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> None:
    """Load the citations added since the previous load into bronze."""
    run_id = clock.make_run_id(started_at)
    _load_from_offset(
        lake,
        source,
        Landing(run_id, DAILY),
        options,
        start=_get_previous_offset(lake, run_id),
    )


def read_loaded_citations(lake: Lake) -> DataFrame:
    """Read the portal's ``row_id``, the ``load_kind`` and the main fields of each loaded record."""
    output_cols = ("ticket_number", "issue_date", "fine_amount")
    schema = build_string_schema(*output_cols, RUN_ID, LOAD_KIND).add(
        "row_id", LongType()
    )
    bronze_df = lake.spark.read.schema(schema).parquet(lake.bronze(CITATIONS))
    loaded_df = bronze_df.filter(col(LOAD_KIND).isin(BACKFILL, DAILY))
    return filter_unexpired_runs(loaded_df, lake.bronze_folder, CITATIONS).select(
        "row_id", LOAD_KIND, *output_cols
    )


def _load_from_offset(
    lake: Lake,
    source: PagedSource,
    landing: Landing,
    options: ExtractOptions,
    start: int,
) -> None:
    with fetch_records(lake.spark, source, options, start) as records_df:
        marker_prefix = (
            f"{lake.state(_OFFSETS)}/{'.'.join(landing)}.{start + records_df.count()}"
        )
        files.touch(lake.spark, f"{marker_prefix}.landing")
        land_records(
            lake, CITATIONS, records_df, landing, options, ["row_id"], CITATIONS.columns
        )
        files.touch(lake.spark, f"{marker_prefix}.landed")


def _get_previous_offset(lake: Lake, run_id: str) -> int:
    """Return the previous load's end offset, even if it crashed after writing its data."""
    landings = list_landings(lake, CITATIONS)
    markers = (
        name.split(".") for name in files.list_names(lake.spark, lake.state(_OFFSETS))
    )
    checkpoints = [
        (marker_run_id, status == "landed", int(offset))
        for marker_run_id, load_kind, offset, status in markers
        if marker_run_id < run_id
        and (status == "landed" or (marker_run_id, load_kind) in landings)
    ]
    if not checkpoints:
        raise ValueError(
            f"no citations were loaded before {run_id}; run the backfill first"
        )
    return max(checkpoints)[-1]
