"""Ad hoc queries over a directory of raw tables, for validating loads and debugging models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, RUN_ID
from curbline.functions import clock
from curbline.functions.geo import has_coordinates
from curbline.functions.measures import citation_count
from curbline.functions.text import is_blank
from curbline.models import dimensions, star_keys
from curbline.models.silver import read_typed
from curbline.models.staging import read_staged
from curbline.models.star import read_star
from curbline.operators.frames import select_without_inlining, union_all, union_distinct
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.numbering import RowNumbering
from curbline.operators.ranking import asc_nulls_last_order, top_k, top_k_per_key
from curbline.plans.ingest import CITATIONS_SINCE
from curbline.sources.bronze import read_raw
from curbline.sources.feeds import read_captured_exports, read_feed

PREVIEW_ROWS = 10
PAGE_SIZE = 1000


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket number, fine and geocode of ten arbitrary raw citations."""
    raw_df = read_raw(spark, data_dir, CITATIONS)
    return raw_df.select("ticket_number", "fine_amount", "geocodelocation").limit(
        PREVIEW_ROWS
    )


def preview_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw occupancy rows."""
    return read_raw(spark, data_dir, OCCUPANCY).limit(PREVIEW_ROWS)


def page_of_citations(
    spark: SparkSession, data_dir: str, page: int | None = None
) -> DataFrame:
    """Return one page of citations in portal order, defaulting to the middle page."""
    numbering = RowNumbering(read_feed(spark, data_dir, CITATIONS), "row_id")
    middle_page = numbering.row_count // (2 * PAGE_SIZE)
    return numbering.page(middle_page if page is None else page, PAGE_SIZE)


def last_inventory_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last inventory page, which contains the latest records."""
    numbering = RowNumbering(read_feed(spark, data_dir, INVENTORY), "row_id")
    return numbering.page(max(numbering.row_count - 1, 0) // PAGE_SIZE, PAGE_SIZE)


def numbered_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines with a consecutive, zero-based ``index``."""
    return RowNumbering(read_captured_exports(spark, data_dir), "line_id").numbered(
        "index"
    )


def meter_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory rows with columns renamed to match the meter dimension."""
    renames = dimensions.METER_COLUMNS
    return (
        read_raw(spark, data_dir, INVENTORY)
        .select(*renames)
        .withColumnsRenamed(renames)
    )


def typed_citation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all citations with silver-layer types, including the run id."""
    return read_typed(spark, data_dir, CITATIONS)


def location_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all location candidates, tagged with their source dataset."""
    citations, inventory = (
        read_staged(spark, data_dir, dataset) for dataset in (CITATIONS, INVENTORY)
    )
    return dimensions.get_location_candidates(citations, inventory)


def top_address_candidates(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` addresses per location. The location dimension uses the first."""
    candidates = location_mentions(spark, data_dir).distinct()
    order_by = dimensions.address_priority()
    return top_k_per_key(
        candidates, ["latitude", "longitude"], order_by, k, "address_rank"
    )


def citations_with_best_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each citation to its location's top-ranked address (null for unknown locations)."""
    star = read_star(spark, data_dir, "fact_citation", "dim_location")
    addresses = star["dim_location"].select("location_key", "address_number_street")
    citations = star["fact_citation"].select("location_key", "ticket_number")
    return lookup(citations, LookupTable.measured(addresses, "location_key"))


def citations_with_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citations counted by the top makes report, with their vehicle make."""
    star = read_star(spark, data_dir, "fact_citation", "dim_vehicle")
    makes = LookupTable.measured(
        star["dim_vehicle"].select("vehicle_key", "make"), "vehicle_key"
    )
    return lookup(
        star["fact_citation"].select("vehicle_key", "ticket_number"), makes, how="inner"
    )


def citations_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations issued on or after the extract cutoff date."""
    citations = select_without_inlining(
        read_typed(spark, data_dir, CITATIONS), "ticket_number", "issue_date"
    )
    return citations.filter(clock.date_of("issue_date") >= CITATIONS_SINCE)


def citations_with_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations with the plate state and expiry date required for a vehicle profile."""
    raw_df = read_raw(spark, data_dir, CITATIONS).dropna(
        subset=star_keys.VEHICLE_REQUIRED
    )
    return raw_df.select("ticket_number", *star_keys.VEHICLE_REQUIRED)


def citations_with_written_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations with a non-blank ``issue_time``, whether or not it is valid."""
    raw_df = read_raw(spark, data_dir, CITATIONS)
    return raw_df.filter(~is_blank("issue_time")).select("ticket_number", "issue_time")


def citations_with_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations whose ``issue_time`` normalizes to a valid HHMM time."""
    hhmm = clock.normalize_hhmm("issue_time").alias("hhmm")
    citations = select_without_inlining(
        read_typed(spark, data_dir, CITATIONS), "ticket_number", hhmm
    )
    return citations.filter(clock.is_valid_time(*clock.split_hhmm("hhmm")))


def citations_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations where both coordinates parse to non-zero numbers."""
    typed_df = read_typed(spark, data_dir, CITATIONS)
    citations = select_without_inlining(
        typed_df, "ticket_number", "loc_lat", "loc_long"
    )
    return citations.filter(has_coordinates("loc_lat", "loc_long"))


def distinct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows deduplicated across extract runs."""
    return read_raw(spark, data_dir, INVENTORY).drop(RUN_ID).distinct()


def citations_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per patrol route, including a group for null routes."""
    routes = read_raw(spark, data_dir, CITATIONS).groupBy("route")
    return routes.agg(citation_count().alias("citations"))


def busiest_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` patrol routes by citation count."""
    return top_k(citations_per_route(spark, data_dir), "citations", k, tiebreak="route")


def events_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated occupancy events sorted by ascending event time, nulls last."""
    events = read_typed(spark, data_dir, OCCUPANCY).drop(RUN_ID).distinct()
    return events.orderBy(
        *asc_nulls_last_order("eventtime", "spaceid", "occupancystate")
    )


def space_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the space id and run id of every inventory and occupancy row."""
    raw_dfs = (read_raw(spark, data_dir, dataset) for dataset in (INVENTORY, OCCUPANCY))
    return union_all(df.select("spaceid", RUN_ID) for df in raw_dfs)


def space_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct space ids across all three datasets, including null."""
    cited_spaces = read_raw(spark, data_dir, CITATIONS).select(
        col("meter_id").alias("spaceid")
    )
    return union_distinct([space_mentions(spark, data_dir).drop(RUN_ID), cited_spaces])
