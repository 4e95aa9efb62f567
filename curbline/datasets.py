"""The three datasets that the city publishes, with their declared columns."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

RUN_ID = "run_id"
LOAD_KIND = "load_kind"


def build_string_schema(*columns: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


@dataclass(frozen=True)
class Dataset:
    """A published dataset. All values arrive as strings, and ``key`` is not enforced."""

    name: str
    short_name: str
    feed: str
    key: str
    columns: tuple[str, ...]

    @property
    def attributes(self) -> tuple[str, ...]:
        """The declared non-key columns, in table order."""
        return tuple(name for name in self.columns if name != self.key)

    @property
    def schema(self) -> StructType:
        """The source schema, with every declared column typed as a string."""
        return build_string_schema(*self.columns)

    @property
    def bronze_schema(self) -> StructType:
        """The source schema plus the ID of the run that ingested the row."""
        return build_string_schema(*self.columns, RUN_ID)


# Column names and order match the portal's fields.
OCCUPANCY = Dataset(
    name="meter_occupancy",
    short_name="occupancy",
    feed="occupancy_feed",
    key="spaceid",
    columns=("spaceid", "eventtime", "occupancystate"),
)

INVENTORY = Dataset(
    name="parking_inventory_policies",
    short_name="inventory",
    feed="inventory_feed",
    key="spaceid",
    columns=(
        "spaceid",
        "blockface",
        "metertype",
        "ratetype",
        "raterange",
        "timelimit",
        "latlng",
    ),
)

CITATIONS = Dataset(
    name="parking_citations",
    short_name="citations",
    feed="citation_feed",
    key="ticket_number",
    columns=(
        "ticket_number",
        "issue_date",
        "issue_time",
        "meter_id",
        "marked_time",
        "rp_state_plate",
        "plate_expiry_date",
        "make",
        "body_style",
        "color",
        "location",
        "route",
        "agency",
        "violation_code",
        "violation_description",
        "fine_amount",
        "agency_desc",
        "color_desc",
        "body_style_desc",
        "loc_lat",
        "loc_long",
        "geocodelocation",
    ),
)

# In extraction order: the most time-sensitive dataset first, the largest last.
DATASETS = (OCCUPANCY, INVENTORY, CITATIONS)
