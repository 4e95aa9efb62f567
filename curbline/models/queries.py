"""Build individual tables from a raw data directory, write to a scratch lake and read them back."""

from pyspark.sql import DataFrame, SparkSession

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, Dataset
from curbline.models import policies, star
from curbline.models.silver import read_typed
from curbline.models.staging import geocode_fields, meter_position
from curbline.plans.layers import load_staging, write_silver
from curbline.sources.records import flatten_nested
from curbline.storage.catalog import Catalog
from curbline.storage.lake import Lake


def silver_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all citation rows with typed date, agency, fine and coordinates, and padded time."""
    return write_silver(Lake.scratch(spark, data_dir), CITATIONS)


def silver_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sensor rows with the event time parsed."""
    return write_silver(Lake.scratch(spark, data_dir), OCCUPANCY)


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory rows in the declared seven-column schema."""
    return write_silver(Lake.scratch(spark, data_dir), INVENTORY)


def staging_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged citations with the type and coordinates extracted from the stored geocode."""
    view = _load_staging_view(spark, data_dir, CITATIONS)
    return view.withColumns(geocode_fields()).drop("geocodelocation")


def staging_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged inventory with coordinates extracted from ``latlng``."""
    return (
        _load_staging_view(spark, data_dir, INVENTORY)
        .withColumns(meter_position())
        .drop("latlng")
    )


def citation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 22-column citation staging view, with the geocode serialized as JSON."""
    return flatten_nested(_load_staging_view(spark, data_dir, CITATIONS))


def occupancy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-column occupancy staging view."""
    return _load_staging_view(spark, data_dir, OCCUPANCY)


def inventory_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-column inventory staging view, with the position serialized as JSON."""
    return flatten_nested(_load_staging_view(spark, data_dir, INVENTORY))


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the issuing agency dimension."""
    return _build_gold_table(spark, data_dir, "dim_agency")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from citations, plate expiries and sensor events."""
    return _build_gold_table(spark, data_dir, "dim_date")


def dim_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-of-day dimension from citations and sensor events."""
    return _build_gold_table(spark, data_dir, "dim_time_of_day")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension with one address per position, preferring the inventory's."""
    return _build_gold_table(spark, data_dir, "dim_location")


def dim_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the meter dimension, with the policies and locations of metered spaces."""
    return _build_gold_table(spark, data_dir, "dim_meter")


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension from the profiles of cited vehicles."""
    return _build_gold_table(spark, data_dir, "dim_vehicle")


def dim_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the violation dimension, with placeholders for missing codes and descriptions."""
    return _build_gold_table(spark, data_dir, "dim_violation")


def fact_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the citation fact table, with each row's fine and dimension keys."""
    return _build_gold_table(spark, data_dir, "fact_citation")


def fact_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the occupancy fact table, with each sensor row's meter, date and time-of-day keys."""
    return _build_gold_table(spark, data_dir, "fact_occupancy")


def citation_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the citation fact with all seven dimensions, keeping one row per fact row."""
    return _materialize_table(
        "citation_wide", star.denormalize_citations(star.read_star(spark, data_dir))
    )


def meter_policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each space's policy history, with validity intervals bounded by run ids."""
    history = policies.build_policy_history(read_typed(spark, data_dir, INVENTORY))
    return _materialize_table("meter_policy_history", history)


def meter_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each space's current rates and time limit as numeric columns. Not materialized."""
    return policies.get_current_tariffs(read_typed(spark, data_dir, INVENTORY))


def current_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a table with each space's row from the latest run that contains it."""
    inventory = read_typed(spark, data_dir, INVENTORY)
    return _materialize_table(
        "current_policy",
        policies.get_current_policies(inventory, *INVENTORY.attributes),
    )


def meter_rate_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of only the key and rate columns of the materialized meter dimension."""
    catalog = Catalog(Lake.scratch(spark))
    catalog.replace(
        "dim_meter", star.read_star(spark, data_dir, "dim_meter")["dim_meter"]
    )
    columns = ["meter_key", "rate_type", "rate_range"]
    return catalog.publish_view("meter_rates", "dim_meter", columns)


def _load_staging_view(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    lake = Lake.scratch(spark, data_dir)
    write_silver(lake, dataset)
    return load_staging(Catalog(lake), dataset)


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _materialize_table(name, star.read_star(spark, data_dir, name)[name])


def _materialize_table(name: str, df: DataFrame) -> DataFrame:
    return Catalog(Lake.scratch(df.sparkSession)).replace(name, df)
