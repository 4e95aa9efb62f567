"""Model registry and builders for the gold-layer star schema."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, Dataset
from curbline.models import dimensions, facts
from curbline.models.staging import read_staged
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.ranking import min_row_per_key
from curbline.session import run_concurrently


class GoldModel(NamedTuple):
    """A gold table's builder and staged inputs. Gold tables never depend on each other."""

    build: Callable[..., DataFrame]
    inputs: tuple[Dataset, ...]


MODELS = {
    "dim_agency": GoldModel(dimensions.dim_agency, (CITATIONS,)),
    "dim_date": GoldModel(dimensions.dim_date, (CITATIONS, OCCUPANCY)),
    "dim_time_of_day": GoldModel(dimensions.dim_time_of_day, (CITATIONS, OCCUPANCY)),
    "dim_location": GoldModel(dimensions.dim_location, (CITATIONS, INVENTORY)),
    "dim_meter": GoldModel(dimensions.dim_meter, (INVENTORY,)),
    "dim_vehicle": GoldModel(dimensions.dim_vehicle, (CITATIONS,)),
    "dim_violation": GoldModel(dimensions.dim_violation, (CITATIONS,)),
    "fact_citation": GoldModel(facts.fact_citation, (CITATIONS,)),
    "fact_occupancy": GoldModel(facts.fact_occupancy, (OCCUPANCY,)),
}
GOLD_TABLES = tuple(MODELS)


def get_input_datasets(names: Sequence[str]) -> set[Dataset]:
    """Return the input datasets required by the named gold tables."""
    if unknown := [name for name in names if name not in MODELS]:
        raise ValueError(
            f"unknown tables {unknown}; choose from {', '.join(GOLD_TABLES)}"
        )
    return {dataset for name in names for dataset in MODELS[name].inputs}


def build_gold_tables(
    staged: Mapping[Dataset, DataFrame], names: Sequence[str] = GOLD_TABLES
) -> dict[str, DataFrame]:
    """Build the named gold tables from the staged datasets without writing them."""
    return {
        name: MODELS[name].build(*map(staged.get, MODELS[name].inputs))
        for name in names
    }


def read_star(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Build the named gold tables (all by default) from the raw tables in ``data_dir``."""
    names = names or GOLD_TABLES
    return build_gold_tables(
        {
            dataset: read_staged(spark, data_dir, dataset)
            for dataset in get_input_datasets(names)
        },
        names,
    )


def denormalize_citations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Join the citation fact table to all seven dimensions, preserving its grain.

    Key constraints are not enforced. Unmatched foreign keys get null attributes. Agencies and
    meters are deduplicated by key, keeping the first row in ascending order.
    """
    fact_df = star["fact_citation"]
    agencies = min_row_per_key(star["dim_agency"], "agency_key")
    meters = min_row_per_key(star["dim_meter"].drop("location_key"), "meter_key")
    violation_renames = {
        "code": "violation_code",
        "description": "violation_description",
    }
    unbounded_dims = {
        "agency_key": agencies.withColumnRenamed("description", "agency_description"),
        "violation_key": star["dim_violation"].withColumnsRenamed(violation_renames),
        "location_key": star["dim_location"],
        "meter_key": meters.drop("rate_type"),
        "vehicle_key": star["dim_vehicle"].drop("plate_expiry_date"),
    }
    # The date and time dimensions are bounded and safe to broadcast; the others need a size check.
    tables = [
        LookupTable.bounded(
            star["dim_date"].select("date_key", "day_of_week"), "date_key"
        ),
        LookupTable.bounded(star["dim_time_of_day"].drop("minute"), "time_of_day_key"),
        *run_concurrently(
            fact_df.sparkSession,
            lambda key: LookupTable.measured(unbounded_dims[key], key),
            unbounded_dims,
        ),
    ]
    fact_columns = [
        "ticket_number",
        "fine_amount",
        "date_key",
        "time_of_day_key",
        "agency_key",
        "meter_key",
    ]
    dim_columns = [
        name for table in tables for name in table.rows.columns if name != table.key
    ]
    return lookup(fact_df, *tables).select(*fact_columns, *dim_columns)
