"""Staging layer: parse the JSON string columns of silver tables into VARIANT values."""

from pyspark.sql import Column, DataFrame, SparkSession

from curbline.datasets import CITATIONS, INVENTORY, Dataset
from curbline.functions.json_text import (
    get_variant_number,
    get_variant_string,
    to_variant,
)
from curbline.models.silver import read_typed

JSON_COLUMNS = {INVENTORY: "latlng", CITATIONS: "geocodelocation"}


def stage(dataset: Dataset, silver_df: DataFrame) -> DataFrame:
    """Parse the dataset's JSON column, if it has one. Invalid JSON becomes null."""
    json_column = JSON_COLUMNS.get(dataset)
    return (
        silver_df.withColumn(json_column, to_variant(json_column))
        if json_column
        else silver_df
    )


def read_staged(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read, clean and stage all runs of a dataset from the raw tables in ``data_dir``."""
    return stage(dataset, read_typed(spark, data_dir, dataset))


def meter_position() -> dict[str, Column]:
    """Extract ``latitude`` and ``longitude`` from a staged inventory row."""
    return {
        name: get_variant_number("latlng", f"$.{name}")
        for name in ("latitude", "longitude")
    }


def geocode_fields() -> dict[str, Column]:
    """Extract the fields of a staged citation's GeoJSON point, which lists longitude first."""
    return {
        "geo_type": get_variant_string("geocodelocation", "$.type"),
        "geo_longitude": get_variant_number("geocodelocation", "$.coordinates[0]"),
        "geo_latitude": get_variant_number("geocodelocation", "$.coordinates[1]"),
    }
