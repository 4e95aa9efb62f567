"""Incrementally upsert new runs into the location dimension, avoiding a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from curbline.models import dimensions, star_keys
from curbline.operators.frames import union_all
from curbline.storage.lake import Lake
from curbline.storage.versions import SnapshotTable


def merge_locations(
    lake: Lake, citations_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Upsert newly staged rows into the location dimension, creating it if needed.

    Returns the full dimension with each row's ``source_origin`` and ``change`` type. Stored rows
    retain their source and unlabelled address so that they can be ranked against candidates in
    later merges.
    """
    candidates_df = dimensions.get_location_candidates(citations_df, inventory_df)
    table = SnapshotTable(
        lake.spark, lake.warehouse("merged_locations"), candidates_df.schema
    )
    existing_df = table.read()
    merged_df = table.commit_next(
        dimensions.select_best_addresses(union_all([existing_df, candidates_df]))
    )

    tracked_fields = struct(
        "source_origin", star_keys.address_label("address").alias("address")
    )
    previous_df = existing_df.select(
        "latitude", "longitude", tracked_fields.alias("previous")
    )
    change_type = (
        when(col("previous").isNull(), "inserted")
        .when(col("previous") != tracked_fields, "updated")
        .otherwise("unchanged")
    )
    compared_df = merged_df.join(
        previous_df, ["latitude", "longitude"], "left"
    ).withColumn("change", change_type)
    return dimensions.to_location_dimension(compared_df, "source_origin", "change")
