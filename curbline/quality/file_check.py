"""Pre-load validation of downloaded citation files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curbline.datasets import CITATIONS
from curbline.models.staging import geocode_fields, stage
from curbline.sources.records import read_json_lines

_MAIN_FIELDS = ("ticket_number", "issue_date", "location", "color", "fine_amount")


def check_citation_files(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Return each JSON line's ``status``, with main fields if ``ok`` or raw text if ``malformed``.

    Malformed lines are also written to a new folder at ``quarantine_path``.
    """
    records = read_json_lines(spark, path, CITATIONS, quarantine_path)
    status = when(col("raw_text").isNull(), "ok").otherwise("malformed").alias("status")
    geocoded = stage(CITATIONS, records).withColumns(geocode_fields())
    return geocoded.select(
        status, *_MAIN_FIELDS, "geo_longitude", "geo_latitude", "raw_text"
    )
