"""Data quality queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbline.datasets import CITATIONS, DATASETS, OCCUPANCY, RUN_ID
from curbline.models.silver import read_typed
from curbline.models.star import read_star
from curbline.operators.frames import union_tagged
from curbline.quality import audits
from curbline.quality.changes import find_changed_records
from curbline.quality.validation import validate_bronze
from curbline.sources.bronze import read_raw, get_run_id_range
from curbline.storage.lake import Lake


def validate_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined citation rows with their rejection reasons."""
    _, rejected = validate_bronze(Lake.scratch(spark, data_dir))
    return rejected.select(RUN_ID, "ticket_number", "reasons")


def audit_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that cast to null during cleaning."""
    failures = {
        dataset.name: audits.find_cast_failures(
            dataset, read_raw(spark, data_dir, dataset)
        )
        for dataset in (CITATIONS, OCCUPANCY)
    }
    return union_tagged(failures, "dataset")


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and ambiguous foreign keys in each star schema relationship."""
    return audits.check_referential_integrity(read_star(spark, data_dir))


def audit_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and keys per extract, and flag extracts that appear incomplete."""
    return audits.check_run_completeness(
        {dataset: read_raw(spark, data_dir, dataset) for dataset in DATASETS}
    )


def audit_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between tickets being issued and first appearing in an extract."""
    return audits.compute_reporting_lag(read_typed(spark, data_dir, CITATIONS))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column."""
    profiles = {
        dataset.name: audits.column_profile(
            read_raw(spark, data_dir, dataset).drop(RUN_ID)
        )
        for dataset in DATASETS
    }
    return union_tagged(profiles, "dataset")


def citation_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets inserted, deleted or updated between the first and last runs."""
    raw_df = read_raw(spark, data_dir, CITATIONS)
    old_df, new_df = (
        raw_df.filter(col(RUN_ID) == run) for run in get_run_id_range(raw_df)
    )
    return find_changed_records(CITATIONS, old_df, new_df)
