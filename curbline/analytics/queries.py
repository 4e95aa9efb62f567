"""Entry points that run the reports and analyses on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from curbline.analytics import enforcement, estimates, occupancy, places, reports
from curbline.datasets import CITATIONS, INVENTORY, OCCUPANCY, Dataset
from curbline.models.silver import read_typed
from curbline.models.star import read_star
from curbline.storage import files
from curbline.storage.lake import Lake


def report_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicle makes with the most citations."""
    return reports.top_makes(
        *_read_gold_tables(spark, data_dir, "fact_citation", "dim_vehicle")
    )


def report_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per day."""
    return reports.daily_volume(*_read_gold_tables(spark, data_dir, "fact_citation"))


def report_fine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average fines per violation code."""
    return reports.fine_totals(
        *_read_gold_tables(spark, data_dir, "fact_citation", "dim_violation")
    )


def report_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations and fines by agency, by violation and overall."""
    fact, violations = _read_gold_tables(
        spark, data_dir, "fact_citation", "dim_violation"
    )
    return reports.agency_and_violation_totals(fact, violations)


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up citations and fines by day, month and year, with a grand total."""
    return reports.calendar_totals(*_read_gold_tables(spark, data_dir, "fact_citation"))


def report_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations by hour of day and weekday."""
    return reports.hour_by_weekday(*_read_gold_tables(spark, data_dir, "fact_citation"))


def report_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 spaces by number of days with a citation."""
    return enforcement.rank_most_enforced_spaces(
        *_read_gold_tables(spark, data_dir, "fact_citation", "dim_meter")
    )


def report_open_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently vacant spaces with their address, rate and coordinates."""
    return occupancy.get_vacant_spaces(
        *_read_typed_datasets(spark, data_dir, OCCUPANCY, INVENTORY)
    )


def report_open_space_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currently vacant spaces with the share of days on which each was cited."""
    (fact,) = _read_gold_tables(spark, data_dir, "fact_citation")
    return enforcement.with_enforcement_share(report_open_spaces(spark, data_dir), fact)


def block_patrol_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a ticket per block face and hour of the week."""
    return enforcement.compute_hourly_ticket_rates(
        *_read_typed_datasets(spark, data_dir, CITATIONS, INVENTORY)
    )


def top_violations_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most cited violations per agency and year."""
    return enforcement.rank_top_violations(read_typed(spark, data_dir, CITATIONS))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ticket counts with a moving average, prior-year count and spike flag."""
    return enforcement.compute_volume_trend(read_typed(spark, data_dir, CITATIONS))


def expired_plate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cited plates that had expired, by state and year."""
    return enforcement.summarize_expired_plates(read_typed(spark, data_dir, CITATIONS))


def block_enforcement_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tickets per space with occupancy for each block face."""
    return enforcement.compute_block_enforcement_yield(
        *_read_typed_datasets(spark, data_dir, CITATIONS, OCCUPANCY, INVENTORY)
    )


def occupancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each space's consecutive same-state readings into sessions."""
    return occupancy.sessionize_occupancy(read_typed(spark, data_dir, OCCUPANCY))


def block_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy rate per block face and hour of day."""
    return occupancy.compute_hourly_occupancy(
        *_read_typed_datasets(spark, data_dir, OCCUPANCY, INVENTORY)
    )


def meter_overstays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stays that exceeded the time limit at each space."""
    return occupancy.overstays(
        *_read_typed_datasets(spark, data_dir, OCCUPANCY, INVENTORY)
    )


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unknown, conflicting and late-arriving events per sensor, and flag inactive sensors."""
    return occupancy.compute_sensor_health(read_typed(spark, data_dir, OCCUPANCY))


def citation_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sensor state as of each ticket's issue time."""
    return occupancy.join_sensor_state_asof(
        *_read_typed_datasets(spark, data_dir, CITATIONS, OCCUPANCY)
    )


def repair_missing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ticket coordinates from other tickets at the same address."""
    return places.impute_missing_coordinates(read_typed(spark, data_dir, CITATIONS))


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster address variants and coordinates that refer to the same place."""
    return places.cluster_addresses(read_typed(spark, data_dir, CITATIONS))


def match_addresses_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tickets that have only a free-text address to a block face."""
    return places.match_unlocated_tickets(
        *_read_typed_datasets(spark, data_dir, CITATIONS, INVENTORY)
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct tickets and vehicle profiles from stored sketches."""
    sketches = estimates.monthly_sketches(read_typed(spark, data_dir, CITATIONS))
    stored_sketches = files.store(
        sketches, Lake.scratch(spark).warehouse("monthly_sketches")
    )
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 stay durations for each posted time limit."""
    return estimates.estimate_stay_quantiles(
        *_read_typed_datasets(spark, data_dir, OCCUPANCY, INVENTORY)
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently ticketed addresses using bounded memory."""
    return estimates.estimate_frequent_addresses(read_typed(spark, data_dir, CITATIONS))


def _read_typed_datasets(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> list[DataFrame]:
    return [read_typed(spark, data_dir, dataset) for dataset in datasets]


def _read_gold_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return list(read_star(spark, data_dir, *table_names).values())
