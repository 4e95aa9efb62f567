"""Current and historical policies for each parking space, derived from inventory snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    lag,
    lead,
    row_number,
    struct,
)

from curbline.datasets import INVENTORY, RUN_ID
from curbline.functions import tariffs
from curbline.models.staging import meter_position, stage
from curbline.operators.ranking import first_per_key, asc_nulls_last_order


def get_known_space_ids(inventory: DataFrame, output_col: str = "spaceid") -> DataFrame:
    """Return the distinct space ids across all runs as ``output_col``."""
    return (
        _drop_null_space_ids(inventory)
        .select(col("spaceid").alias(output_col))
        .distinct()
    )


def get_current_policies(inventory: DataFrame, *columns: str) -> DataFrame:
    """Return ``spaceid`` and ``columns`` from the latest run that contains each space."""
    order = [desc(RUN_ID), *_tiebreak_order(columns)]
    return first_per_key(_drop_null_space_ids(inventory), ["spaceid"], order).select(
        "spaceid", *columns
    )


def get_current_positions(inventory: DataFrame, *columns: str) -> DataFrame:
    """Return the output of :func:`get_current_policies` with ``latitude`` and ``longitude``."""
    policies = stage(INVENTORY, get_current_policies(inventory, *columns, "latlng"))
    return policies.withColumns(meter_position()).drop("latlng")


def get_current_tariffs(inventory: DataFrame) -> DataFrame:
    """Parse each space's current rates, daily cap and time limit into numeric columns."""
    policies = get_current_policies(inventory, "raterange", "timelimit")
    return policies.withColumn("rates", tariffs.parse_hourly_rates("raterange")).select(
        "spaceid",
        array_min("rates").alias("min_rate"),
        array_max("rates").alias("max_rate"),
        tariffs.day_cap("raterange").alias("day_cap"),
        tariffs.limit_minutes("timelimit").alias("limit_minutes"),
    )


def build_policy_history(
    inventory: DataFrame, tracked_columns: Sequence[str] = INVENTORY.attributes
) -> DataFrame:
    """Build an SCD Type 2 history of each space's ``tracked_columns``, bounded by run ids.

    Runs can be incomplete, so a space missing from a run does not close its current version.
    Each window partition holds one row per run for a single space.
    """
    run_window = Window.partitionBy("spaceid").orderBy(RUN_ID)
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    policy = struct(*tracked_columns)
    snapshots = first_per_key(
        _drop_null_space_ids(inventory),
        ["spaceid", RUN_ID],
        _tiebreak_order(tracked_columns),
    )
    with_change_flag = snapshots.withColumns(
        {
            "is_change": ~policy.eqNullSafe(lag(policy).over(run_window)),
            "previous_run": lag(RUN_ID).over(run_window),
            "final_run": F.max(RUN_ID).over(unbounded_window),
        }
    )
    return with_change_flag.filter("is_change").select(
        "spaceid",
        row_number().over(run_window).alias("version"),
        *tracked_columns,
        col(RUN_ID).alias("valid_from"),
        lead(RUN_ID).over(run_window).alias("valid_to"),
        coalesce(lead("previous_run").over(run_window), "final_run").alias("last_seen"),
    )


def _drop_null_space_ids(inventory: DataFrame) -> DataFrame:
    return inventory.filter(col("spaceid").isNotNull())


def _tiebreak_order(columns: Sequence[str]) -> list[Column]:
    """Return the sort order that breaks ties between a space's rows within a run.

    Attributes after the last requested column cannot affect the result, so they are omitted.
    """
    last_idx = max(map(INVENTORY.attributes.index, columns))
    return asc_nulls_last_order(*INVENTORY.attributes[: last_idx + 1])
