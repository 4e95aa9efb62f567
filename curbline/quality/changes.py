"""Change detection between two extracts of a dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, concat_ws, when

from curbline.datasets import Dataset
from curbline.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from curbline.operators.frames import union_all, union_tagged
from curbline.operators.lookup import LookupTable, lookup
from curbline.storage.workspace import materialize


def find_changed_records(
    dataset: Dataset, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return each ``inserted``, ``deleted`` or ``updated`` key with its ``changed_columns``.

    A key can have multiple rows in an extract, so each column is compared as a set of values.
    Fingerprints are compared first, so only the few updated keys need to be unpivoted.
    """
    key = dataset.key
    combined = union_tagged({"old": old_df, "new": new_df}, "side").filter(
        col(key).isNotNull()
    )
    in_old, in_new = col("in_old"), col("in_new")
    change_type = (
        when(~bool_or(in_old), "inserted")
        .when(~bool_or(in_new), "deleted")
        .otherwise("updated")
    )
    changed_keys = materialize(
        combined.withColumns(fingerprint(*dataset.attributes))
        .groupBy(key, *FINGERPRINT_COLUMNS)
        .agg(*_presence_flags())
        .groupBy(key)
        .agg(change_type.alias("change"), bool_and(in_old & in_new).alias("is_same"))
        .filter(~col("is_same"))
        .drop("is_same")
    )

    is_update = col("change") == "updated"
    updated_rows = lookup(
        combined, LookupTable.measured(changed_keys.filter(is_update), key), how="inner"
    )
    changed_columns = [
        F.max(when(col("column") == name, name)) for name in dataset.attributes
    ]
    updates = (
        updated_rows.unpivot(
            [key, "change", "side"], list(dataset.attributes), "column", "value"
        )
        .groupBy(key, "change", "column", "value")
        .agg(*_presence_flags())
        .filter(in_old != in_new)
        .groupBy(key, "change")
        .agg(concat_ws(",", *changed_columns).alias("changed_columns"))
    )
    return union_all([changed_keys.filter(~is_update), updates])


def _presence_flags() -> list[Column]:
    return [bool_or(col("side") == side).alias(f"in_{side}") for side in ("old", "new")]
