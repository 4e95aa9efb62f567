"""Skew-resistant joins to lookup tables with few rows per join key.

One car park accounts for a tenth of all citations, and over half of all citations have no meter,
so a plain shuffle join would concentrate most of the work in one or two tasks.
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from curbline.functions.columns import constant_array, quoted
from curbline.storage.workspace import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
# A key outside the 1,000 most frequent can account for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 100_000
MAX_SALTS = 4096

_BYTES_PER_FIELD = 16


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        text = F.col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_BYTES_PER_FIELD)
    else:
        text = to_json(field.name)
    return coalesce(octet_length(text), lit(0)) + _BYTES_PER_FIELD


@dataclass(frozen=True)
class LookupTable:
    """A lookup table, its join key and whether it is small enough to broadcast."""

    rows: DataFrame
    key: str
    is_small: bool

    @classmethod
    def measured(cls, rows: DataFrame, key: str) -> "LookupTable":
        """Materialize an unbounded table and check its uncompressed size for broadcasting."""
        materialized_df = materialize(rows)
        size_bytes = materialized_df.agg(
            F.sum(sum(map(_estimate_field_bytes, materialized_df.schema), lit(0)))
        ).first()[0]
        return cls(materialized_df, key, (size_bytes or 0) <= BROADCAST_BYTES)

    @classmethod
    def bounded(cls, rows: DataFrame, key: str) -> "LookupTable":
        """Create a broadcast lookup from a table of bounded size, such as the seconds of a day."""
        return cls(rows, key, True)


def lookup(rows: DataFrame, *tables: LookupTable, how: str = "left") -> DataFrame:
    """Join ``rows`` to each table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    Small tables are broadcast. For large tables, one scan of the join keys detects hot keys
    (including null), which are salted across tasks. ``rows`` is never materialized.
    """
    large_tables = [table for table in tables if not table.is_small]
    hot_keys = (
        _find_hot_keys(rows, [table.key for table in large_tables])
        if large_tables
        else {}
    )
    if any(hot_keys.values()):
        rows = _with_row_ids(rows)
    for table in large_tables:
        if hot_keys[table.key]:
            rows = _salted_join(rows, table, hot_keys[table.key], how)
        else:
            rows = rows.join(table.rows, table.key, how)
    for table in tables:
        if table.is_small:
            rows = rows.join(broadcast(table.rows), table.key, how)
    return rows.drop("_row_id") if any(hot_keys.values()) else rows


def narrowed(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi join against the materialized table ``wanted``.

    This is a best-effort optimization that needs no shuffle: rows are matched on a hash of
    ``wanted``'s columns, and nothing is filtered if the hashes exceed the broadcast threshold.
    """
    if wanted.count() * _BYTES_PER_FIELD > BROADCAST_BYTES:
        return rows
    key_hash = xxhash64(*wanted.columns)
    hashes = broadcast(wanted.select(key_hash.alias("_wanted")))
    return rows.join(hashes, key_hash == F.col("_wanted"), "semi")


def _with_row_ids(rows: DataFrame) -> DataFrame:
    """Add unique ids, even to duplicate rows. Sorting within partitions makes them retry-safe."""
    columns = [
        (
            to_json(quoted(name))
            if re.search("map<|variant", dtype)
            else F.col(quoted(name))
        )
        for name, dtype in rows.dtypes
    ]
    sorted_df = rows.sortWithinPartitions(
        xxhash64(*columns, *(col.isNull() for col in columns))
    )
    return sorted_df.withColumn("_row_id", monotonically_increasing_id())


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> dict[str, list[dict]]:
    """Return the hot key hashes and their salt counts for each join key column."""
    hashes = rows.select(
        posexplode(array(*map(xxhash64, keys))).alias("column", "hash")
    )
    counts = (
        hashes.groupBy("column", "hash").count().filter(F.col("count") > ROWS_PER_SALT)
    )
    top_counts = counts.orderBy(desc("count")).limit(MAX_HOT_KEYS * len(keys))
    hot_keys = {key: [] for key in keys}
    for column_index, key_hash, count in top_counts.collect():
        num_salts = min(math.ceil(count / ROWS_PER_SALT), MAX_SALTS)
        hot_keys[keys[column_index]].append({"_hot_key": key_hash, "_salts": num_salts})
    return hot_keys


def _salted_join(
    rows: DataFrame, table: LookupTable, hot_keys: list[dict], how: str
) -> DataFrame:
    hot_key_rows = inline(
        constant_array(hot_keys, "struct<_hot_key: long, _salts: long>")
    )
    salt_counts_df = broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(hot_key_rows)
    )
    key_hash = xxhash64(F.col(table.key).try_cast(rows.schema[table.key].dataType))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(salt_counts_df, key_hash == F.col("_hot_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(rows, pmod(xxhash64("_row_id"), num_salts))
    replicated_df = add_salt(
        table.rows, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [table.key, "_salt"], how).drop("_salt")
