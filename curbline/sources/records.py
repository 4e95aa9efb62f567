"""Parse sparse JSON records into DataFrames of string columns."""

import itertools
from collections.abc import Container, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, map_keys, to_json, when
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from curbline.datasets import LOAD_KIND, RUN_ID, Dataset
from curbline.functions.columns import quoted
from curbline.functions.json_text import record_fields, parse_record_struct
from curbline.operators.frames import select_without_inlining


def parse_records(feed_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with a ``fields`` map, null unless the payload is a single JSON object."""
    other_cols = [name for name in feed_df.columns if name != "payload"]
    return select_without_inlining(
        feed_df, *other_cols, record_fields("payload").alias("fields")
    )


def select_declared_fields(
    feed_df: DataFrame, dataset: Dataset, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols`` and the dataset's declared fields, dropping malformed records."""
    parsed_df = select_without_inlining(
        feed_df,
        *passthrough_cols,
        parse_record_struct("payload", dataset.schema).alias("record"),
    )
    return parsed_df.filter(col("record").isNotNull()).select(
        *passthrough_cols, "record.*"
    )


def discover_fields(
    records_df: DataFrame,
    dataset: Dataset,
    ignore_case: bool = False,
    reserved_names: Sequence[str] = (),
    expected_keys: Sequence[str] = (),
) -> list[Column]:
    """Return columns for all keys found in the records, declared or not, and for ``expected_keys``.

    Column names are lowercase. With ``ignore_case``, keys that differ only in case are coalesced
    into one column. Otherwise a declared column matches only its exact key, and any other key that
    collides with an existing column name or with ``reserved_names`` gets a numeric suffix.
    """
    keys_df = records_df.select(explode(map_keys("fields"))).distinct()
    # Parquet requires at least one column, even if the records have no keys.
    keys = sorted({*expected_keys, *(key for (key,) in keys_df.collect())}) or [
        dataset.key
    ]

    keys_by_column = {name: [name] for name in dataset.columns if name in keys}
    used_names = {
        RUN_ID,
        LOAD_KIND,
        *reserved_names,
        *(() if ignore_case else dataset.columns),
    }
    for key in keys:
        if key not in dataset.columns:
            name = _make_unique_name(key.lower() or "unnamed", used_names)
            keys_by_column.setdefault(name, []).append(key)
            if not ignore_case:
                used_names.add(name)
    fields = col("fields")
    return [
        reduce(coalesce, (fields[key] for key in source_keys)).alias(name)
        for name, source_keys in keys_by_column.items()
    ]


def _make_unique_name(base_name: str, used_names: Container[str]) -> str:
    suffixed = (f"{base_name}_{suffix}" for suffix in itertools.count(2))
    return next(
        name
        for name in itertools.chain([base_name], suffixed)
        if name not in used_names
    )


def flatten_nested(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings, for sinks that support only scalar types."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    return df.withColumns(
        {
            field.name: to_json(quoted(field.name), {"ignoreNullFields": "false"})
            for field in df.schema
            if isinstance(field.dataType, nested_types)
        }
    )


def read_json_lines(
    spark: SparkSession, path: str, dataset: Dataset, quarantine_path: str
) -> DataFrame:
    """Read JSON Lines files with the declared schema and copy malformed lines to quarantine.

    ``quarantine_path`` must not exist yet. Each non-blank line produces a row. Malformed rows have
    only ``raw_text``, which is null for valid rows. Spark's JSON reader is not used because it
    partially parses truncated records, explodes arrays into rows and ignores trailing text.
    """
    lines_df = spark.read.text(path, lineSep="\n").filter(col("value").rlike(r"\S"))
    parsed_df = select_without_inlining(
        lines_df, "value", parse_record_struct("value", dataset.schema).alias("record")
    )
    is_malformed = col("record").isNull()
    parsed_df.filter(is_malformed).select(col("value").alias("raw_text")).write.parquet(
        quarantine_path
    )
    return parsed_df.select(
        "record.*", when(is_malformed, col("value")).alias("raw_text")
    )
