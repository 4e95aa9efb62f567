"""Strict JSON parsing: truncated input or input with trailing content returns null.

Spark's parsers stop after the first value. To force them to consume the whole input, it is
wrapped in an array whose second element is a sentinel derived from the input's hash. Input that
closes the array early or adds elements cannot reproduce the sentinel.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    map_from_arrays,
    map_keys,
    regexp_replace,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from curbline.functions.casts import to_double
from curbline.functions.columns import ColumnOrName, as_column, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNQUOTED_FLOAT_PATTERN = r'("\s*:\s*)(-?\d+[.eE][-+\deE]+)(?=\s*[,}])'


def _parse_single_object(
    text: Column, data_type: str = "map<string,string>", sentinel_key: str = "end"
) -> Column:
    sentinel = xxhash64(text).cast("string")
    document = concat(
        lit("["), text, lit(f',{{"{sentinel_key}":"'), sentinel, lit('"}]')
    )
    parsed = from_json(document, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return let(
        parsed,
        lambda values: when(get(values, 1)[sentinel_key] == sentinel, get(values, 0)),
    )


def record_fields(payload: ColumnOrName) -> Column:
    """Parse a single JSON object's top-level fields into a string map; null for any other payload.

    Nested objects and arrays become JSON strings, and numbers keep their original formatting.
    """
    text = as_column(payload)
    fields = _parse_single_object(text)
    # The parser would turn 68.50 into 68.5 and 0.00001 into 1.0E-5, so the rare record with
    # unquoted floats is parsed a second time with those values quoted.
    quoted_fields = _parse_single_object(
        regexp_replace(text, _UNQUOTED_FLOAT_PATTERN, '$1"$2"')
    )
    restored_fields = transform_values(
        fields,
        lambda key, value: coalesce(
            when(value.rlike(r"\A-?\d+\."), quoted_fields[key]), value
        ),
    )
    return when(text.rlike(_UNQUOTED_FLOAT_PATTERN), restored_fields).otherwise(fields)


def parse_record_struct(payload: ColumnOrName, schema: StructType) -> Column:
    """Parse like :func:`record_fields`, but only the string fields in ``schema``, which is faster."""
    text = as_column(payload)
    normalized_json = when(
        text.rlike(_UNQUOTED_FLOAT_PATTERN), to_json(record_fields(text))
    ).otherwise(text)
    return let(
        normalized_json,
        lambda x: _parse_single_object(x, schema.simpleString(), schema.names[0]),
    )


def to_variant(value: ColumnOrName) -> Column:
    """Parse a JSON string as a variant, keeping the first value of any duplicate key."""
    text = as_column(value)
    sentinel = xxhash64(text).cast("string")

    def unwrap(values: Column) -> Column:
        deduplicated = let(_parse_single_object(text), _deduplicate_keys)
        first = try_variant_get(values, "$[0]", "variant")
        return when(values.isNull(), deduplicated).when(
            get_variant_string(values, "$[1]") == sentinel, first
        )

    document = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    # An object whose only closing brace ends the input has no trailing content: skip the sentinel.
    is_flat = text.startswith("{") & (instr(text, "}") == length(text))
    return coalesce(
        when(is_flat, try_parse_json(text)),
        when(text.isNotNull(), let(try_parse_json(document), unwrap)),
    )


def _deduplicate_keys(fields: Column) -> Column:
    """Rebuild an object from its string map without duplicate keys, which variants cannot hold."""
    keys = array_distinct(map_keys(fields))

    def parse_field(key: Column) -> Column:
        nested = when(fields[key].rlike(r"\A[\[{]"), try_parse_json(fields[key]))
        return coalesce(nested, fields[key].cast("variant"))

    return to_variant_object(map_from_arrays(keys, transform(keys, parse_field)))


def get_variant_string(value: ColumnOrName, path: str) -> Column:
    """Extract the string at ``path`` from a variant."""
    return try_variant_get(value, path, "string")


def get_variant_number(value: ColumnOrName, path: str) -> Column:
    """Extract the quoted or unquoted number at ``path`` from a variant as a double."""
    return to_double(get_variant_string(value, path), allow_exponent=True)


def is_object(value: ColumnOrName) -> Column:
    """Check whether a variant is an object."""
    return try_variant_get(value, "$", "map<string,variant>").isNotNull()
