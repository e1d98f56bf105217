"""Strict parsing and lossless serialization of JSON objects."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tickbars.functions.columns import with_columns_evaluated_once

# Maps top-level keys to string values. Unlike a struct, it distinguishes missing keys from nulls.
JSON_MAP_TYPE = MapType(StringType(), StringType())

# Randomly generated per process so that it cannot collide with input data.
_END_SENTINEL = secrets.token_hex(8)

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add a column of ``text`` parsed with ``schema``, null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in a two-element array whose second element, a sentinel, is reached only if nothing
    follows the object. A struct schema must have a string field to hold the sentinel.
    """
    fields = [] if isinstance(schema, MapType) else schema.fields
    sentinel_key = next(
        (field.name for field in fields if field.dataType == StringType()), "end"
    )
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{sentinel_key}":"{_END_SENTINEL}"}}]')
    )
    parsed = F.from_json(wrapped, ArrayType(schema), _READ_OPTIONS)
    elements = F.col(output_col)
    is_single_object = F.get(elements, 1)[sentinel_key] == _END_SENTINEL
    return with_columns_evaluated_once(df, **{output_col: parsed}).withColumn(
        output_col, F.when(is_single_object, F.get(elements, 0))
    )


def keys_if_any_null(text: Column) -> Column:
    """Return the top-level keys of a JSON object if its text contains ``null``, otherwise null.

    The keys distinguish missing fields from explicit nulls, which a struct cannot. The substring
    check limits the second parse to the few rows that may need it.
    """
    return F.when(
        text.contains("null"),
        F.map_keys(F.from_json(text, JSON_MAP_TYPE, _READ_OPTIONS)),
    )


def get_json_field(json_map: Column, key: Column | str) -> Column:
    """Look up a key in a ``JSON_MAP_TYPE`` column, using the last value for duplicate keys."""
    keys = F.map_keys(json_map)
    position_from_end = F.array_position(F.reverse(keys), F.lit(key)).cast("int")
    return F.get(F.map_values(json_map), F.size(json_map) - position_from_end)


def to_json_bytes(*columns: Column | str) -> Column:
    """Serialize the columns as a UTF-8 JSON object with explicit nulls and UTC timestamps."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS).cast("binary")
