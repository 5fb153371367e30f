"""Strict parsing and type validation for JSON lines.

Spark's JSON reader is permissive: it coerces numbers to strings, unwraps arrays and ignores text
after the first value. Parsing to the variant type preserves each value's JSON type, so a line can
be validated against its declared schema, and dynamic keys remain accessible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
)

_JSON_OBJECT_SCHEMA = "map<string,variant>"


def parse_json_object(line: Column) -> Column:
    """Parse the line into a map of variants, or null unless it is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the line is wrapped in a
    two-element array whose second element must match the line's checksum.
    """
    checksum = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("[["), line, F.lit(","), checksum.cast("string"), F.lit("]]")
    )
    parsed = F.try_parse_json(wrapped).try_cast("array<array<variant>>")

    def unwrap(elements: Column) -> Column:
        is_complete = (F.size(elements) == 2) & (
            F.get(elements, 1).try_cast("bigint") == checksum
        )
        return F.when(is_complete, F.get(elements, 0).try_cast(_JSON_OBJECT_SCHEMA))

    return F.get(F.transform(parsed, unwrap), 0)


def has_type(value: Column, expected_type: DataType) -> Column:
    """Check whether a variant is missing, null or of the expected type, without coercion."""
    if isinstance(expected_type, MapType):
        variant_map = value.try_cast(_JSON_OBJECT_SCHEMA)
        is_object = variant_map.isNotNull()
        # String-valued maps accept any value type; nested values are kept as JSON strings.
        if not isinstance(expected_type.valueType, StringType):
            is_object &= all_have_type(variant_map, expected_type.valueType)
        return value.isNull() | F.is_variant_null(value) | is_object

    json_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    if isinstance(expected_type, StringType):
        return json_type.isin("VOID", "STRING")
    if isinstance(expected_type, LongType):
        return json_type.isin("VOID", "BIGINT")
    if isinstance(expected_type, IntegerType):
        in_range = value.try_cast(expected_type).isNotNull()
        return (json_type == "VOID") | ((json_type == "BIGINT") & in_range)
    if isinstance(expected_type, DoubleType):
        return json_type.rlike("^(VOID|BIGINT|DECIMAL|DOUBLE)")
    raise TypeError(f"JSON fields cannot be declared as {expected_type.simpleString()}")


def all_have_type(variant_map: Column, expected_type: DataType) -> Column:
    """Check whether every value in a map of variants is null or of the expected type."""
    return F.forall(
        F.map_values(variant_map), lambda value: has_type(value, expected_type)
    )
