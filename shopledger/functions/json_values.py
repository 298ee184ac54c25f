"""Strictly typed JSON access using Spark's variant type.

``from_json`` coerces between strings and numbers, and rejects an entire array if one element is
invalid. These functions return a value only if it has the requested JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def with_parsed_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse ``json_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON value.

    Enables ``spark.sql.variant.allowDuplicateKeys`` on the session, so duplicate keys keep their last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after the first value. To detect it, wrap the input in an array
    # with its hash as a sentinel, which is the second element only if the input was exactly one value.
    sentinel = xxhash64(json_col)
    wrapped = try_parse_json(
        concat(lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]"))
    )
    # The generator blocks predicate pushdown, so each string is parsed once however many filters use it.
    parsed_df = df.withColumn(output_col, explode(array(wrapped)))
    is_valid = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return parsed_df.withColumn(
        output_col, when(is_valid, try_variant_get(output_col, "$[0]", "variant"))
    )


def with_json_fields(
    df: DataFrame, variant_col: str, paths: Mapping[str, str]
) -> DataFrame:
    """Add a variant column for each name and dotted JSON path in ``paths``. Missing fields are null.

    Using separate columns means each field is extracted once, however often it is referenced downstream.
    """
    return df.withColumns(
        {
            name: try_variant_get(variant_col, f"$.{path}", "variant")
            for name, path in paths.items()
        }
    )


def json_object_as_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Return null for other types."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_array_elements(value: Column) -> Column:
    """Convert a JSON array to an array of variants. Return null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object. Missing values count as null."""
    variant_type = schema_of_variant(value)
    return (
        when(value.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type.isin("BOOLEAN", "STRING"), lower(variant_type))
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def is_blank(value: Column) -> Column:
    """Check whether a value is missing, JSON null or an empty string."""
    return (
        value.isNull()
        | is_variant_null(value)
        | cast_json_value(value, "string").eqNullSafe("")
    )


def cast_json_value(value: Column, target_type: str) -> Column:
    """Cast a variant to a string or numeric Spark type. Return null on a JSON type mismatch or overflow.

    Decimals are rounded half up.
    """
    variant_type = schema_of_variant(value)
    converted = try_variant_get(value, "$", target_type)
    if target_type == "string":
        return when(variant_type == "STRING", converted)
    if target_type in ("int", "bigint"):
        return when(variant_type == "BIGINT", converted)
    number = when(~variant_type.isin("STRING", "BOOLEAN"), converted)
    return (
        when(F.abs(converted) < float("inf"), number)
        if target_type == "double"
        else number
    )
