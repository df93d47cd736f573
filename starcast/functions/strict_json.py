"""Strict JSON parsing built on Spark's VARIANT type.

Spark's JSON source is too permissive to validate a delivery: it coerces 7 to "7", ignores content
after the first value and treats a missing key as null. A variant preserves each value's type.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    initcap,
    lit,
    map_entries,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_object(line: Column, keys: Iterable[str]) -> Column:
    """Parse `keys` into a struct of variants, or null unless the line is exactly one JSON object.

    A missing key becomes SQL null, whereas an explicit JSON null becomes a variant null.
    """
    # The parser ignores trailing content. Wrap the line in an array that ends with its own hash
    # as a sentinel, which the parser can only reach by consuming the entire line.
    sentinel = xxhash64(line)
    wrapped = concat(
        lit("["), line, lit(',{"end":'), sentinel.cast("string"), lit("}]")
    )
    fields = ", ".join(f"`{key}`: variant" for key in (*keys, "end"))
    objects = try_variant_get(try_parse_json(wrapped), "$", f"array<struct<{fields}>>")

    def unwrap_if_complete(parsed: Column) -> Column:
        return when(
            get(parsed, 1)["end"].try_cast("bigint") == sentinel, get(parsed, 0)
        )

    # Bind the result to a lambda variable so that repeated references parse the line only once.
    return transform(array(objects), unwrap_if_complete)[0]


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Return the value if it has no fraction or exponent and fits `sql_type`, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))


def json_number(value: Column) -> Column:
    """Return the value if it is a JSON number that fits a finite double, otherwise null."""
    number = value.try_cast("double")
    is_number = substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return when(is_number & (F.abs(number) < float("inf")), number)


def json_members(value: Column) -> Column:
    """Return the value as a map of variants if it is a JSON object, otherwise null."""
    return try_variant_get(value, "$", "map<string, variant>")


def json_as_text(value: Column) -> Column:
    """Convert a JSON value to the string format used in attribute maps.

    For example, true becomes 'True', 3 '3', 3.0 '3.0' and {"kerb": true} "{'kerb': True}".
    """

    def format_entry(entry: Column) -> Column:
        text = coalesce(_scalar_as_text(entry["value"]), lit("None"))
        return concat(lit("'"), entry["key"], lit("': "), text)

    entries = array_join(
        transform(map_entries(json_members(value)), format_entry), ", "
    )
    return coalesce(concat(lit("{"), entries, lit("}")), _scalar_as_text(value))


def _scalar_as_text(value: Column) -> Column:
    data_type = schema_of_variant(value)
    text = value.try_cast("string")
    return (
        when(data_type == "BOOLEAN", initcap(text))
        .when(data_type.startswith("DECIMAL"), value.try_cast("double").cast("string"))
        .otherwise(text)
    )
