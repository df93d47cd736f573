"""Extract numeric features from business attribute maps and check-in time slots."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_values,
    regexp_extract_all,
    struct,
    transform,
    try_add,
    try_element_at,
    when,
    zip_with,
)

from starcast.functions.text import plain_integer

# Attribute keys used by the standard model, and the default for a missing price range.
PRICE_KEY = "RestaurantsPriceRange2"
TV_KEY = "HasTV"
DEFAULT_PRICE = 2

# Matches one flag in a nested attribute such as {'kerb': True, 'yard': False}.
_NESTED_FLAG_PATTERN = r"'([A-Za-z0-9_]+)': (True|False)"


def attribute(attributes: Column, key: str) -> Column:
    """Return the attribute's string value, or null if the map or key is missing."""
    return try_element_at(attributes, lit(key))


def integer_attribute(attributes: Column, key: str, default: int) -> Column:
    """Parse the attribute as an integer, falling back to `default` unless it is all digits."""
    return coalesce(plain_integer(attribute(attributes, key)), lit(default))


def flag_attribute(attributes: Column, key: str) -> Column:
    """Return 1 if the attribute is exactly 'True', otherwise 0."""
    return attribute(attributes, key).eqNullSafe("True").cast("int")


def attribute_features(attributes: Column) -> Column:
    """Flatten attributes into (feature, feature_value) structs; feature names may be duplicated.

    Booleans and integers keep their key, nested flags become `key.member`, and other values are
    one-hot encoded as `key=value`. Null, '' and 'None' values are skipped.
    """
    return flatten(transform(map_entries(attributes), _parse_attribute_entry))


def _parse_attribute_entry(entry: Column) -> Column:
    key, text = entry["key"], entry["value"]
    nested_flags = zip_with(
        regexp_extract_all(text, lit(_NESTED_FLAG_PATTERN), 1),
        regexp_extract_all(text, lit(_NESTED_FLAG_PATTERN), 2),
        lambda name, flag: _feature_struct(concat_ws(".", key, name), flag == "True"),
    )
    number = (
        when(text == "True", 1).when(text == "False", 0).otherwise(plain_integer(text))
    )
    return (
        when(text.isNull() | text.isin("", "None"), array())
        .when(text.startswith("{"), nested_flags)
        .when(number.isNotNull(), array(_feature_struct(key, number)))
        .otherwise(array(_feature_struct(concat_ws("=", key, text), lit(1))))
    )


def _feature_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("feature"), value.cast("double").alias("feature_value"))


def slot_total(slots: Column) -> Column:
    """Sum a record's check-in counts across time slots; return 0 for a null map or on overflow."""
    zero = lit(0).cast("bigint")
    return coalesce(aggregate(array_compact(map_values(slots)), zero, try_add), zero)
