"""Parsers that convert JSON Lines files into typed table columns.

Each parser keeps all lines and adds an outcome. A line is rejected as 'bad_json' unless it is
exactly one object with distinct keys, as 'bad_id' unless its id is a string, and as 'bad_number'
if a required number is missing or quoted. An optional field of the wrong type becomes null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform_values, when

from starcast.functions.strict_json import (
    json_as_text,
    json_integer,
    json_members,
    json_number,
    json_string,
    parse_object,
)
from starcast.functions.text import is_blank
from starcast.operators.businesses import UNKNOWN_CITY
from starcast.sources.lines import with_outcome, with_parsed


@dataclass(frozen=True)
class Field:
    """Parsing rules for one column. `expected` marks fields that the model's features need."""

    column: str
    read: Callable[[Column], Column]
    if_absent: object = None
    reject_as: str | None = None
    json_key: str | None = None
    expected: bool = True

    @property
    def key(self) -> str:
        return self.json_key or self.column

    def value(self, record: Column) -> Column:
        """Return the typed value. A missing key gets the default; an explicit null stays null."""
        raw_value = record[self.key]
        return when(raw_value.isNotNull(), self.read(raw_value)).otherwise(
            self.if_absent
        )


def _make_map_parser(parse: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: transform_values(
        json_members(value), lambda _, member: parse(member)
    )


_BUSINESS_ID = Field("business_id", json_string, reject_as="bad_id")

BUSINESS_FIELDS = (
    _BUSINESS_ID,
    Field("stars", json_number, reject_as="bad_number"),
    Field("review_count", json_integer, reject_as="bad_number"),
    Field("city", json_string, if_absent=UNKNOWN_CITY),
    Field("state_code", json_string, expected=False),
    Field("latitude", json_number),
    Field("longitude", json_number),
    Field("is_open", partial(json_integer, sql_type="int"), if_absent=1),
    Field("attributes", _make_map_parser(json_as_text)),
    Field("categories", json_string, if_absent=""),
)
CHECKIN_FIELDS = (
    _BUSINESS_ID,
    Field("slots", _make_map_parser(json_integer), json_key="time"),
)
PHOTO_FIELDS = (_BUSINESS_ID,)
TIP_FIELDS = (
    _BUSINESS_ID,
    Field(
        "tipped_at",
        lambda value: json_string(value).try_cast("timestamp_ntz"),
        expected=False,
    ),
)


def user_fields(sign_up_key: str = "member_since") -> tuple[Field, ...]:
    """Return the user record fields, reading the sign-up date from `sign_up_key`."""
    return (
        Field("user_id", json_string, reject_as="bad_id"),
        Field("average_stars", json_number, reject_as="bad_number"),
        Field("review_count", json_integer, reject_as="bad_number"),
        Field("member_since", json_string, json_key=sign_up_key),
        Field("fans", json_integer),
    )


def parse_record_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add typed columns, an outcome and a `given` struct of key-presence flags to each line."""
    line, record = col("raw_line"), col("record")
    parsed = with_parsed(
        lines_df, "record", parse_object(line, (field.key for field in fields))
    )
    typed = parsed.withColumns({field.column: field.value(record) for field in fields})
    reason = when(record.isNull(), "bad_json")
    for field in fields:
        if field.reject_as:
            reason = reason.when(col(field.column).isNull(), field.reject_as)
    has_key = struct(
        *(record[field.key].isNotNull().alias(field.key) for field in fields)
    )
    return with_outcome(
        typed.withColumn("given", has_key), is_blank(line), reason
    ).drop("record")
