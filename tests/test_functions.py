"""Unit tests for column expressions. The malformed inputs are synthetic."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, parse_json

from starcast.functions import (
    attributes,
    categories,
    geo,
    metrics,
    numbers,
    strict_json,
    text,
)
from starcast.session import create_local_dataframe


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on values of a given SQL type."""

    def evaluate(column_fn, values, sql_type="string"):
        df = create_local_dataframe(spark, zip(values), f"value {sql_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def assert_maps(apply, column_fn, cases: dict, sql_type="string"):
    assert dict(zip(cases, apply(column_fn, cases, sql_type), strict=True)) == cases


def test_trimming_removes_only_unicode_whitespace(apply):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b",
        zero_width: zero_width,
        None: None,
    }
    assert_maps(apply, text.trimmed, cases)
    assert_maps(
        apply, text.is_blank, {"": True, "\t\xa0": True, " a ": False, None: None}
    )


def test_parses_only_plain_integers_and_decimals(apply):
    invalid_cases = dict.fromkeys(
        ["", " 1", "1\n", "+1", "1e1", "1234567890", "٣", "NaN", None]
    )
    assert_maps(
        apply, text.plain_integer, invalid_cases | {"007": 7, "-1": None, "3.5": None}
    )
    assert_maps(
        apply, text.plain_decimal, invalid_cases | {"-2.50": -2.5, "4": 4.0, "4.": None}
    )


def test_parses_only_valid_dates(apply):
    invalid_cases = dict.fromkeys(
        ["", "2013-02-30", "2019-10", "0000-01-01", "2015-01-01 10:00", None]
    )
    assert_maps(
        apply,
        text.readable_date,
        invalid_cases | {"2010-1-5": datetime.date(2010, 1, 5)},
    )


def test_exact_and_trimmed_category_splits_differ(apply):
    exact_cases = {None: [], " ": [], "A,B": ["A,B"], "A,  B, ": ["A", " B", ""]}
    trimmed_cases = {None: [], " ": [], "A,B": ["A", "B"], "A,  B, ": ["A", "B"]}
    assert_maps(apply, categories.exact_tokens, exact_cases)
    assert_maps(apply, categories.trimmed_names, trimmed_cases)


def test_clip_preserves_null_and_nan(apply):
    *clipped, nan = apply(numbers.clip, [0.2, 3.0, 5.7, None, math.nan], "double")
    assert clipped == [1.0, 3.0, 5.0, None]
    assert math.isnan(nan)


def test_grid_index_truncates_toward_zero_without_overflow(apply):
    cases = {0.004: 0, -0.004: 0, 0.005: 1, -0.005: -1, 1e300: 2**62, None: None}
    assert_maps(
        apply, lambda degrees: geo.grid_index(degrees, lit(0.5)), cases, "double"
    )


def test_encodes_attributes_as_numeric_features(apply):
    raw_attributes = {
        "a": "True",
        "b": "12",
        "c": "None",
        "d": "free",
        "e": "{'x': False, 'y': None}",
    }
    [features] = apply(
        attributes.attribute_features, [raw_attributes], "map<string, string>"
    )
    assert dict(features) == {"a": 1.0, "b": 12.0, "d=free": 1.0, "e.x": 0.0}


def test_slot_total_handles_nulls_and_overflow(apply):
    slots = [None, {}, {"a": None, "b": 2**32, "c": 1}, {"a": 2**63 - 1, "b": 1}]
    assert apply(attributes.slot_total, slots, "map<string, bigint>") == [
        0,
        0,
        2**32 + 1,
        0,
    ]


def test_error_on_bin_boundary_falls_in_upper_bin(spark):
    errors_df = create_local_dataframe(
        spark, zip([0.0, -0.999, 1.0, -2.0, 4.0, 9.0, None]), "error double"
    )
    assert tuple(errors_df.agg(*metrics.error_bin_counts(col("error"))).first()) == (
        2,
        1,
        1,
        0,
        2,
    )


def test_parse_object_accepts_only_a_single_strict_json_object(apply):
    valid = ['{"a":1}', ' {"a": [1, {"b": null}]}\t', "{}", '{"end":3}']
    invalid = [
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"end":0}]',
        "{} x",
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(
        apply, lambda line: strict_json.parse_object(line, ["a"]).isNotNull(), cases
    )


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (strict_json.json_string, {'"7"': "7", "7": None, "null": None, '["a"]': None}),
        (
            strict_json.json_integer,
            {"-7": -7, "7.0": None, "7e0": None, "9" * 20: None},
        ),
        (
            strict_json.json_number,
            {"7": 7.0, "0.1": 0.1, "2e1": 20.0, '"7"': None, "1e999": None},
        ),
        (
            strict_json.json_as_text,
            {"true": "True", '"true"': "true", "3": "3", "3.0": "3.0"},
        ),
    ],
    ids=["string", "integer", "number", "text"],
)
def test_json_extractors_respect_value_types(apply, read, cases):
    assert_maps(apply, lambda value: read(parse_json(value)), cases)
