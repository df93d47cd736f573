"""Fuzz the line parsers against pure-Python reference parsers using corrupted synthetic lines."""

import json
import math
import random
import re

from pyspark.sql.functions import col

from starcast.functions.text import WHITE_SPACE
from starcast.operators.businesses import listings
from starcast.sources.delivery import Delivery
from tests.datasets import write_files

NOISE_TOKENS = [
    *"{}[]\",:.-+eE019 \t\\/'ntu\x00\x1f\x7f\x85\xa0é😀",
    "\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "null",
    "true",
    "NaN",
    "9" * 19,
]
BUSINESS_JSON = (
    '{"business_id":"b\\t1","stars":3.5,"review_count":12,"is_open":0,"city":"Al","latitude":-1.25,'
    '"attributes":{"HasTV":true,"RestaurantsPriceRange2":3},"x":[1,{"y":null}]}'
)


def generate_corrupted_lines(line: str, count: int) -> list[str]:
    rng, lines = random.Random(7), []
    for _ in range(count):
        text = line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *NOISE_TOKENS])
                + text[pos + rng.choice([0, 1, 4]) :]
            )
        lines.append(text)
    return lines


def refuse(constant: str):
    raise ValueError(constant)


def read_business(line: str) -> tuple | str:
    """Parse a business JSON line into a listing tuple, or return the rejection reason."""
    try:
        record = json.loads(line, parse_constant=refuse)
    except ValueError:
        return "bad_json"

    def get_string(key, default=None):
        value = record.get(key, default)
        return value if isinstance(value, str) else None

    def get_float(key):
        value = record.get(key)
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    def get_int(key, bits, default=None):
        value = record.get(key, default)
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    required = (
        get_string("business_id"),
        get_float("stars"),
        get_int("review_count", 63),
    )
    if None in required:
        return "bad_id" if required[0] is None else "bad_number"
    attributes = (
        record["attributes"] if isinstance(record.get("attributes"), dict) else {}
    )
    price = str(attributes.get("RestaurantsPriceRange2"))
    return (
        *required,
        get_int("is_open", 31, default=1),
        int(price) if re.fullmatch("[0-9]{1,9}", price) else 2,
        int(str(attributes.get("HasTV")) == "True"),
        get_string("city", default="UNKNOWN"),
        get_string("categories", default=""),
        get_float("latitude"),
        get_float("longitude"),
    )


def read_rating(line: str) -> tuple | str:
    user_id, *fields = line.strip(WHITE_SPACE).split(",")
    if not fields:
        return "too_few_fields"
    stars = fields[1].strip(WHITE_SPACE) if len(fields) > 1 else ""
    if not re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]+)?", stars):
        return "bad_rating"
    return user_id, fields[0], float(stars)


def assert_parse_results_match(parsed_df, accepted_df, expected: list):
    """Assert that accepted rows and rejection reasons match `expected` in file order."""
    rejected_df = parsed_df.filter(col("outcome") == "rejected").select(
        "line_no", "reason"
    )
    results = dict(rejected_df.collect()) | {
        row[0]: row[1:] for row in accepted_df.collect()
    }
    assert [results[line_no] for line_no in sorted(results)] == expected
    assert 100 < accepted_df.count() < len(expected) - 100


def test_business_parser_matches_reference(spark, tmp_path):
    lines = [BUSINESS_JSON, *generate_corrupted_lines(BUSINESS_JSON, 20_000)]
    delivery = Delivery(spark, write_files(tmp_path, {"business.json": lines}))
    accepted_df = listings(delivery.accepted("business.json"))
    assert_parse_results_match(
        delivery.lines("business.json"), accepted_df, list(map(read_business, lines))
    )


def test_rating_parser_matches_reference(spark, tmp_path):
    lines = generate_corrupted_lines("a user,a place,3.5", 20_000)
    delivery = Delivery(spark, write_files(tmp_path, {"train.csv": ["header", *lines]}))
    parsed_df = delivery.lines("train.csv")
    accepted_df = parsed_df.filter("outcome = 'accepted'")[
        "line_no", "user_id", "business_id", "stars"
    ]
    assert_parse_results_match(parsed_df, accepted_df, list(map(read_rating, lines)))
