"""Parse rating CSV files: a header, then unquoted positional user, business and rating fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, split, when

from starcast.functions.text import is_blank, plain_decimal, trimmed
from starcast.sources.lines import with_outcome, with_parsed

# Maps each rating file in a delivery to its fold. Only the test file may contain unrated pairs.
FOLD_BY_FILE = {"train.csv": "train", "val.csv": "val", "test.csv": "test"}
TEST_FILE = "test.csv"


def parse_rating_lines(
    lines: DataFrame, header: Column, allow_unrated: Column
) -> DataFrame:
    """Add `user_id`, `business_id`, `stars` and an outcome to each line. Supports streaming input.

    Blank lines and every occurrence of the header are skipped. IDs are preserved verbatim, and
    fields after the third are ignored.
    """
    line = col("raw_line")
    split_lines = with_parsed(lines, "fields", split(trimmed(line), ",", 4))
    rating_text = trimmed(coalesce(get("fields", 2), lit("")))
    parsed = with_parsed(split_lines, "stars", plain_decimal(rating_text)).withColumns(
        {"user_id": get("fields", 0), "business_id": get("fields", 1)}
    )
    is_valid = col("stars").isNotNull() | (allow_unrated & (rating_text == ""))
    reason = when(col("business_id").isNull(), "too_few_fields").when(
        ~is_valid, "bad_rating"
    )
    return with_outcome(parsed, is_blank(line) | line.eqNullSafe(header), reason).drop(
        "fields"
    )
