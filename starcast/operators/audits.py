"""Data quality checks on the inputs, to be reviewed before relying on a run's results.

Tables are compared with a union and per-key counts instead of a join, so skewed keys are partially
aggregated within each task before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from starcast.functions.attributes import PRICE_KEY, TV_KEY, attribute
from starcast.functions.geo import has_coordinates, has_valid_coordinates
from starcast.functions.text import is_blank, plain_integer, readable_date
from starcast.operators.businesses import get_latest_business_records
from starcast.operators.ordering import get_latest_records

# Each entry is (fold to check, reference set name, folds in the reference set).
FOLD_CHECKS = (
    ("val", "train", ("train",)),
    ("test", "train", ("train",)),
    ("test", "val", ("val",)),
    ("test", "history", ("train", "val")),
)
_FOLDS = ("train", "val", "test")


def _build_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Build one report row per mapping of labels and aggregates, all in a single pass."""
    structs = [
        struct(*(lit(v).alias(name) for name, v in spec.items())) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines")).fillna(0)


def fold_overlap(ratings: DataFrame) -> DataFrame:
    """Count the rows and pairs that also occur in the reference set, for each of `FOLD_CHECKS`."""

    def count_overlap(fold: str, ref_folds: Sequence[str]) -> Column:
        return when(
            sum(col(ref_fold) for ref_fold in ref_folds) > 0, col(fold)
        ).otherwise(0)

    per_rating = ratings.groupBy("user_id", "business_id", "stars").agg(
        *(count_if(col("fold") == fold).alias(fold) for fold in _FOLDS)
    )
    per_pair = per_rating.groupBy("user_id", "business_id").agg(
        *(F.sum(fold).alias(fold) for fold in _FOLDS),
        *(
            F.sum(count_overlap(fold, ref_folds)).alias(f"{fold}_as_{ref_name}")
            for fold, ref_name, ref_folds in FOLD_CHECKS
        ),
    )
    row_specs = (
        {
            "fold": fold,
            "against": ref_name,
            "n_rows": F.sum(fold),
            "n_leaked": F.sum(count_overlap(fold, ref_folds)),
            "n_same_stars": F.sum(f"{fold}_as_{ref_name}"),
            "n_shared_pairs": count_if(count_overlap(fold, ref_folds) > 0),
        }
        for fold, ref_name, ref_folds in FOLD_CHECKS
    )
    return _build_report(per_pair, row_specs)


def audit_key(tables: Mapping[str, DataFrame], key: str, ref_table: str) -> DataFrame:
    """Report per table: null IDs, distinct IDs, IDs not in `ref_table` and max rows per ID."""
    id_dfs = (df.select(key, lit(name).alias("source")) for name, df in tables.items())
    counts = (count_if(col("source") == name).alias(name) for name in tables)
    per_id = reduce(DataFrame.unionByName, id_dfs).groupBy(key).agg(*counts)
    has_key = col(key).isNotNull()
    is_orphan = has_key & (col(ref_table) == 0)
    row_specs = (
        {
            "table_name": name,
            "id_column": key,
            "n_rows": F.sum(name),
            "n_null": F.sum(when(~has_key, col(name))),
            "n_ids": count_if(has_key & (col(name) > 0)),
            "n_unknown_rows": F.sum(when(is_orphan, col(name))),
            "n_unknown_ids": count_if(is_orphan & (col(name) > 0)),
            "max_rows_per_id": F.max(when(has_key, col(name))),
        }
        for name in tables
    )
    return _build_report(per_id, row_specs)


def audit_business_fields(records: DataFrame) -> DataFrame:
    """Count missing and invalid values per listing field in the latest business records."""
    fields = (
        "city",
        "categories",
        "is_open",
        "price",
        "has_tv",
        "latitude",
        "longitude",
    )
    attributes = col("attributes")
    flattened = records.withColumns(
        {
            "price": attribute(attributes, PRICE_KEY),
            "has_tv": attribute(attributes, TV_KEY),
        }
    )
    city, categories, is_open, price, has_tv, latitude, longitude = map(col, fields)
    bad_coords = ~has_valid_coordinates(latitude, longitude) | (
        (latitude == 0) & (longitude == 0)
    )
    checks = {
        "city": (city.isNull(), is_blank(city)),
        "categories": (categories.isNull(), is_blank(categories)),
        "is_open": (is_open.isNull(), ~is_open.isin(0, 1)),
        "price": (price.isNull(), plain_integer(price).isNull()),
        "has_tv": (has_tv.isNull(), ~has_tv.isin("True", "False")),
        "position": (~has_coordinates(latitude, longitude), bad_coords),
    }
    return _audit_fields(get_latest_business_records(flattened, *fields), checks)


def audit_account_fields(accounts: DataFrame) -> DataFrame:
    """Count missing and invalid values per field in the latest account records."""
    member_since = col("member_since")
    fans = col("fans")
    latest = get_latest_records(
        accounts.select("line_no", "user_id", member_since, fans), "user_id"
    )
    checks = {
        "member_since": (member_since.isNull(), readable_date(member_since).isNull()),
        "fans": (fans.isNull(), fans < 0),
    }
    return _audit_fields(latest, checks)


def _audit_fields(
    records: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    row_specs = (
        {
            "field": field,
            "n_records": count("*"),
            "n_missing": count_if(is_missing),
            "n_unusable": count_if(~is_missing & is_invalid),
        }
        for field, (is_missing, is_invalid) in checks.items()
    )
    return _build_report(records, row_specs)
