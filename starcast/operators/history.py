"""Per-user rating histories. No feature or model depends on these lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    size,
    sort_array,
    struct,
    transform,
)

from starcast.operators.ordering import with_group_rank

PAGE_SIZE = 1000


def paginate_user_ratings(ratings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each user's ratings, sorted by business and stars, into numbered pages.

    This scales to users with any number of ratings: the sort is distributed across tasks and no
    output row holds more than `page_size` ratings.
    """
    ranked = with_group_rank(ratings, "user_id", ["business_id", "stars"], "place")
    page_no = ceil(col("place") / page_size).alias("page_no")
    entries = sort_array(collect_list(struct("business_id", "stars")))
    return ranked.groupBy("user_id", page_no).agg(entries.alias("history"))


def build_rating_lists(ratings: DataFrame) -> DataFrame:
    """List each user's ratings, sorted by business and stars, with rating and business counts.

    A user's entire list must fit in one row; `paginate_user_ratings` has no such limit. Duplicate
    ratings are shuffled as a count and only expanded in the output row.
    """
    counts = ratings.groupBy("user_id", "business_id", "stars").agg(
        count("*").alias("copies")
    )
    entries = sort_array(collect_list(struct("business_id", "stars", "copies")))
    per_user = counts.groupBy("user_id").agg(
        F.sum("copies").alias("n_ratings"), entries.alias("entries")
    )
    expanded_entries = transform(
        "entries",
        lambda e: array_repeat(e.dropFields("copies"), e["copies"].cast("int")),
    )
    return per_user.select(
        "user_id",
        "n_ratings",
        size(array_distinct("entries.business_id"))
        .cast("bigint")
        .alias("n_businesses"),
        flatten(expanded_entries).alias("history"),
    )
