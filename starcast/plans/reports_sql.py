"""DuckDB reference SQL for the error reports and audits."""

from starcast.plans.businesses_sql import (
    BUSINESS_MEAN,
    CURRENT_BUSINESSES,
    FLAGGED_CATEGORIES,
    LATEST_RECORDS,
    WHITESPACE_PATTERN,
    TRIMMED_NAMES,
)
from starcast.plans.users_sql import CURRENT_ACCOUNTS, CURRENT_USERS, HISTORY, USER_MEAN

ALL_FOLDS = (
    f"{HISTORY} UNION ALL SELECT 'test', user_id, business_id, stars FROM ratings_test"
)

BASELINE_PREDICTIONS = f"""
SELECT *, least(5, greatest(1, raw_prediction)) AS prediction, abs(prediction - stars) AS abs_error
FROM (SELECT line_no, user_id, business_id, t.stars,
             coalesce(user_stars, {USER_MEAN}) + coalesce(b.stars - {BUSINESS_MEAN}, 0)
                 AS raw_prediction
      FROM ratings_test t LEFT JOIN ({CURRENT_USERS}) USING (user_id)
      LEFT JOIN ({CURRENT_BUSINESSES}) b USING (business_id))
"""

BASELINE_RMSE = f"""
WITH known AS (
    SELECT fold, r.stars, coalesce(user_stars, {USER_MEAN}) AS "user",
           coalesce(b.stars, {BUSINESS_MEAN}) AS business, {BUSINESS_MEAN} AS business_mean
    FROM ({ALL_FOLDS}) r LEFT JOIN ({CURRENT_USERS}) USING (user_id)
    LEFT JOIN ({CURRENT_BUSINESSES}) b USING (business_id)
), predicted AS (
    SELECT *, (SELECT avg(stars) FROM ratings_train) AS mean,
           "user" + business - business_mean AS sum_raw,
           least(5, greatest(1, sum_raw)) AS sum_clipped
    FROM known
)
SELECT fold, predictor, count(stars) AS n_rated, sqrt(avg((value - stars) ** 2)) AS rmse
FROM predicted UNPIVOT (value FOR predictor IN (mean, "user", business, sum_raw, sum_clipped))
GROUP BY ALL
"""

ERROR_HISTOGRAM = f"""
SELECT bin_no, if(bin_no = 4, '>=4', '>=' || bin_no || ' and <' || (bin_no + 1)) AS bin_label,
       count(abs_error) AS n_rows
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS bin_no) LEFT JOIN ({BASELINE_PREDICTIONS})
  ON abs_error >= bin_no AND abs_error < if(bin_no = 4, 'inf'::DOUBLE, bin_no + 1)
GROUP BY bin_no
"""

COLD_START_ERRORS = f"""
SELECT CASE WHEN user_id NOT IN (SELECT user_id FROM user_accounts) THEN 'unknown'
            WHEN user_id NOT IN (SELECT user_id FROM ({HISTORY})) THEN 'new'
            ELSE 'seen' END AS user_status,
       CASE WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown'
            WHEN business_id NOT IN (SELECT business_id FROM ({HISTORY})) THEN 'new'
            ELSE 'seen' END AS business_status,
       count(*) AS n_rows, count(stars) AS n_rated, sqrt(avg(abs_error ** 2)) AS rmse,
       avg(prediction - stars) AS mean_error
FROM ({BASELINE_PREDICTIONS}) GROUP BY 1, 2
"""

ERRORS_BY_SEGMENT = f"""
WITH segments AS (
    SELECT business_id, 'city' AS dimension, city AS segment FROM ({CURRENT_BUSINESSES})
    UNION ALL SELECT business_id, 'price', price_range::VARCHAR FROM ({CURRENT_BUSINESSES})
    UNION ALL SELECT business_id, 'category', category FROM ({FLAGGED_CATEGORIES})
)
SELECT dimension, segment, count(*) AS n_rated, sqrt(avg(abs_error ** 2)) AS rmse,
       avg(abs_error) AS mae
FROM ({BASELINE_PREDICTIONS}) JOIN segments USING (business_id)
WHERE stars IS NOT NULL GROUP BY ALL
"""

ERRORS_BY_CITY = f"""
SELECT if(b.stars IS NULL, 'UNKNOWN', city) AS city, list(abs_error) AS errors
FROM ({BASELINE_PREDICTIONS}) p LEFT JOIN ({CURRENT_BUSINESSES}) b USING (business_id)
WHERE p.stars IS NOT NULL GROUP BY 1
"""

EXACT_DISTINCT_RATERS = f"""
WITH segments AS (
    SELECT business_id, 'city' AS dimension, city AS segment FROM ({LATEST_RECORDS})
    UNION SELECT business_id, 'all', 'all' FROM businesses
    UNION SELECT business_id, 'category', category
          FROM ({LATEST_RECORDS}) JOIN ({TRIMMED_NAMES}) USING (line_no)
)
SELECT dimension, segment, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters
FROM ({HISTORY}) JOIN segments USING (business_id) GROUP BY ALL
"""

DOMINANT_BUSINESSES = f"""
SELECT business_id, count(*) AS n_ratings, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM ({HISTORY}) GROUP BY business_id QUALIFY n_ratings * 1000 >= n_total
"""

FOLD_OVERLAP = " UNION ALL ".join(
    f"""
    SELECT '{fold}' AS fold, '{name}' AS against, count(*) AS n_rows, count(given) AS n_leaked,
           count(*) FILTER (list_contains(given, stars)) AS n_same_stars,
           count(DISTINCT (user_id, business_id)) FILTER (given IS NOT NULL) AS n_shared_pairs
    FROM ratings_{fold}
    LEFT JOIN (SELECT user_id, business_id, list(stars) AS given FROM {table} GROUP BY ALL)
    USING (user_id, business_id)
    """
    for fold, name, table in (
        ("val", "train", "ratings_train"),
        ("test", "train", "ratings_train"),
        ("test", "val", "ratings_val"),
        ("test", "history", f"({HISTORY})"),
    )
)

KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS id_column, count(*) AS n_rows,
           count(*) - count(id) AS n_null, count(DISTINCT id) AS n_ids,
           count(id) FILTER (missing) AS n_unknown_rows,
           count(DISTINCT id) FILTER (missing) AS n_unknown_ids, max(copies) AS max_rows_per_id
    FROM (SELECT {key} AS id, {key} NOT IN (SELECT {key} FROM {dim_table}) AS missing,
                 count({key}) OVER (PARTITION BY {key}) AS copies
          FROM {table})
    """
    for key, dim_table, *other_tables in (
        ("user_id", "user_accounts"),
        ("business_id", "businesses", "checkins", "photos", "tips"),
    )
    for table in (
        "ratings_train",
        "ratings_val",
        "ratings_test",
        dim_table,
        *other_tables,
    )
)

_PRICE = "attributes['RestaurantsPriceRange2']"
_TV = "attributes['HasTV']"
_RAW_ACCOUNTS = f"""
SELECT raw.*, typed.member_since AS day
FROM user_accounts raw JOIN ({CURRENT_ACCOUNTS}) typed USING (line_no)
"""

DEFAULTED_FIELDS = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, count(*) AS n_records, count(*) - count({expr}) AS n_missing,
           count({expr}) FILTER ({is_invalid}) AS n_unusable
    FROM ({source_query})
    """
    for field, source_query, expr, is_invalid in (
        (
            "city",
            LATEST_RECORDS,
            "city",
            f"regexp_full_match(city, '{WHITESPACE_PATTERN}*')",
        ),
        (
            "categories",
            LATEST_RECORDS,
            "categories",
            f"regexp_full_match(categories, '{WHITESPACE_PATTERN}*')",
        ),
        ("is_open", LATEST_RECORDS, "is_open", "is_open NOT IN (0, 1)"),
        (
            "price",
            LATEST_RECORDS,
            _PRICE,
            f"NOT regexp_full_match({_PRICE}, '[0-9]{{1,9}}')",
        ),
        ("has_tv", LATEST_RECORDS, _TV, f"{_TV} NOT IN ('True', 'False')"),
        (
            "position",
            LATEST_RECORDS,
            "latitude + longitude",
            "abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)",
        ),
        ("member_since", _RAW_ACCOUNTS, "member_since", "day IS NULL"),
        ("fans", _RAW_ACCOUNTS, "fans", "fans < 0"),
    )
)
