"""DuckDB SQL equivalents of the user queries."""

from starcast.plans.businesses_sql import (
    ATTRIBUTE_FEATURES,
    BUSINESS_MEAN,
    CURRENT_BUSINESSES,
    FLAGGED_CATEGORIES,
)

HISTORY = """
SELECT 'train' AS fold, user_id, business_id, stars FROM ratings_train
UNION ALL SELECT 'val', user_id, business_id, stars FROM ratings_val
"""

TYPED_ACCOUNTS = """
SELECT line_no, user_id, average_stars, review_count, coalesce(fans, 0) AS fans,
       CASE WHEN regexp_full_match(member_since, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND NOT starts_with(member_since, '0000')
            THEN try_cast(member_since AS DATE) END AS member_since
FROM user_accounts
"""

CURRENT_ACCOUNTS = f"""
SELECT *, coalesce(date_diff('day', member_since, reference_date), 0) AS tenure_days
FROM (SELECT *, max(coalesce(member_since, DATE '2000-01-01')) OVER () AS reference_date
      FROM ({TYPED_ACCOUNTS}) QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id))
"""

CURRENT_USERS = f"""
SELECT user_id, average_stars AS user_stars, review_count AS user_reviews,
       tenure_days AS user_tenure_days, fans AS user_fans, reference_date
FROM ({CURRENT_ACCOUNTS})
"""

USER_MEAN = f"(SELECT avg(user_stars) FROM ({CURRENT_USERS}))"

HISTORY_WITH_BUSINESSES = f"""
SELECT fold, user_id, business_id, h.stars, b.stars IS NOT NULL AS known,
       coalesce(b.stars, {BUSINESS_MEAN}) AS business_stars,
       coalesce(review_count, 0) AS business_reviews, coalesce(price_range, 2) AS price_range,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
FROM ({HISTORY}) h LEFT JOIN ({CURRENT_BUSINESSES}) b USING (business_id)
"""

RATING_LISTS = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT business_id) AS n_businesses,
       list(struct_pack(business_id, stars) ORDER BY business_id, stars) AS history
FROM ({HISTORY}) GROUP BY user_id
"""

RATING_PAGES = f"""
SELECT user_id, (place + 999) // 1000 AS page_no,
       list(struct_pack(business_id, stars) ORDER BY place) AS history
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY business_id, stars) AS place
      FROM ({HISTORY}))
GROUP BY ALL
"""

PROFILE_MEANS = """
avg(business_stars) AS profile_stars, avg(business_reviews) AS profile_reviews,
avg(price_range) AS profile_price, avg(latitude) AS profile_latitude,
avg(longitude) AS profile_longitude
"""

USER_PROFILES = f"""
SELECT user_id, count(*) AS n_ratings, {PROFILE_MEANS}
FROM ({HISTORY_WITH_BUSINESSES}) GROUP BY user_id
"""

PROFILE_OR_DEFAULT = f"""
coalesce(profile_stars, {BUSINESS_MEAN}) AS profile_stars,
coalesce(profile_reviews, 0) AS profile_reviews, coalesce(profile_price, 2) AS profile_price,
coalesce(profile_latitude, 0) AS profile_latitude,
coalesce(profile_longitude, 0) AS profile_longitude
"""

LEAVE_ONE_OUT_PROFILES = f"""
SELECT user_id, business_id, n_other, {PROFILE_OR_DEFAULT}
FROM (SELECT p.user_id, p.business_id, count(other.user_id) AS n_other, {PROFILE_MEANS}
      FROM (SELECT DISTINCT user_id, business_id FROM ({HISTORY})) p
      LEFT JOIN ({HISTORY_WITH_BUSINESSES}) other
        ON other.user_id = p.user_id AND other.business_id <> p.business_id
      GROUP BY ALL)
"""

_RATINGS_PER_USER = (
    f"SELECT user_id, count(*) AS n_all FROM ({HISTORY}) GROUP BY user_id"
)

ATTRIBUTE_PROFILES = f"""
SELECT user_id, feature, count(*) AS n_ratings, avg(feature_value) AS mean_known,
       sum(feature_value) / n_all AS mean_all
FROM ({HISTORY}) JOIN ({ATTRIBUTE_FEATURES}) USING (business_id)
JOIN ({_RATINGS_PER_USER}) USING (user_id)
GROUP BY user_id, feature, n_all
"""

CATEGORY_PROFILES = f"""
SELECT user_id, category, count(*) AS n_ratings, count(*) / n_all AS share, avg(stars) AS mean_stars
FROM ({HISTORY}) JOIN ({FLAGGED_CATEGORIES}) USING (business_id)
JOIN ({_RATINGS_PER_USER}) USING (user_id)
GROUP BY user_id, category, n_all
"""

REVIEW_BIAS = f"""
SELECT user_id, count(*) AS n_ratings, count(*) FILTER (NOT known) AS n_unknown,
       avg(business_stars - stars) AS review_bias
FROM ({HISTORY_WITH_BUSINESSES}) GROUP BY user_id
"""
