"""DuckDB reference SQL for the feature queries."""

from starcast.plans import businesses_sql
from starcast.plans.businesses_sql import BUSINESS_MEAN
from starcast.plans.users_sql import (
    CURRENT_USERS,
    HISTORY,
    PROFILE_OR_DEFAULT,
    USER_MEAN,
    USER_PROFILES,
)

_NUMERIC = """
user_stars, user_reviews, user_tenure_days, user_fans, profile_stars, profile_reviews,
profile_price, profile_latitude, profile_longitude, business_stars, business_reviews, city_stars,
is_open, price_range, latitude, longitude, checkins, photos, tips, has_tv, category_stars,
density_500m, density_1km, density_5km
"""
_FLAGS = [f"category_{n:02d}" for n in range(30)]
_FEATURES = ", ".join([_NUMERIC, *_FLAGS])

UNKNOWN_CITY_STARS = f"""
coalesce((SELECT avg(stars) FROM businesses WHERE city = 'UNKNOWN'), {BUSINESS_MEAN})
"""

_MEDIAN_500M, _MEDIAN_1KM, _MEDIAN_5KM = (
    f"(SELECT median_density FROM ({businesses_sql.DENSITY_MEDIANS}) WHERE cell_km = {cell_km})"
    for cell_km in (0.5, 1, 5)
)

USER_FEATURES = f"""
SELECT user_id, user_stars, user_reviews, user_tenure_days, user_fans, {PROFILE_OR_DEFAULT}
FROM ({CURRENT_USERS}) LEFT JOIN ({USER_PROFILES}) USING (user_id)
"""

_BUSINESS_COLUMNS = f"""
coalesce(b.stars, {BUSINESS_MEAN}) AS business_stars,
coalesce(b.review_count, 0) AS business_reviews,
coalesce(c.city_stars, {BUSINESS_MEAN}) AS city_stars,
if(b.stars IS NULL, 1, b.is_open) AS is_open, coalesce(b.price_range, 2) AS price_range,
coalesce(b.latitude, 0) AS latitude, coalesce(b.longitude, 0) AS longitude,
coalesce(a.checkins, 0) AS checkins, coalesce(a.photos, 0) AS photos, coalesce(a.tips, 0) AS tips,
coalesce(b.has_tv, 0) AS has_tv, coalesce(category_stars, {BUSINESS_MEAN}) AS category_stars,
coalesce(density_500m, {_MEDIAN_500M}) AS density_500m,
coalesce(density_1km, {_MEDIAN_1KM}) AS density_1km,
coalesce(density_5km, {_MEDIAN_5KM}) AS density_5km,
{", ".join(f"coalesce({flag}, 0) AS {flag}" for flag in _FLAGS)}
"""

_BUSINESS_JOINS = f"""
LEFT JOIN ({businesses_sql.CURRENT_BUSINESSES}) b USING (business_id)
LEFT JOIN ({businesses_sql.BUSINESS_CATEGORY_RATINGS}) USING (business_id)
LEFT JOIN ({businesses_sql.BUSINESS_DENSITIES}) USING (business_id)
LEFT JOIN ({businesses_sql.CATEGORY_FLAGS}) USING (business_id)
LEFT JOIN ({businesses_sql.CITY_RATINGS}) c
  ON c.city IS NOT DISTINCT FROM if(b.stars IS NULL, 'UNKNOWN', b.city)
"""

BUSINESS_FEATURES = f"""
SELECT business_id, {_BUSINESS_COLUMNS} FROM ({businesses_sql.ACTIVITY_COUNTS}) a {_BUSINESS_JOINS}
"""

_PAIR_FEATURES = f"""
SELECT pairs.*, coalesce(user_stars, {USER_MEAN}) AS user_stars,
       coalesce(user_reviews, 0) AS user_reviews, coalesce(user_tenure_days, 0) AS user_tenure_days,
       coalesce(user_fans, 0) AS user_fans, {PROFILE_OR_DEFAULT}, {_BUSINESS_COLUMNS}
FROM pairs LEFT JOIN ({USER_FEATURES}) USING (user_id)
LEFT JOIN ({businesses_sql.ACTIVITY_COUNTS}) a USING (business_id) {_BUSINESS_JOINS}
"""

TRAINING_FEATURES = (
    f"WITH pairs AS (SELECT * EXCLUDE (fold) FROM ({HISTORY})) {_PAIR_FEATURES}"
)

SCORING_FEATURES = f"WITH pairs AS (SELECT * FROM ratings_test) {_PAIR_FEATURES}"

STORE_SUMMARY = f"""
SELECT {BUSINESS_MEAN} AS business_mean, {USER_MEAN} AS user_mean,
       (SELECT max(reference_date) FROM ({CURRENT_USERS})) AS reference_date,
       {UNKNOWN_CITY_STARS} AS unknown_city_stars,
       {_MEDIAN_500M} AS median_500m, {_MEDIAN_1KM} AS median_1km, {_MEDIAN_5KM} AS median_5km,
       (SELECT count(DISTINCT user_id) FROM user_accounts) AS n_users,
       (SELECT count(*) FROM ({businesses_sql.ACTIVITY_COUNTS})) AS n_businesses,
       (SELECT count(*) FROM ({businesses_sql.TOP_CATEGORIES})) AS n_categories
"""

FEATURE_VECTORS = f"""
SELECT user_id, business_id, stars AS label, [{_FEATURES}]::DOUBLE[] AS features
FROM (SELECT * REPLACE (coalesce(is_open, -1) AS is_open) FROM ({TRAINING_FEATURES}))
"""

_TRAINING_VALUES, _SCORING_VALUES = (
    f"""SELECT feature, value
        FROM (SELECT COLUMNS(* EXCLUDE (user_id, business_id))::DOUBLE FROM ({features_query}))
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURES}))"""
    for features_query in (TRAINING_FEATURES, SCORING_FEATURES)
)

FEATURE_DRIFT = f"""
WITH train AS (
    SELECT feature, count(*) - count(value) AS train_nulls, min(value) AS train_min,
           max(value) AS train_max, avg(value) AS train_mean,
           if(train_max - train_min < 1e-12, 0, stddev_pop(value)) AS train_std
    FROM ({_TRAINING_VALUES}) GROUP BY feature
), test AS (
    SELECT feature, count(*) - count(value) AS test_nulls, avg(value) AS test_mean
    FROM ({_SCORING_VALUES}) GROUP BY feature
)
SELECT feature, train_nulls, test_nulls, train_min, train_max, train_mean, train_std, test_mean,
       (test_mean - train_mean) / nullif(train_std, 0) AS shift
FROM train JOIN test USING (feature)
"""

FEATURE_QUANTILES = f"""
SELECT feature, pct, n_values, ordered[(pct * n_values + 99) // 100] AS estimate
FROM (SELECT feature, count(value) AS n_values, list(value ORDER BY value NULLS LAST) AS ordered,
             unnest([1, 5, 25, 50, 75, 95, 99]) AS pct
      FROM ({_TRAINING_VALUES}) WHERE NOT regexp_matches(feature, 'category_[0-9]')
      GROUP BY feature)
"""
