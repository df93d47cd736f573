"""DuckDB SQL equivalents of the incremental updates, as full recomputes over old and new data."""

from starcast.plans import deliveries_sql
from starcast.plans.businesses_sql import ACTIVITY_COUNTS, CURRENT_BUSINESSES
from starcast.plans.features_sql import BUSINESS_FEATURES
from starcast.plans.users_sql import (
    CURRENT_ACCOUNTS,
    HISTORY_WITH_BUSINESSES,
    PROFILE_MEANS,
)

_DELIVERED = {
    "businesses": deliveries_sql.BUSINESS_RECORDS,
    "user_accounts": deliveries_sql.ACCOUNT_RECORDS,
    "checkins": deliveries_sql.CHECKIN_RECORDS,
    "photos": f"SELECT 0 AS line_no, * FROM ({deliveries_sql.PHOTO_RECORDS})",
    "tips": f"SELECT 0 AS line_no, * FROM ({deliveries_sql.TIP_RECORDS})",
}


def _build_post_delivery_query(query: str, *tables: str) -> str:
    """Wrap `query` in CTEs that append the delivered records to each of `tables`."""
    appended_ctes = ", ".join(f"""appended_{table} AS MATERIALIZED (
            SELECT * REPLACE (row_number() OVER (ORDER BY delivered, line_no) AS line_no)
            FROM (SELECT *, false AS delivered FROM {table}
                  UNION ALL BY NAME SELECT *, true AS delivered FROM ({_DELIVERED[table]}))
        )""" for table in tables)
    alias_ctes = ", ".join(
        f"{table} AS (SELECT * FROM appended_{table})" for table in tables
    )
    return f"WITH {appended_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


_ORIGIN = "if(bool_and(delivered), 'new', if(bool_or(delivered), 'replaced', 'stored')) AS origin"

UPSERTED_BUSINESSES = _build_post_delivery_query(
    f"""SELECT * FROM ({CURRENT_BUSINESSES})
        JOIN (SELECT business_id, {_ORIGIN} FROM businesses GROUP BY ALL) USING (business_id)""",
    "businesses",
)

UPSERTED_USERS = _build_post_delivery_query(
    f"""SELECT user_id, average_stars, review_count, fans, member_since, tenure_days, origin
        FROM ({CURRENT_ACCOUNTS})
        JOIN (SELECT user_id, {_ORIGIN} FROM user_accounts GROUP BY ALL) USING (user_id)""",
    "user_accounts",
)

MERGED_ACTIVITY = _build_post_delivery_query(
    ACTIVITY_COUNTS, "checkins", "photos", "tips"
)

REFRESHED_BUSINESS_FEATURES = _build_post_delivery_query(
    BUSINESS_FEATURES, "businesses", "checkins", "photos", "tips"
)

REFRESHED_PROFILES = f"""
SELECT user_id, count(*) AS n_ratings, count(*) FILTER (fold = 'val') AS n_new, {PROFILE_MEANS}
FROM ({HISTORY_WITH_BUSINESSES}) GROUP BY user_id
"""


def _build_version_inputs_query(version: str, include_delivery: bool) -> str:
    def build_latest_stars_query(key_column: str, stars_column: str, table: str) -> str:
        return f"""
        SELECT {key_column}, arg_max({stars_column}, (part, line_no)) AS stars FROM (
            SELECT 0 AS part, line_no, {key_column}, {stars_column} FROM {table}
            UNION ALL SELECT 1, line_no, {key_column}, {stars_column} FROM ({_DELIVERED[table]})
            WHERE {include_delivery}
        ) GROUP BY {key_column}
        """

    return f"""
    WITH ratings AS ({deliveries_sql.NUMBERED_RATINGS}),
    listed AS ({build_latest_stars_query("business_id", "stars", "businesses")}),
    members AS ({build_latest_stars_query("user_id", "average_stars", "user_accounts")}),
    held_out AS (
        SELECT user_id, business_id, stars FROM ratings_test
        UNION ALL SELECT user_id, business_id, stars FROM ratings WHERE fold = 'test'
    )
    SELECT '{version}' AS model_version,
           (SELECT count(*) FROM ratings_train) + (SELECT count(*) FROM ratings_val)
               + (SELECT count(*) FROM ratings WHERE fold <> 'test' AND {include_delivery})
               AS n_history,
           (SELECT avg(stars) FROM listed) AS business_mean,
           (SELECT avg(stars) FROM members) AS user_mean,
           count(*) AS n_rated,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM members)
                            OR business_id NOT IN (SELECT business_id FROM listed)) AS n_unknown
    FROM held_out WHERE stars IS NOT NULL
    """


MODEL_VERSION_INPUTS = f"""
({_build_version_inputs_query("old", False)}) UNION ALL ({_build_version_inputs_query("new", True)})
"""
