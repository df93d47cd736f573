"""Brute-force DuckDB reference SQL for the collaborative filtering queries."""

from starcast.plans.businesses_sql import CURRENT_BUSINESSES, WHITESPACE_PATTERN
from starcast.plans.reports_sql import BASELINE_PREDICTIONS
from starcast.plans.users_sql import HISTORY

MEAN_RATINGS = (
    f"SELECT user_id, business_id, avg(stars) AS rating FROM ({HISTORY}) GROUP BY ALL"
)

ITEM_SIMILARITIES = f"""
WITH ratings AS ({MEAN_RATINGS})
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_common,
       if(abs(corr(a.rating, b.rating)) <= 1e-9, 0, corr(a.rating, b.rating)) AS similarity
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2
HAVING n_common >= 3 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
"""

ITEM_CF_PREDICTIONS = f"""
WITH alike AS (
    SELECT unnest([business_a, business_b]) AS business_id,
           unnest([business_b, business_a]) AS neighbour_id, similarity
    FROM ({ITEM_SIMILARITIES}) WHERE similarity > 0
), estimates AS (
    SELECT line_no, count(*) AS n, sum(similarity * rating) / sum(similarity) AS estimate
    FROM ratings_test t JOIN ({MEAN_RATINGS}) r USING (user_id)
    JOIN alike ON alike.business_id = t.business_id AND neighbour_id = r.business_id
    GROUP BY line_no
)
SELECT line_no, user_id, business_id, stars, coalesce(n, 0) AS n_neighbours,
       if(n IS NULL, prediction, least(5, greatest(1, estimate))) AS prediction
FROM ({BASELINE_PREDICTIONS}) LEFT JOIN estimates USING (line_no)
"""

NEAREST_BY_RATERS = f"""
WITH ratings AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS n_raters FROM ({MEAN_RATINGS})
), pairs AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS n_common,
           count(*) / sqrt(max(a.n_raters * b.n_raters)) AS cosine
    FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY 1, 2
)
SELECT business_id, neighbour_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY cosine DESC, neighbour_id
       )::INT AS place,
       n_common, cosine
FROM pairs WHERE n_common >= 3 AND cosine >= 0.1 QUALIFY place <= 10
"""

LOCAL_CANDIDATES = f"""
WITH listed AS ({CURRENT_BUSINESSES}), homes AS (
    SELECT user_id, city FROM ({HISTORY}) JOIN listed USING (business_id)
    WHERE city <> 'UNKNOWN' AND NOT regexp_full_match(city, '{WHITESPACE_PATTERN}*')
    GROUP BY user_id, city
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) = 1
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY stars DESC, review_count DESC, business_id
       )::INT AS place,
       business_id, city, stars AS business_stars
FROM homes JOIN listed USING (city) ANTI JOIN ({HISTORY}) USING (user_id, business_id)
WHERE is_open = 1
"""

LOCAL_RECOMMENDATIONS = f"SELECT * FROM ({LOCAL_CANDIDATES}) WHERE place <= 10"
