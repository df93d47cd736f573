"""DuckDB reference SQL for the business queries."""

# Regex matching a single Unicode whitespace character.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

LATEST_RECORDS = """
SELECT * FROM businesses QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

BUSINESS_MEAN = f"(SELECT avg(stars) FROM ({LATEST_RECORDS}))"

CURRENT_BUSINESSES = f"""
SELECT business_id, stars, review_count, is_open,
       CASE WHEN regexp_full_match(attributes['RestaurantsPriceRange2'], '[0-9]{{1,9}}')
            THEN attributes['RestaurantsPriceRange2']::INT ELSE 2 END AS price_range,
       coalesce(attributes['HasTV'] = 'True', false)::INT AS has_tv,
       city, categories, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
FROM ({LATEST_RECORDS})
"""

ACTIVITY_COUNTS = """
WITH ids AS (
    SELECT business_id FROM businesses UNION SELECT business_id FROM checkins
    UNION SELECT business_id FROM photos UNION SELECT business_id FROM tips
), visits AS (
    SELECT business_id, list_sum(map_values(slots)) AS n FROM checkins
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
)
SELECT business_id, coalesce(visits.n, 0)::BIGINT AS checkins,
       (SELECT count(*) FROM photos p WHERE p.business_id = ids.business_id) AS photos,
       (SELECT count(*) FROM tips t WHERE t.business_id = ids.business_id) AS tips
FROM ids LEFT JOIN visits USING (business_id)
WHERE business_id IS NOT NULL
"""

ATTRIBUTE_FEATURES = f"""
WITH entries AS (
    SELECT business_id, unnest(map_keys(attributes)) AS k, unnest(map_values(attributes)) AS v
    FROM ({LATEST_RECORDS})
), members AS (
    SELECT business_id, k, unnest(regexp_extract_all(v, '''[A-Za-z0-9_]+'': (True|False)')) AS m
    FROM entries WHERE starts_with(v, '{{')
), plain AS (
    SELECT *, CASE WHEN v = 'True' THEN 1 WHEN v = 'False' THEN 0
                   WHEN regexp_full_match(v, '[0-9]{{1,9}}') THEN v::INT END AS number
    FROM entries WHERE v NOT IN ('', 'None') AND NOT starts_with(v, '{{')
)
SELECT business_id, feature, max(number)::DOUBLE AS feature_value
FROM (
    SELECT business_id, if(number IS NULL, k || '=' || v, k) AS feature,
           coalesce(number, 1) AS number
    FROM plain
    UNION ALL
    SELECT business_id, k || '.' || split_part(m, '''', 2), ends_with(m, 'True')::INT FROM members
)
GROUP BY ALL
"""

TOKENS = f"""
SELECT line_no, unnest(tokens) AS category, generate_subscripts(tokens, 1) AS place
FROM (SELECT line_no, string_split(categories, ', ') AS tokens FROM businesses
      WHERE NOT regexp_full_match(categories, '{WHITESPACE_PATTERN}*'))
"""

TRIMMED_NAMES = f"""
SELECT line_no, stars, review_count,
       regexp_replace(piece, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS category
FROM (SELECT *, unnest(string_split(categories, ',')) AS piece FROM businesses)
WHERE category <> ''
"""

CATEGORY_COUNTS = (
    f"SELECT category, count(*) AS n_listings FROM ({TOKENS}) GROUP BY ALL"
)

TOP_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, min([line_no, place]))::INT AS category_rank,
       category, count(*) AS n_listings
FROM ({TOKENS}) GROUP BY category QUALIFY category_rank <= 30
"""

FLAGGED_CATEGORIES = f"""
SELECT DISTINCT business_id, category, category_rank
FROM ({LATEST_RECORDS}) JOIN ({TOKENS}) USING (line_no) JOIN ({TOP_CATEGORIES}) USING (category)
"""

_FLAGS = ", ".join(
    f"(count(*) FILTER (category_rank = {n + 1}))::INT AS category_{n:02d}"
    for n in range(30)
)

CATEGORY_FLAGS = f"""
SELECT business_id, {_FLAGS}
FROM ({LATEST_RECORDS}) LEFT JOIN ({FLAGGED_CATEGORIES}) USING (business_id)
GROUP BY business_id
"""

CATEGORY_WEIGHTED_RATINGS = f"""
SELECT category, count(*) AS n_listings, sum(review_count)::BIGINT AS total_reviews,
       if(total_reviews > 0, sum(stars * review_count) / total_reviews, {BUSINESS_MEAN})
           AS weighted_stars
FROM ({TRIMMED_NAMES}) GROUP BY category
"""

BUSINESS_CATEGORY_RATINGS = f"""
SELECT business_id, count(place) AS n_tokens,
       count(place) FILTER (weighted_stars IS NULL) AS n_missed,
       avg(coalesce(weighted_stars, {BUSINESS_MEAN})) AS category_stars
FROM ({LATEST_RECORDS}) LEFT JOIN ({TOKENS}) USING (line_no)
LEFT JOIN ({CATEGORY_WEIGHTED_RATINGS}) USING (category)
GROUP BY business_id
"""

CITY_RATINGS = """
SELECT city, count(*) AS n_records, avg(stars) AS city_stars FROM businesses GROUP BY city
"""

STATE_CITY_RATINGS = """
SELECT business_id, state_code, city,
       count(*) OVER by_state AS state_records, avg(stars) OVER by_state AS state_stars,
       count(*) OVER by_city AS local_records, avg(stars) OVER by_city AS local_stars
FROM businesses
WINDOW by_state AS (PARTITION BY state_code), by_city AS (PARTITION BY state_code, city)
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

RECORD_CELLS = """
SELECT line_no, business_id, cell_km,
       trunc(latitude / (cell_km / 111e0))::BIGINT AS cell_lat,
       trunc(longitude / (cell_km / 111e0))::BIGINT AS cell_lon
FROM (SELECT *, unnest([0.5e0, 1e0, 5e0]) AS cell_km FROM businesses)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

GRID_CELL_COUNTS = f"""
SELECT cell_km, cell_lat, cell_lon, count(*) AS n_records FROM ({RECORD_CELLS}) GROUP BY ALL
"""

LOCATED_DENSITIES = f"""
SELECT business_id, cell_km, count(*) OVER (PARTITION BY cell_km, cell_lat, cell_lon) AS density
FROM ({RECORD_CELLS}) QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
"""

DENSITY_MEDIANS = f"""
SELECT cell_km, count(density) AS n_businesses, coalesce(median(density), 1) AS median_density
FROM (SELECT unnest([0.5e0, 1e0, 5e0]) AS cell_km) LEFT JOIN ({LOCATED_DENSITIES}) USING (cell_km)
GROUP BY cell_km
"""

_DENSITIES = ", ".join(
    f"""coalesce(max(density) FILTER (cell_km = {km}),
                 (SELECT median_density FROM medians m WHERE m.cell_km = {km})) AS density_{name}"""
    for name, km in (("500m", 0.5), ("1km", 1), ("5km", 5))
)

BUSINESS_DENSITIES = f"""
WITH medians AS ({DENSITY_MEDIANS})
SELECT business_id, count(density) > 0 AS located, {_DENSITIES}
FROM ({LATEST_RECORDS}) LEFT JOIN ({LOCATED_DENSITIES}) USING (business_id)
GROUP BY business_id
"""

RADIUS_DENSITY = """
WITH last_located AS (
    SELECT * FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), points AS (
    SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM last_located WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.business_id, count(*) AS n_within
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 1e-4 AND a.lat + 1e-4
WHERE 2 * 6371 * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
))) <= 0.5
GROUP BY a.business_id
"""
