"""DuckDB reference SQL for the raw file queries, run against the raw line tables."""

from starcast.plans.businesses_sql import WHITESPACE_PATTERN
from starcast.plans.features_sql import SCORING_FEATURES
from starcast.plans.reports_sql import BASELINE_PREDICTIONS
from starcast.plans.users_sql import TYPED_ACCOUNTS

_TRIM_PATTERN = f"'^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$'"
_CSV_FILES = "'train.csv', 'val.csv', 'test.csv'"
_JSON_FILES = "'business.json', 'user.json', 'checkin.json', 'photo.json', 'tip.json'"

VALIDATED_CSV_LINES = rf"""
WITH split AS (
    SELECT *, string_split(regexp_replace(raw_line, {_TRIM_PATTERN}, '', 'g'), ',') AS fields,
           regexp_replace(coalesce(fields[3], ''), {_TRIM_PATTERN}, '', 'g') AS rating
    FROM csv_lines WHERE file_name IN ({_CSV_FILES})
)
SELECT line_no, file_name, raw_line, fields[1] AS user_id, fields[2] AS business_id,
       try_cast(rating AS DOUBLE) AS stars,
       CASE WHEN raw_line = first(raw_line) OVER (PARTITION BY file_name ORDER BY line_no)
              OR regexp_full_match(raw_line, '{WHITESPACE_PATTERN}*') THEN 'skipped'
            WHEN len(fields) < 2 THEN 'too_few_fields'
            WHEN regexp_full_match(rating, '-?[0-9]{{1,9}}(\.[0-9]+)?')
              OR (file_name = 'test.csv' AND rating = '') THEN 'accepted'
            ELSE 'bad_rating' END AS outcome
FROM split
"""

NUMBERED_RATINGS = f"""
SELECT line_no, replace(file_name, '.csv', '') AS fold, user_id, business_id, stars
FROM ({VALIDATED_CSV_LINES}) WHERE outcome = 'accepted'
"""

RATINGS = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_RATINGS})"


def _string(expr: str) -> str:
    return f"if(json_type({expr}) = 'VARCHAR', ({expr}) ->> '$', NULL)"


def _number(expr: str) -> str:
    is_number = f"json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({expr} AS DOUBLE), NULL)"


def _integer(expr: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type({expr}) IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast({expr} AS {sql_type}), NULL)"


# DuckDB's parser accepts trailing commas, NaN and Infinity, so reject them outside string literals.
VALIDATED_JSON_LINES = rf"""
WITH parsed AS (
    SELECT *, if(json_valid(raw_line) AND NOT regexp_matches(
                     regexp_replace(raw_line, '"([^"\\]|\\.)*"', '""', 'g'),
                     '(?i)nan|inf|,\s*[}}\]]'
                 ), raw_line, NULL)::JSON AS j
    FROM json_lines WHERE file_name IN ({_JSON_FILES})
)
SELECT *,
       CASE WHEN regexp_full_match(raw_line, '{WHITESPACE_PATTERN}*') THEN 'skipped'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN {_string("j -> if(file_name = 'user.json', 'user_id', 'business_id')")} IS NULL
            THEN 'bad_id'
            WHEN file_name IN ('business.json', 'user.json') AND (
                {_number("j -> if(file_name = 'user.json', 'average_stars', 'stars')")} IS NULL
                OR {_integer("j.review_count")} IS NULL
            ) THEN 'bad_number'
            ELSE 'accepted' END AS outcome
FROM parsed
"""

_ACCEPTED = f"({VALIDATED_JSON_LINES}) WHERE outcome = 'accepted' AND file_name ="

_PRICE = "j.attributes.RestaurantsPriceRange2 ->> '$'"

NUMBERED_BUSINESSES = f"""
SELECT line_no, {_string("j.business_id")} AS business_id, {_number("j.stars")} AS stars,
       {_integer("j.review_count")} AS review_count,
       if(json_exists(j, 'is_open'), {_integer("j.is_open", "INT")}, 1) AS is_open,
       if(regexp_full_match({_PRICE}, '[0-9]{{1,9}}'), ({_PRICE})::INT, 2) AS price_range,
       coalesce(j.attributes.HasTV::VARCHAR IN ('true', '"True"'), false)::INT AS has_tv,
       if(json_exists(j, 'city'), {_string("j.city")}, 'UNKNOWN') AS city,
       if(json_exists(j, 'categories'), {_string("j.categories")}, '') AS categories,
       {_number("j.latitude")} AS latitude, {_number("j.longitude")} AS longitude
FROM {_ACCEPTED} 'business.json'
"""

BUSINESSES = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_BUSINESSES})"

BUSINESS_RECORDS = f"""
SELECT * EXCLUDE (price_range, has_tv),
       MAP {{'RestaurantsPriceRange2': price_range::VARCHAR, 'HasTV': if(has_tv = 1, 'True', '')}}
           AS attributes
FROM ({NUMBERED_BUSINESSES})
"""

ACCOUNT_RECORDS = f"""
SELECT line_no, {_string("j.user_id")} AS user_id, {_number("j.average_stars")} AS average_stars,
       {_integer("j.review_count")} AS review_count, {_integer("j.fans")} AS fans,
       {_string("j.member_since")} AS member_since
FROM {_ACCEPTED} 'user.json'
"""

USERS = f"""
WITH user_accounts AS ({ACCOUNT_RECORDS}) SELECT * EXCLUDE (line_no) FROM ({TYPED_ACCOUNTS})
"""

CHECKIN_RECORDS = f"""
SELECT line_no, {_string("j.business_id")} AS business_id,
       MAP {{'all': coalesce(list_sum([{_integer("n")} FOR n IN json_extract(j, '$.time.*')]), 0)}}
           AS slots
FROM {_ACCEPTED} 'checkin.json'
"""

PHOTO_RECORDS = (
    f"SELECT {_string('j.business_id')} AS business_id FROM {_ACCEPTED} 'photo.json'"
)

TIP_RECORDS = (
    f"SELECT {_string('j.business_id')} AS business_id FROM {_ACCEPTED} 'tip.json'"
)

ACTIVITY = f"""
SELECT 'checkin' AS kind, business_id, slots['all']::BIGINT AS amount FROM ({CHECKIN_RECORDS})
UNION ALL SELECT 'photo', business_id, 1 FROM ({PHOTO_RECORDS})
UNION ALL SELECT 'tip', business_id, 1 FROM ({TIP_RECORDS})
"""

LINE_OUTCOMES = f"""
SELECT file_name, raw_line, outcome FROM ({VALIDATED_CSV_LINES})
UNION ALL SELECT file_name, raw_line, outcome FROM ({VALIDATED_JSON_LINES})
"""

REJECTED_LINES = f"""
SELECT file_name, raw_line, outcome AS reason FROM ({LINE_OUTCOMES})
WHERE outcome NOT IN ('accepted', 'skipped')
"""

LINE_COUNTS = f"""
SELECT file_name, count(outcome) AS n_lines, count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome NOT IN ('accepted', 'skipped')) AS n_rejected,
       count(*) FILTER (outcome = 'accepted') AS n_loaded
FROM (SELECT unnest([{_CSV_FILES}, {_JSON_FILES}]) AS file_name)
LEFT JOIN ({LINE_OUTCOMES}) USING (file_name)
GROUP BY file_name
"""

TEST_FILE_FEATURES = f"""
WITH delivered AS ({NUMBERED_RATINGS}),
     ratings_train AS (SELECT * FROM delivered WHERE fold = 'train'),
     ratings_val AS (SELECT * FROM delivered WHERE fold = 'val'),
     ratings_test AS (SELECT user_id, business_id, stars FROM delivered WHERE fold = 'test'),
     businesses AS MATERIALIZED ({BUSINESS_RECORDS}),
     user_accounts AS MATERIALIZED ({ACCOUNT_RECORDS}),
     checkins AS ({CHECKIN_RECORDS}), photos AS ({PHOTO_RECORDS}), tips AS ({TIP_RECORDS})
SELECT * FROM ({SCORING_FEATURES})
"""

NUMBERED_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS row_no, user_id, business_id, prediction
FROM ({BASELINE_PREDICTIONS})
"""

FOLDER_AUDIT = f"""
WITH mentions AS (
    SELECT 'csv' AS kind, file_name, '' AS key_name FROM csv_lines
    UNION ALL SELECT 'json', file_name, '' FROM json_lines
    UNION ALL SELECT 'key', file_name, unnest(json_keys(j))
    FROM ({VALIDATED_JSON_LINES}) WHERE outcome = 'accepted'
),
found AS (SELECT kind, file_name, key_name, count(*) AS n FROM mentions GROUP BY ALL),
expected AS (
    SELECT 'csv' AS kind, unnest([{_CSV_FILES}]) AS file_name, '' AS key_name
    UNION ALL SELECT 'json', unnest([{_JSON_FILES}]), ''
    UNION ALL SELECT 'key', 'business.json', unnest([
        'business_id', 'stars', 'review_count', 'is_open', 'attributes', 'categories', 'city',
        'latitude', 'longitude'
    ])
    UNION ALL SELECT 'key', 'user.json',
                     unnest(['user_id', 'average_stars', 'review_count', 'member_since', 'fans'])
    UNION ALL SELECT 'key', 'checkin.json', unnest(['business_id', 'time'])
    UNION ALL SELECT 'key', unnest(['photo.json', 'tip.json']), 'business_id'
)
SELECT kind, file_name, key_name, coalesce(n, 0) AS n_lines,
       CASE WHEN wanted IS NULL THEN 'unread' WHEN n IS NULL THEN 'missing' ELSE 'read' END
           AS status
FROM found FULL JOIN (SELECT *, true AS wanted FROM expected) USING (kind, file_name, key_name)
"""
