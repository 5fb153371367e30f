"""DuckDB reference queries for the jobs in ``archived_files``."""

from ratingflow.plans.features_sql import ROWS_WITH_FEATURES

PARSED_CSV_LINES = r"""
SELECT feed, line_id, file_name, is_header, fields[1] AS user_id, fields[2] AS business_id,
       CASE WHEN regexp_full_match(fields[3], ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN trim(fields[3])::DOUBLE END AS stars,
       CASE WHEN is_header THEN NULL
            WHEN len(fields) < if(feed = 'train', 3, 2) THEN 'too_few_fields'
            WHEN feed = 'train' AND stars IS NULL THEN 'bad_label' END AS reason
FROM (SELECT *, string_split(line_text, ',') AS fields,
             ltrim(line_text, chr(65279)) = first(ltrim(line_text, chr(65279)))
                 OVER (PARTITION BY feed, file_name ORDER BY line_id) AS is_header
      FROM csv_lines WHERE feed IN ('train', 'pairs'))
"""

PARSED_JSON_LINES = """
WITH lines AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN
                  CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END AS doc
    FROM json_lines WHERE feed IN ('business', 'user', 'photo', 'tip', 'checkin')),
members AS (
    SELECT line_id, feed, unnest(map_entries(doc::MAP(VARCHAR, JSON)), recursive := true)
    FROM lines),
typed AS (
    SELECT line_id, value,
           CASE WHEN feed <> 'user' AND key = 'business_id' THEN 'string'
                WHEN feed IN ('user', 'tip') AND key = 'user_id' THEN 'string'
                WHEN feed || '.' || key IN ('business.categories', 'user.friends') THEN 'string'
                WHEN feed || '.' || key IN ('business.stars', 'user.average_stars') THEN 'number'
                WHEN feed || '.' || key IN ('business.attributes', 'checkin.time') THEN 'object'
                WHEN feed = 'business' AND key = 'is_open' THEN 'int'
                WHEN feed IN ('business', 'user') AND key = 'review_count' THEN 'bigint'
                WHEN feed = 'user' AND key IN ('fans', 'useful', 'funny', 'cool') THEN 'bigint'
                WHEN feed = 'user' AND starts_with(key, 'compliment') THEN 'bigint' END AS declared
    FROM members
    UNION ALL
    SELECT line_id, unnest(json_extract(value, '$.*')), 'bigint'
    FROM members WHERE feed = 'checkin' AND key = 'time'),
mistyped AS (
    SELECT line_id FROM (SELECT *, json_type(value) AS found FROM typed)
    WHERE found <> 'NULL' AND NOT CASE declared
        WHEN 'string' THEN found = 'VARCHAR'
        WHEN 'object' THEN found = 'OBJECT'
        WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'bigint' THEN found LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'int' THEN found LIKE '%BIGINT' AND try_cast(value AS INT) IS NOT NULL END)
SELECT feed, line_id, file_name,
       CASE WHEN doc IS NULL THEN 'not_an_object'
            WHEN line_id IN (SELECT line_id FROM mistyped) THEN 'wrong_type' END AS reason,
       doc
FROM lines
"""

_CSV_ROWS = f"""
SELECT user_id, business_id, stars FROM ({PARSED_CSV_LINES}) WHERE NOT is_header AND reason IS NULL
"""
_ACCEPTED_JSON = f"SELECT * FROM ({PARSED_JSON_LINES}) WHERE reason IS NULL"

INGESTED_RATINGS = f"{_CSV_ROWS} AND feed = 'train'"
INGESTED_PAIRS = f"{_CSV_ROWS} AND feed = 'pairs'"

BUSINESS_RECORDS = f"""
SELECT line_id, doc ->> 'business_id' AS business_id, (doc ->> 'stars')::DOUBLE AS stars,
       (doc ->> 'review_count')::BIGINT AS review_count, (doc ->> 'is_open')::INT AS is_open,
       doc ->> 'categories' AS categories, (doc -> 'attributes')::MAP(VARCHAR, JSON) AS attributes
FROM ({_ACCEPTED_JSON}) WHERE feed = 'business'
"""

USER_RECORDS = f"""
SELECT line_id, doc ->> 'user_id' AS user_id, (doc ->> 'review_count')::BIGINT AS review_count,
       (doc ->> 'average_stars')::DOUBLE AS average_stars, (doc ->> 'fans')::BIGINT AS fans,
       (doc ->> 'useful')::BIGINT AS useful, (doc ->> 'funny')::BIGINT AS funny,
       (doc ->> 'cool')::BIGINT AS cool, doc ->> 'friends' AS friends,
       map_from_entries([(e.key, e.value::BIGINT) FOR e IN map_entries(doc::MAP(VARCHAR, JSON))
                         IF starts_with(e.key, 'compliment')]) AS counters
FROM ({_ACCEPTED_JSON}) WHERE feed = 'user'
"""

LOG_RECORDS = f"""
SELECT feed, doc ->> 'business_id' AS business_id,
       CASE WHEN feed = 'tip' THEN doc ->> 'user_id' END AS user_id,
       CASE WHEN feed = 'checkin' THEN (doc -> 'time')::MAP(VARCHAR, BIGINT) END AS time_slots
FROM ({_ACCEPTED_JSON}) WHERE feed IN ('photo', 'tip', 'checkin')
"""

INGESTED_BUSINESSES = f"""
SELECT * EXCLUDE (line_id, attributes), coalesce(cardinality(attributes), 0)::INT AS attribute_count
FROM ({BUSINESS_RECORDS})
"""

INGESTED_USERS = f"""
SELECT * EXCLUDE (line_id, counters),
       coalesce(list_sum(map_values(counters)), 0)::BIGINT AS compliment_count
FROM ({USER_RECORDS})
"""

INGESTED_ACTIVITY = f"""
SELECT feed, business_id, user_id,
       if(feed = 'checkin', coalesce(list_sum(map_values(time_slots)), 0), 1)::BIGINT
           AS activity_count
FROM ({LOG_RECORDS})
"""

BAD_LINES = f"""
SELECT feed, line_id, file_name, reason FROM ({PARSED_CSV_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT feed, line_id, file_name, reason FROM ({PARSED_JSON_LINES}) WHERE reason IS NOT NULL
"""

FEATURE_TABLES_FROM_FILES = f"""
WITH businesses AS ({BUSINESS_RECORDS}), user_profiles AS ({USER_RECORDS}),
logs AS ({LOG_RECORDS}),
photos AS (SELECT * FROM logs WHERE feed = 'photo'),
tips AS (SELECT * FROM logs WHERE feed = 'tip'),
checkins AS (SELECT * FROM logs WHERE feed = 'checkin'),
wanted AS (
    SELECT 'train' AS feed, * FROM ({INGESTED_RATINGS})
    UNION ALL SELECT 'pairs', * FROM ({INGESTED_PAIRS}))
{ROWS_WITH_FEATURES}
"""

FILE_AUDIT = f"""
WITH lines AS MATERIALIZED (
    SELECT feed, file_name, user_id, business_id, NOT is_header AND reason IS NULL AS ok
    FROM ({PARSED_CSV_LINES})
    UNION ALL
    SELECT feed, file_name, doc ->> 'user_id', doc ->> 'business_id', reason IS NULL
    FROM ({PARSED_JSON_LINES})),
matched AS (
    SELECT *, ok AND feed IN ('train', 'pairs') AS is_pair,
           (SELECT count(*) FROM lines o
            WHERE o.ok AND o.feed = 'business' AND o.business_id = l.business_id) AS b,
           (SELECT count(*) FROM lines o
            WHERE o.ok AND o.feed = 'user' AND o.user_id = l.user_id) AS u,
           (SELECT count(*) FROM lines o
            WHERE o.ok AND o.feed = if(l.feed = 'train', 'pairs', 'train')
                  AND o.user_id = l.user_id AND o.business_id = l.business_id) AS opposite
    FROM lines l)
SELECT feed, file_name, count(*) FILTER (ok) AS accepted_lines,
       count(*) FILTER (ok AND (feed = 'business' AND b > 1 OR feed = 'user' AND u > 1))
           AS repeated_profile_lines,
       count(*) FILTER (ok AND feed NOT IN ('business', 'user')
                        AND (b = 0 OR u = 0 AND feed IN ('train', 'pairs', 'tip')))
           AS no_profile_lines,
       count(*) FILTER (is_pair AND opposite > 0) AS overlap_lines,
       sum(if(is_pair, greatest(b, 1) * greatest(u, 1), 0))::BIGINT AS feature_rows
FROM matched GROUP BY feed, file_name
"""
