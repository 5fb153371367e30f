"""DuckDB batch queries that give the expected results of the exact jobs in ``streams``."""

from ratingflow.plans.archived_files_sql import PARSED_CSV_LINES
from ratingflow.plans.rating_statistics_sql import (
    BUSINESS_RATING_STATS,
    USER_RATING_STATS,
)
from ratingflow.plans.serving_log_sql import SCORED_REQUESTS

LIFETIME_USER_STATS = f"""
SELECT user_id, rating_count, mean_stars, stddev_stars FROM ({USER_RATING_STATS})
"""

LIFETIME_BUSINESS_STATS = (
    f"SELECT * EXCLUDE (variance_stars) FROM ({BUSINESS_RATING_STATS})"
)

ONLINE_RATING_FEATURES = """
SELECT rating_id, count(*) OVER u AS u_seen_count, avg(stars) OVER u AS u_seen_mean,
       count(*) OVER b AS b_seen_count, avg(stars) OVER b AS b_seen_mean
FROM ratings
WINDOW u AS (PARTITION BY user_id ORDER BY rating_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       b AS (PARTITION BY business_id ORDER BY rating_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

TIP_COUNTS = """
SELECT entity_kind, entity_id, count(*) AS tip_count, coalesce(sum(likes), 0)::BIGINT AS like_count
FROM (SELECT 'user' AS entity_kind, user_id AS entity_id, likes FROM tips
      UNION ALL SELECT 'business', business_id, likes FROM tips)
WHERE entity_id IS NOT NULL
GROUP BY entity_kind, entity_id
"""

DAILY_ERROR = f"""
SELECT served_at::DATE AS served_day, coalesce(arm, 'unassigned') AS arm, count(*) AS n,
       sqrt(avg(miss * miss)) AS rmse,
       count(*) FILTER (miss < 1) AS n_0, count(*) FILTER (floor(miss) = 1) AS n_1,
       count(*) FILTER (floor(miss) = 2) AS n_2, count(*) FILTER (floor(miss) = 3) AS n_3,
       count(*) FILTER (miss >= 4) AS n_4
FROM (SELECT DISTINCT ON (request_id) * FROM ({SCORED_REQUESTS}) WHERE served_at IS NOT NULL)
GROUP BY ALL
"""

LOADED_RATING_FILES = f"""
SELECT file_name, count(*) FILTER (is_header) AS header_lines,
       count(*) FILTER (NOT is_header AND reason IS NULL) AS accepted_lines,
       count(reason) AS bad_lines, avg(stars) FILTER (NOT is_header) AS mean_stars
FROM ({PARSED_CSV_LINES}) WHERE feed = 'train'
GROUP BY file_name
"""
