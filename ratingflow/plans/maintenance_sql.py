"""DuckDB reference queries for the tables written by the jobs in ``maintenance``."""

from ratingflow.operators.features import FEATURES
from ratingflow.plans.archived_files_sql import (
    BUSINESS_RECORDS,
    LOG_RECORDS,
    USER_RECORDS,
)
from ratingflow.plans.features_sql import BUSINESS_ACTIVITY_TOTALS, ROWS_WITH_FEATURES

MERGED_ACTIVITY_TOTALS = BUSINESS_ACTIVITY_TOTALS

MERGED_RATING_STATS = """
SELECT entity_kind, entity_id, count(*) AS rating_count, avg(stars) AS mean_stars,
       stddev_pop(stars) AS stddev_stars, max(rating_id) AS last_rating_id
FROM (SELECT 'user' AS entity_kind, user_id AS entity_id, * FROM ratings
      UNION ALL SELECT 'business', business_id, * FROM ratings)
GROUP BY entity_kind, entity_id
"""

UPSERTED_BUSINESS_PROFILES = f"""
WITH changes AS (
    SELECT * FROM ({BUSINESS_RECORDS}) WHERE business_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id))
SELECT business_id, stars, review_count, is_open, categories,
       coalesce(cardinality(attributes), 0)::INT AS attribute_count,
       if(business_id IN (SELECT business_id FROM businesses), 'replaced', 'inserted') AS outcome
FROM changes
UNION ALL
SELECT business_id, stars, review_count, is_open, categories,
       coalesce(cardinality(attributes), 0)::INT, 'kept'
FROM businesses ANTI JOIN changes USING (business_id)
"""

_HAS_CHANGED = " OR ".join(
    f"coalesce(abs(l.{name} - e.{name}) > 1e-6, l.{name} IS DISTINCT FROM e.{name})"
    for name in FEATURES
)

REFRESHED_FEATURES = f"""
WITH wanted AS (SELECT 'train' AS row_set, rating_id AS row_id, user_id, business_id FROM ratings
                UNION ALL SELECT 'pairs', pair_id, user_id, business_id FROM score_pairs),
earlier AS ({ROWS_WITH_FEATURES}),
logs AS ({LOG_RECORDS}),
all_businesses AS (
    SELECT *, NULL AS line_id FROM businesses UNION ALL BY NAME
    SELECT * REPLACE (attributes::MAP(VARCHAR, VARCHAR) AS attributes) FROM ({BUSINESS_RECORDS})),
all_users AS (
    SELECT *, NULL AS line_id FROM user_profiles UNION ALL BY NAME FROM ({USER_RECORDS})),
all_photos AS (FROM photos UNION ALL BY NAME FROM logs WHERE feed = 'photo'),
all_tips AS (FROM tips UNION ALL BY NAME FROM logs WHERE feed = 'tip'),
all_checkins AS (FROM checkins UNION ALL BY NAME FROM logs WHERE feed = 'checkin'),
later AS (
    WITH businesses AS (
        FROM all_businesses WHERE business_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_id DESC NULLS LAST) = 1),
    user_profiles AS (
        FROM all_users WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC NULLS LAST) = 1),
    photos AS (FROM all_photos), tips AS (FROM all_tips), checkins AS (FROM all_checkins)
    {ROWS_WITH_FEATURES})
SELECT l.* EXCLUDE (user_id, business_id), {_HAS_CHANGED} AS is_changed
FROM later l JOIN earlier e USING (row_set, row_id)
"""
