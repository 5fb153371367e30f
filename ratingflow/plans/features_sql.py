"""DuckDB reference queries for the jobs in ``features``."""

from ratingflow.operators.features import FEATURES

BUSINESS_ACTIVITY_TOTALS = """
SELECT business_id, sum(photo)::BIGINT AS photo_count, sum(tip)::BIGINT AS tip_count,
       coalesce(sum(visits), 0)::BIGINT AS checkin_count
FROM (SELECT business_id, 1 AS photo, 0 AS tip, 0 AS visits FROM photos
      UNION ALL SELECT business_id, 0, 1, 0 FROM tips
      UNION ALL SELECT business_id, 0, 0, list_sum(map_values(time_slots)) FROM checkins)
WHERE business_id IS NOT NULL
GROUP BY business_id
"""

BUSINESS_FEATURES = """
SELECT business_id, stars AS b_stars, review_count AS b_review_count, is_open AS b_is_open,
       coalesce(cardinality(attributes), 0)::INT AS b_attribute_count,
       (CASE WHEN categories <> '' THEN len(string_split(categories, ',')) ELSE 0 END)::INT
           AS b_category_count,
       (SELECT count(*) FROM photos p WHERE p.business_id = b.business_id) AS b_photo_count,
       (SELECT coalesce(sum(list_sum(map_values(time_slots))), 0)::BIGINT
        FROM checkins c WHERE c.business_id = b.business_id) AS b_checkin_count,
       (SELECT count(*) FROM tips t WHERE t.business_id = b.business_id) AS b_tip_count
FROM businesses b
"""

USER_FEATURES = """
SELECT user_id, review_count AS u_review_count, average_stars AS u_average_stars, fans AS u_fans,
       useful + funny + cool AS u_vote_count,
       coalesce(list_sum([e.value FOR e IN map_entries(counters)
                          IF starts_with(e.key, 'compliment')]), 0)::BIGINT AS u_compliment_count,
       (CASE WHEN friends <> '' THEN len(string_split(friends, ', ')) ELSE 0 END)::INT
           AS u_friend_count,
       (SELECT count(*) FROM tips t WHERE t.user_id = u.user_id) AS u_tip_count
FROM user_profiles u
"""

_BUSINESS_FEATURE_COLUMNS = """
CASE WHEN b.business_id IS NULL THEN (SELECT avg(b_stars) FROM b) ELSE b_stars END AS b_stars,
CASE WHEN b.business_id IS NULL THEN 0 ELSE b_review_count END AS b_review_count,
b_is_open, b_attribute_count, b_category_count, b_photo_count, b_checkin_count, b_tip_count
"""

_USER_FEATURE_COLUMNS = """
CASE WHEN u.user_id IS NULL THEN 0 ELSE u_review_count END AS u_review_count,
CASE WHEN u.user_id IS NULL THEN (SELECT avg(u_average_stars) FROM u) ELSE u_average_stars END
    AS u_average_stars,
u_fans, u_vote_count, u_compliment_count, u_friend_count, u_tip_count
"""

# Joins the 15 features to a relation named `wanted`, which the enclosing query must define.
ROWS_WITH_FEATURES = f"""
SELECT * FROM (
    WITH b AS ({BUSINESS_FEATURES}), u AS ({USER_FEATURES})
    SELECT w.*, {_BUSINESS_FEATURE_COLUMNS}, {_USER_FEATURE_COLUMNS}
    FROM wanted w
    LEFT JOIN b ON w.business_id = b.business_id
    LEFT JOIN u ON w.user_id = u.user_id)
"""

TRAINING_FEATURES = f"""
WITH wanted AS (SELECT rating_id, user_id, business_id, stars FROM ratings) {ROWS_WITH_FEATURES}
"""

SCORING_FEATURES = f"""
WITH wanted AS (SELECT pair_id, user_id, business_id FROM score_pairs) {ROWS_WITH_FEATURES}
"""

MODEL_INPUT_ROWS = f"""
SELECT rating_id, stars, {", ".join(f"coalesce({name}::DOUBLE, -1e30) AS {name}" for name in FEATURES)}
FROM ({TRAINING_FEATURES})
"""

OPEN_BUSINESS_FEATURES = f"""
WITH b AS (SELECT * FROM ({BUSINESS_FEATURES}) WHERE b_is_open = 1)
SELECT rating_id, r.business_id, b.business_id IS NOT NULL AS has_open_profile, {_BUSINESS_FEATURE_COLUMNS}
FROM ratings r LEFT JOIN b ON r.business_id = b.business_id
"""

COLD_START_MEANS = """
SELECT (SELECT avg(stars) FROM businesses) AS business_mean,
       (SELECT count(stars) FROM businesses) AS business_count,
       (SELECT avg(average_stars) FROM user_profiles) AS user_mean,
       (SELECT count(average_stars) FROM user_profiles) AS user_count
"""

SEGMENT = """
CASE WHEN user_id IN (SELECT user_id FROM user_profiles)
     THEN if(business_id IN (SELECT business_id FROM businesses), 'both_known', 'cold_business')
     ELSE if(business_id IN (SELECT business_id FROM businesses), 'cold_user', 'both_cold') END
"""
ALL_SEGMENTS = "unnest(['both_known', 'cold_user', 'cold_business', 'both_cold'])"

COLD_START_COVERAGE = f"""
WITH segmented AS (
    SELECT *, {SEGMENT} AS segment
    FROM (SELECT 'train' AS row_set, user_id, business_id FROM ratings
          UNION ALL SELECT 'pairs', user_id, business_id FROM score_pairs)),
lines AS (
    SELECT row_set, {ALL_SEGMENTS} AS segment FROM (VALUES ('train'), ('pairs')) s(row_set))
SELECT row_set, segment, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT business_id) AS business_count,
       count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY row_set), 0) AS row_share
FROM lines LEFT JOIN segmented USING (row_set, segment)
GROUP BY row_set, segment
"""

USER_TIP_LIKES = """
SELECT user_id, count(*) AS tip_count, coalesce(sum(likes), 0)::BIGINT AS like_count
FROM tips WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_ACCOUNT_AGE = """
SELECT user_id,
       CASE WHEN coalesce(member_since, '') = '' THEN 0
            WHEN regexp_matches(member_since, '^[0-9]{4}') THEN 2025 - left(member_since, 4)::INT
       END AS account_age
FROM user_profiles
"""

_SCALED_FEATURE = """
({0} - (SELECT min({0}) FROM t))::DOUBLE
    / (SELECT if(max({0}) = min({0}), 1, max({0}) - min({0})) FROM t) AS {0}
"""

MINMAX_SCALED_FEATURES = f"""
WITH t AS ({TRAINING_FEATURES}), s AS ({SCORING_FEATURES})
SELECT row_set, row_id, {", ".join(map(_SCALED_FEATURE.format, FEATURES))}
FROM (SELECT 'train' AS row_set, rating_id AS row_id, * FROM t
      UNION ALL BY NAME SELECT 'pairs' AS row_set, pair_id AS row_id, * FROM s)
"""

_FEATURE_SCREENING_STATS = """
SELECT '{0}' AS feature, count(*) - count({0}) AS missing_count, min({0})::DOUBLE AS min_value,
       max({0})::DOUBLE AS max_value, avg({0}) AS mean_value, stddev_pop({0}) AS stddev_value,
       CASE WHEN isfinite(corr({0}, stars)) THEN corr({0}, stars) END AS label_correlation,
       (SELECT count(*) - count({0}) FROM s) AS pair_missing_count,
       (SELECT avg({0}) FROM s) AS pair_mean_value
FROM t
"""

FEATURE_SCREENING_REPORT = f"""
WITH t AS ({TRAINING_FEATURES}), s AS ({SCORING_FEATURES})
{" UNION ALL ".join(map(_FEATURE_SCREENING_STATS.format, FEATURES))}
"""

BUSINESS_DENSITY_CLUSTERS = """
WITH RECURSIVE located AS (
    SELECT business_id AS id, radians(latitude) AS lat, radians(longitude) AS lon FROM businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
near AS (
    SELECT a.id, b.id AS other
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        pow(sin((a.lat - b.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 200),
counts AS (SELECT id, count(*) AS n FROM near GROUP BY id),
cores AS (SELECT id FROM counts WHERE n >= 5),
linked(id, root) AS (
    SELECT id, id FROM cores
    UNION
    SELECT near.other, root FROM linked JOIN near USING (id) JOIN cores ON cores.id = near.other
    WHERE root < near.other),
labels AS (
    SELECT near.id, min(root) AS cluster_id FROM near JOIN linked ON linked.id = near.other
    GROUP BY near.id)
SELECT business_id, coalesce(n, 0) AS neighbour_count,
       CASE WHEN n >= 5 THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END
           AS point_kind,
       cluster_id
FROM businesses
LEFT JOIN counts ON counts.id = business_id
LEFT JOIN labels ON labels.id = business_id
"""

INTERACTION_FEATURES = """
WITH wanted AS (SELECT 'train' AS row_set, rating_id AS row_id, user_id, business_id FROM ratings
                UNION ALL SELECT 'pairs', pair_id, user_id, business_id FROM score_pairs),
evidence AS (SELECT user_id, business_id, arg_max(stars, rating_id) AS stars
             FROM ratings GROUP BY ALL),
friends AS (SELECT DISTINCT user_id, unnest(string_split(friends, ', ')) AS friend_id
            FROM user_profiles WHERE friends <> ''),
kinds AS (SELECT business_id,
                 [trim(c, ' ') FOR c IN string_split(categories, ',') IF trim(c, ' ') <> ''] AS kind
          FROM businesses),
by_friends AS (
    SELECT f.user_id, business_id, count(*) AS n, avg(stars) AS mean
    FROM friends f JOIN evidence e ON e.user_id = friend_id AND friend_id <> f.user_id
    GROUP BY ALL),
by_category AS (
    SELECT row_set, row_id, count(*) AS n, avg(stars) AS mean
    FROM (FROM wanted JOIN kinds USING (business_id)) w
    JOIN (FROM evidence JOIN kinds USING (business_id)) e USING (user_id)
    WHERE e.business_id <> w.business_id AND list_has_any(w.kind, e.kind)
    GROUP BY ALL),
tipped AS (SELECT user_id, business_id, count(*) AS n FROM tips GROUP BY ALL)
SELECT row_set, row_id, coalesce(f.n, 0) AS friend_rating_count, f.mean AS friend_mean_stars,
       coalesce(c.n, 0) AS category_rating_count, c.mean AS category_mean_stars,
       coalesce(t.n, 0) AS pair_tip_count
FROM wanted
LEFT JOIN by_friends f USING (user_id, business_id)
LEFT JOIN by_category c USING (row_set, row_id)
LEFT JOIN tipped t USING (user_id, business_id)
"""
