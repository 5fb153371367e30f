"""DuckDB reference queries for the jobs in ``serving_log``."""

from ratingflow.plans.features_sql import ALL_SEGMENTS, SEGMENT

SCORED_REQUESTS = """
SELECT *, abs(tree_score - stars) AS miss
FROM served_scores WHERE stars IS NOT NULL AND isfinite(tree_score)
"""

PREDICTION_RMSE = f"""
SELECT count(*) AS scored_count, (SELECT count(*) FROM served_scores) - count(*) AS skipped_count,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae
FROM ({SCORED_REQUESTS})
"""

PREDICTION_RESIDUALS = f"""
SELECT request_id, user_id, business_id, miss AS absolute_error, miss * miss AS squared_error,
       CASE WHEN miss < 1 THEN '>=0 and <1' WHEN miss < 2 THEN '>=1 and <2'
            WHEN miss < 3 THEN '>=2 and <3' WHEN miss < 4 THEN '>=3 and <4'
            ELSE '>=4' END AS error_bucket
FROM ({SCORED_REQUESTS})
"""

ERROR_DISTRIBUTION = f"""
SELECT error_bucket, count(request_id) AS n
FROM (SELECT unnest(['>=0 and <1', '>=1 and <2', '>=2 and <3', '>=3 and <4', '>=4'])
          AS error_bucket)
LEFT JOIN ({PREDICTION_RESIDUALS}) USING (error_bucket)
GROUP BY error_bucket
"""

ERROR_BY_COLD_START_SEGMENT = f"""
SELECT segment, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse, avg(tree_score) AS mean_score,
       avg(stars) AS mean_stars
FROM (SELECT {ALL_SEGMENTS} AS segment)
LEFT JOIN (SELECT *, {SEGMENT} AS segment FROM ({SCORED_REQUESTS})) USING (segment)
GROUP BY segment
"""

AB_TEST_READOUT = f"""
WITH users AS (
    SELECT min(arm) AS arm, avg(miss * miss) AS loss
    FROM (SELECT DISTINCT ON (request_id) * FROM ({SCORED_REQUESTS})
          WHERE arm IN ('control', 'candidate'))
    GROUP BY user_id HAVING count(DISTINCT arm) = 1),
arms AS (
    SELECT if(arm = 'control', loss, NULL) AS a, if(arm = 'candidate', loss, NULL) AS b FROM users)
SELECT count(a) AS control_users, count(b) AS candidate_users,
       avg(a) AS control_loss, avg(b) AS candidate_loss,
       sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)) AS standard_error,
       (candidate_loss - control_loss) / nullif(standard_error, 0) AS t_statistic
FROM arms
"""

HYBRID_BLEND_SCORES = """
SELECT request_id, user_id, business_id,
       CASE WHEN isfinite(tree_score) AND isfinite(cf_score) THEN 0.8 * tree_score + 0.2 * cf_score
            WHEN isfinite(tree_score) THEN tree_score END AS prediction,
       coalesce(isfinite(tree_score) AND isfinite(cf_score), false) AS is_blended
FROM served_scores
"""

HYBRID_WEIGHT_SWEEP = f"""
WITH blends AS (
    SELECT tree_percent, tree_percent / 100 AS w,
           if(isfinite(cf_score), w * tree_score + (1 - w) * cf_score, tree_score) - stars AS off
    FROM (SELECT *, unnest(range(0, 101, 5)) AS tree_percent FROM ({SCORED_REQUESTS}))),
errors AS (
    SELECT tree_percent::INT AS tree_percent, count(off) AS n, sqrt(avg(off * off)) AS rmse
    FROM range(0, 101, 5) weights(tree_percent) LEFT JOIN blends USING (tree_percent)
    GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), tree_percent DESC) = 1 AS is_best FROM errors
"""

TOP_BUSINESSES_PER_USER = """
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT
           AS list_position,
       business_id, score
FROM (SELECT user_id, business_id, arg_max(tree_score, request_id) AS score
      FROM served_scores WHERE isfinite(tree_score) GROUP BY ALL)
ANTI JOIN ratings USING (user_id, business_id)
QUALIFY list_position <= 5
"""

EXPORTED_PREDICTIONS = r"""
SELECT user_id, business_id, tree_score AS prediction FROM served_scores
WHERE isfinite(tree_score) AND NOT regexp_matches(user_id || business_id, '[,\r\n]')
"""
