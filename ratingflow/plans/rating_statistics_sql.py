"""DuckDB reference queries for the jobs in ``rating_statistics``."""

_RATING_STATS = """
SELECT {keys}, count(*) AS rating_count, avg(stars) AS mean_stars, var_pop(stars) AS variance_stars,
       stddev_pop(stars) AS stddev_stars, median(stars) AS median_stars,
       first(stars ORDER BY frequency DESC, rating_id) AS mode_stars
FROM (SELECT *, count(*) OVER (PARTITION BY {keys}, stars) AS frequency FROM {rows})
GROUP BY {keys}
"""

USER_RATING_STATS = _RATING_STATS.format(keys="user_id", rows="ratings")
BUSINESS_RATING_STATS = _RATING_STATS.format(keys="business_id", rows="ratings")

_FOLD_STATS_COLUMNS = """
coalesce({0}.rating_count, 0) AS {0}_count, {0}.mean_stars AS {0}_mean,
{0}.stddev_stars AS {0}_stddev, {0}.median_stars AS {0}_median, {0}.mode_stars AS {0}_mode
"""

OUT_OF_FOLD_RATING_STATS = f"""
WITH folded AS (SELECT *, ((rating_id % 5 + 5) % 5)::INT AS own_fold FROM ratings),
visible AS (SELECT * FROM (SELECT *, unnest(range(5)) AS fold FROM folded) WHERE fold <> own_fold),
u AS ({_RATING_STATS.format(keys="user_id, fold", rows="visible")}),
b AS ({_RATING_STATS.format(keys="business_id, fold", rows="visible")})
SELECT rating_id, own_fold AS fold, {_FOLD_STATS_COLUMNS.format("u")}, {_FOLD_STATS_COLUMNS.format("b")}
FROM folded r
LEFT JOIN u ON u.user_id = r.user_id AND u.fold = own_fold
LEFT JOIN b ON b.business_id = r.business_id AND b.fold = own_fold
"""

_PRIOR_STATS = """
SELECT rating_id, {0}, count(stars) OVER earlier AS prior_count,
       avg(stars) OVER earlier AS prior_mean, stddev_pop(stars) OVER earlier AS prior_stddev
FROM ratings WHERE rated_at IS NOT NULL
WINDOW earlier AS (
    PARTITION BY {0} ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT rating_id, {0}, 0, NULL, NULL FROM ratings WHERE rated_at IS NULL
"""

PRIOR_USER_RATING_STATS = _PRIOR_STATS.format("user_id")
PRIOR_BUSINESS_RATING_STATS = _PRIOR_STATS.format("business_id")

_ENTITY_STATS_AS_OF = """
SELECT pair_id, count(r.stars) AS {0}_prior_count, avg(r.stars) AS {0}_prior_mean,
       stddev_pop(r.stars) AS {0}_prior_stddev
FROM score_pairs p LEFT JOIN ratings r ON r.{1} = p.{1} AND rated_at < asked_at
GROUP BY pair_id
"""

PAIR_STATS_AS_OF = f"""
SELECT * FROM ({_ENTITY_STATS_AS_OF.format("u", "user_id")})
JOIN ({_ENTITY_STATS_AS_OF.format("b", "business_id")}) USING (pair_id)
"""

MONTHLY_BUSINESS_STATS = """
SELECT business_id, month_start, count(*) AS month_count, avg(stars) AS month_mean,
       any_value(n) AS total_count, any_value(mean) AS total_mean,
       any_value(deviation) AS total_stddev
FROM (SELECT *, count(*) OVER so_far AS n, avg(stars) OVER so_far AS mean,
             stddev_pop(stars) OVER so_far AS deviation
      FROM (SELECT *, date_trunc('month', rated_at)::DATE AS month_start
            FROM ratings WHERE rated_at IS NOT NULL)
      WINDOW so_far AS (PARTITION BY business_id ORDER BY month_start))
GROUP BY business_id, month_start
"""

SEQUENTIAL_STATS_BACKTEST = f"""
WITH past AS (SELECT * FROM ratings WHERE rated_at < TIMESTAMP '2024-01-01'),
means AS (
    SELECT rated_at, stars, u.prior_mean AS u_updated, b.prior_mean AS b_updated,
           (SELECT avg(stars) FROM past WHERE past.user_id = r.user_id) AS u_frozen,
           (SELECT avg(stars) FROM past WHERE past.business_id = r.business_id) AS b_frozen,
           (SELECT avg(stars) FROM past) AS overall
    FROM ratings r
    JOIN ({PRIOR_USER_RATING_STATS}) u USING (rating_id)
    JOIN ({PRIOR_BUSINESS_RATING_STATS}) b USING (rating_id)
    WHERE rated_at >= TIMESTAMP '2024-01-01')
SELECT date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n,
       sqrt(avg(pow((coalesce(u_frozen, overall) + coalesce(b_frozen, overall)) / 2 - stars, 2)))
           AS frozen_rmse,
       sqrt(avg(pow((coalesce(u_updated, overall) + coalesce(b_updated, overall)) / 2 - stars, 2)))
           AS updated_rmse
FROM means WHERE overall IS NOT NULL
GROUP BY month_start
"""
