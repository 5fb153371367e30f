"""DuckDB reference queries for the jobs in ``collaborative`` that have exact results."""

_SIMILARITY_CTES = """
latest AS (
    SELECT user_id, business_id, arg_max(stars, rating_id) AS stars FROM ratings GROUP BY ALL),
alike AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS common_users,
           round(corr(a.stars, b.stars), 9) AS similarity
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id
    HAVING common_users >= 5 AND isfinite(similarity) AND similarity > 0)
"""

BUSINESS_SIMILARITY = f"""
WITH {_SIMILARITY_CTES}
SELECT business_id,
       (row_number() OVER (PARTITION BY business_id
                           ORDER BY similarity DESC, common_users DESC, neighbour_id))::INT
           AS neighbour_rank,
       neighbour_id, common_users, similarity
FROM alike QUALIFY neighbour_rank <= 20
"""

NEIGHBOURHOOD_PREDICTIONS = f"""
WITH {_SIMILARITY_CTES},
means AS (SELECT business_id, avg(stars) AS mean FROM latest GROUP BY business_id),
shifts AS (
    SELECT pair_id, count(*) AS n, sum(similarity * (r.stars - mean)) / sum(similarity) AS shift
    FROM score_pairs p
    JOIN latest r ON r.user_id = p.user_id
    JOIN alike s ON s.business_id = p.business_id AND s.neighbour_id = r.business_id
    JOIN means m ON m.business_id = r.business_id
    GROUP BY pair_id)
SELECT pair_id, user_id, business_id, coalesce(n, 0) AS neighbour_count,
       coalesce(mean, (SELECT avg(stars) FROM latest)) + coalesce(shift, 0) AS prediction
FROM score_pairs LEFT JOIN shifts USING (pair_id) LEFT JOIN means USING (business_id)
"""

_BIAS_ITERATION = """
b{this} AS (
    SELECT business_id, sum(excess - shift) / (count(*) + 5) AS shift
    FROM centred JOIN u{last} USING (user_id) GROUP BY business_id),
u{this} AS (
    SELECT user_id, sum(excess - shift) / (count(*) + 5) AS shift
    FROM centred JOIN b{this} USING (business_id) GROUP BY user_id)
"""

BIAS_MODEL_PREDICTIONS = f"""
WITH centred AS (SELECT *, stars - avg(stars) OVER () AS excess FROM ratings),
u0 AS (SELECT DISTINCT user_id, 0 AS shift FROM ratings),
{", ".join(_BIAS_ITERATION.format(last=iteration, this=iteration + 1) for iteration in range(10))}
SELECT pair_id, user_id, business_id,
       (SELECT avg(stars) FROM ratings) + coalesce(u10.shift, 0) + coalesce(b10.shift, 0)
           AS prediction
FROM score_pairs LEFT JOIN u10 USING (user_id) LEFT JOIN b10 USING (business_id)
"""
