"""DuckDB statements of the results in ``neighbors``.

They subtract means rating by rating, where the jobs work from sums, so the two check each other.
"""

from starcast.plans.ratings_sql import LATEST_CTE

CO_RATED_CTE = f"""{LATEST_CTE},
co_rated AS (
    SELECT a.business_id, b.business_id AS neighbor_id, a.stars AS x, b.stars AS y
    FROM latest a JOIN latest b USING (user_id)
)"""

CO_RATING_SUMS = """
count(*) AS common_raters, sum(x) AS sum_x, sum(y) AS sum_y,
sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy"""

_COSINE = """
if(max(abs(dx)) < 1e-9 OR max(abs(dy)) < 1e-9, 0,
   round(sum(dx * dy) / sqrt(sum(dx * dx) * sum(dy * dy)), 9) + 0)"""

CORRELATIONS_CTE = f"""{CO_RATED_CTE},
correlations AS (
    SELECT business_id, neighbor_id, count(*) AS common_raters, {_COSINE} AS correlation
    FROM (SELECT *, x - avg(x) OVER pair AS dx, y - avg(y) OVER pair AS dy FROM co_rated
          WINDOW pair AS (PARTITION BY business_id, neighbor_id))
    GROUP BY business_id, neighbor_id
)"""

_PEARSON_SIMILARITY = """
if(common_raters >= 2, correlation, round((5 - abs(t.business_mean - n.business_mean)) / 5, 9))"""

PEARSON_NEIGHBORS_CTE = f"""{CORRELATIONS_CTE},
pearson_candidates AS (
    SELECT p.user_id, p.business_id, r.business_id AS neighbor_id,
           {_PEARSON_SIMILARITY} AS similarity, r.stars
    FROM (SELECT DISTINCT user_id, business_id FROM pairs) p
    JOIN business_means t ON t.business_id = p.business_id
    JOIN latest r ON r.user_id = p.user_id
    JOIN business_means n ON n.business_id = r.business_id
    LEFT JOIN correlations c ON c.business_id = p.business_id AND c.neighbor_id = r.business_id
),
pearson_neighbors AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY similarity DESC, neighbor_id) AS neighbor_rank
    FROM pearson_candidates
)"""

WEIGHTED_STARS = """
if(sum(abs(similarity)) = 0, 3.5, round(sum(similarity * stars) / sum(abs(similarity)), 9))"""

PEARSON_PREDICTIONS_CTE = f"""{PEARSON_NEIGHBORS_CTE},
pearson_predictions AS (
    SELECT pairs.*, coalesce(warm, 3.0) AS prediction, warm IS NOT NULL AS is_warm
    FROM pairs LEFT JOIN (
        SELECT user_id, business_id, {WEIGHTED_STARS} AS warm
        FROM pearson_neighbors WHERE neighbor_rank <= 15 GROUP BY user_id, business_id
    ) USING (user_id, business_id)
)"""

_COSINES_CTE = f"""
cosines AS (
    SELECT business_id, neighbor_id, count(*) AS common_raters, {_COSINE} AS cosine
    FROM (SELECT c.*, x - t.business_mean AS dx, y - n.business_mean AS dy
          FROM co_rated c
          JOIN supported t ON t.business_id = c.business_id
          JOIN supported n ON n.business_id = c.neighbor_id)
    GROUP BY business_id, neighbor_id
)"""

_CENTERED_SIMILARITY = """
if(common_raters >= 23, cosine, round(t.business_mean / n.business_mean, 9))"""

# Follows CO_RATED_CTE or any part that includes it.
CENTERED_PREDICTIONS_CTE = f"""{_COSINES_CTE},
centered_neighbors AS (
    SELECT p.user_id, p.business_id, r.business_id AS neighbor_id,
           {_CENTERED_SIMILARITY} AS similarity, r.stars - n.business_mean AS deviation,
           row_number() OVER (PARTITION BY p.user_id, p.business_id
                              ORDER BY abs(similarity) DESC, r.business_id) AS neighbor_rank
    FROM (SELECT DISTINCT user_id, business_id FROM pairs) p
    JOIN supported t ON t.business_id = p.business_id
    JOIN latest r ON r.user_id = p.user_id
    JOIN supported n ON n.business_id = r.business_id
    LEFT JOIN cosines c ON c.business_id = p.business_id AND c.neighbor_id = r.business_id
    QUALIFY neighbor_rank <= 65536
),
centered_predictions AS (
    SELECT pairs.*,
           CASE WHEN business_mean IS NULL THEN coalesce(user_mean, 2.5)
                ELSE greatest(1, least(5, business_mean + coalesce(adjustment, 0)))
           END AS prediction,
           CASE WHEN business_mean IS NULL OR user_mean IS NULL THEN 1
                ELSE coalesce(used, 0) / (SELECT count(*) FROM supported) END AS alpha
    FROM pairs
    LEFT JOIN user_means USING (user_id)
    LEFT JOIN supported USING (business_id)
    LEFT JOIN (
        SELECT user_id, business_id, count(*) AS used,
               sum(similarity * deviation) / nullif(sum(abs(similarity)), 0) AS adjustment
        FROM centered_neighbors GROUP BY user_id, business_id
    ) USING (user_id, business_id)
)"""

CO_RATING_STATS = f"""
WITH {CO_RATED_CTE}
SELECT business_id AS business_a, neighbor_id AS business_b, {CO_RATING_SUMS}
FROM co_rated WHERE business_id < neighbor_id GROUP BY business_id, neighbor_id"""

PEARSON_SIMILARITIES = f"""
WITH {CORRELATIONS_CTE}
SELECT c.business_id AS business_a, neighbor_id AS business_b, common_raters,
       {_PEARSON_SIMILARITY} AS similarity
FROM correlations c
JOIN business_means t ON t.business_id = c.business_id
JOIN business_means n ON n.business_id = c.neighbor_id
WHERE c.business_id < neighbor_id"""

CENTERED_SIMILARITIES = f"""
WITH {CO_RATED_CTE}, {_COSINES_CTE}
SELECT c.business_id, neighbor_id, common_raters, {_CENTERED_SIMILARITY} AS similarity
FROM cosines c
JOIN supported t ON t.business_id = c.business_id
JOIN supported n ON n.business_id = c.neighbor_id
WHERE c.business_id != neighbor_id"""

BUSINESS_TOP_SIMILAR = f"""
WITH {CORRELATIONS_CTE}
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY correlation DESC, neighbor_id)::INT
           AS neighbor_rank,
       neighbor_id, common_raters, correlation AS similarity
FROM correlations WHERE business_id != neighbor_id AND common_raters >= 2
QUALIFY neighbor_rank <= 15"""

CF_PEARSON_JOB = f"""
WITH pairs AS (FROM test_pairs), {PEARSON_PREDICTIONS_CTE}
SELECT line_no, user_id, business_id, prediction FROM pearson_predictions"""

CF_CENTERED_JOB = f"""
WITH pairs AS (FROM test_pairs), {CO_RATED_CTE}, {CENTERED_PREDICTIONS_CTE}
SELECT line_no, user_id, business_id, prediction, alpha FROM centered_predictions"""

CF_PREDICT_WITHOUT_SELF = f"""
WITH pairs AS (FROM test_pairs), {PEARSON_NEIGHBORS_CTE},
other_neighbors AS (
    SELECT * FROM pearson_candidates WHERE neighbor_id != business_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY similarity DESC, neighbor_id) <= 15
)
SELECT pairs.line_no, user_id, business_id,
       if(user_mean IS NULL OR business_mean IS NULL, 3.0, coalesce(warm, 3.5)) AS prediction,
       latest.stars IS NOT NULL AS in_training
FROM pairs
LEFT JOIN user_means USING (user_id)
LEFT JOIN business_means USING (business_id)
LEFT JOIN latest USING (user_id, business_id)
LEFT JOIN (
    SELECT user_id, business_id, {WEIGHTED_STARS} AS warm
    FROM other_neighbors GROUP BY user_id, business_id
) USING (user_id, business_id)"""

PAIR_NEIGHBORS_SIGNED = f"""
WITH pairs AS (FROM test_pairs), {PEARSON_NEIGHBORS_CTE}
SELECT user_id, business_id, neighbor_rank::INT AS neighbor_rank, neighbor_id, similarity, stars
FROM pearson_neighbors WHERE neighbor_rank <= 15"""

PAIR_NEIGHBORS_ABSOLUTE = f"""
WITH pairs AS (FROM test_pairs), {CO_RATED_CTE}, {CENTERED_PREDICTIONS_CTE}
SELECT user_id, business_id, neighbor_rank::INT AS neighbor_rank, neighbor_id, similarity,
       round(deviation, 9) AS deviation
FROM centered_neighbors"""
