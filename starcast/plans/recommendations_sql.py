"""DuckDB reference queries for item-based recommendations and their evaluation reports."""

from starcast.plans.neighbors_sql import BUSINESS_TOP_SIMILAR
from starcast.plans.ratings_sql import LATEST_CTE

USER_TOP_RECOMMENDATIONS = f"""
WITH {LATEST_CTE},
scores AS (
    SELECT user_id, neighbor_id AS business_id,
           round(sum(similarity * stars) / sum(similarity), 6) AS score
    FROM latest JOIN ({BUSINESS_TOP_SIMILAR}) USING (business_id)
    WHERE similarity > 0 GROUP BY user_id, neighbor_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id)::INT
           AS recommendation_rank,
       business_id, score
FROM scores ANTI JOIN latest USING (user_id, business_id)
QUALIFY recommendation_rank <= 10"""

RECOMMENDATION_HIT_RATE = f"""
WITH {LATEST_CTE},
liked AS (
    SELECT DISTINCT user_id, business_id, recommendation_rank
    FROM test_pairs ANTI JOIN latest USING (user_id, business_id)
    LEFT JOIN ({USER_TOP_RECOMMENDATIONS}) USING (user_id, business_id)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 4 AND 5
)
SELECT k, count(user_id) AS liked_pairs, count(*) FILTER (recommendation_rank <= k) AS hits,
       hits / nullif(liked_pairs, 0) AS hit_rate
FROM unnest([1, 5, 10]) AS lengths(k) LEFT JOIN liked ON true GROUP BY k"""

RECOMMENDATION_COVERAGE = f"""
WITH {LATEST_CTE},
listed AS (SELECT business_id, count(*) AS listings FROM ({USER_TOP_RECOMMENDATIONS}) GROUP BY ALL)
SELECT rpad('1', length(raters::VARCHAR)::INT, '0')::BIGINT AS min_raters, count(*) AS businesses,
       sum(raters)::BIGINT AS ratings, coalesce(sum(listings), 0)::BIGINT AS recommendations,
       count(listings) / count(*) AS recommended_share
FROM business_means LEFT JOIN listed USING (business_id) GROUP BY min_raters"""
