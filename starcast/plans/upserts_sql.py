"""DuckDB reference queries for ``upserts``. Each fully recomputes its result."""

from starcast.plans.features_sql import BUSINESS_STATS_LATEST, USER_STATS_LATEST
from starcast.plans.loads_sql import (
    BUSINESSES_JSON_LOAD,
    RATINGS_CSV_LOAD,
    USERS_JSON_LOAD,
)
from starcast.plans.neighbors_sql import CO_RATING_SUMS
from starcast.plans.ratings_sql import LATEST_CTE

RATINGS_UPSERT = f"""
WITH {LATEST_CTE},
delivered AS (
    SELECT user_id, business_id, arg_max(stars, line_no) AS stars
    FROM ({RATINGS_CSV_LOAD}) WHERE status = 'ok' GROUP BY user_id, business_id
)
SELECT user_id, business_id, coalesce(delivered.stars, latest.stars) AS stars,
       latest.stars AS previous_stars,
       CASE WHEN latest.stars IS NULL THEN 'inserted'
            WHEN latest.stars != delivered.stars THEN 'updated' ELSE 'unchanged' END AS outcome
FROM latest FULL JOIN delivered USING (user_id, business_id)"""

PROFILE_STATS_UPSERT = f"""
WITH versions AS (
    SELECT 'user' AS kind, user_id AS entity_id, average_stars AS stars, review_count, fans,
           NULL::BIGINT AS delivered_at
    FROM ({USER_STATS_LATEST})
    UNION ALL
    SELECT 'business', business_id, stars, review_count, NULL, NULL FROM ({BUSINESS_STATS_LATEST})
    UNION ALL
    SELECT 'user', user_id, average_stars, review_count, fans, line_no
    FROM ({USERS_JSON_LOAD}) WHERE status = 'ok'
    UNION ALL
    SELECT 'business', business_id, stars, review_count, NULL, line_no
    FROM ({BUSINESSES_JSON_LOAD}) WHERE status = 'ok'
)
SELECT kind, entity_id, stars, review_count, fans,
       CASE WHEN delivered_at IS NULL THEN 'kept'
            WHEN bool_or(delivered_at IS NULL) OVER (PARTITION BY kind, entity_id) THEN 'replaced'
            ELSE 'inserted' END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY kind, entity_id ORDER BY delivered_at DESC NULLS LAST) = 1"""

CO_RATING_STATS_REFRESH = f"""
WITH merged AS ({RATINGS_UPSERT})
SELECT business_a, business_b, {CO_RATING_SUMS}
FROM (
    SELECT a.business_id AS business_a, b.business_id AS business_b, a.stars AS x, b.stars AS y,
           a.outcome != 'unchanged' OR b.outcome != 'unchanged' AS changed
    FROM merged a JOIN merged b ON a.user_id = b.user_id AND a.business_id < b.business_id
)
GROUP BY business_a, business_b HAVING bool_or(changed)"""
