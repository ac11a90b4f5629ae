"""DuckDB reference query for the cold-start users after the entire feed is processed."""

from starcast.plans.ratings_sql import VALID_RATINGS_CTE

STREAM_FEED_COLD_USERS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS visits, min(seen_at) AS first_seen_at,
       EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = f.user_id) AS has_profile
FROM user_feed f ANTI JOIN valid_ratings USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id"""
