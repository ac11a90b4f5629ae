"""DuckDB reference queries for the jobs in ``tables`` after all input is processed."""

from starcast.plans.features_sql import BUSINESS_REVIEW_VOTES
from starcast.plans.ratings_sql import LATEST_CTE
from starcast.plans.upserts_sql import RATINGS_UPSERT

STREAM_RATINGS_UPSERT = (
    f"WITH {LATEST_CTE} SELECT user_id, business_id, stars, line_no FROM latest"
)

STREAM_BUSINESS_PROFILES = f"""
SELECT business_id, count(*) AS raters, avg(stars) AS mean_stars, count(*) >= 23 AS supported
FROM ({RATINGS_UPSERT}) GROUP BY business_id"""

STREAM_REVIEW_VOTES = BUSINESS_REVIEW_VOTES

STREAM_ENGAGEMENT_COUNTS = """
SELECT business_id, coalesce(t.n, 0) AS tip_count, coalesce(p.n, 0) AS photo_count
FROM (SELECT business_id, count(*) AS n FROM tips GROUP BY ALL) t
FULL JOIN (SELECT business_id, count(*) AS n FROM photos GROUP BY ALL) p USING (business_id)
WHERE business_id IS NOT NULL"""
