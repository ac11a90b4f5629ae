"""DuckDB reference queries for the exact similarity jobs in ``similar``."""

from starcast.plans.neighbors_sql import CO_RATED_CTE

_LINKS_CTE = f"""{CO_RATED_CTE},
links AS (
    SELECT c.business_id AS business_a, c.neighbor_id AS business_b,
           a.raters AS raters_a, b.raters AS raters_b, common_raters,
           common_raters / (a.raters + b.raters - common_raters) AS jaccard
    FROM (SELECT business_id, neighbor_id, count(*) AS common_raters FROM co_rated GROUP BY ALL) c
    JOIN business_means a ON a.business_id = c.business_id
    JOIN business_means b ON b.business_id = c.neighbor_id
    WHERE jaccard >= 0.5
)"""

SIMILAR_BUSINESSES_EXACT = (
    f"WITH {_LINKS_CTE} SELECT * FROM links WHERE business_a < business_b"
)

SIMILAR_BUSINESS_GROUPS = f"""
WITH RECURSIVE {_LINKS_CTE},
reached AS (
    SELECT business_id, business_id AS other FROM business_means
    UNION
    SELECT business_id, business_b FROM reached JOIN links ON business_a = other
)
SELECT business_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY business_id"""
