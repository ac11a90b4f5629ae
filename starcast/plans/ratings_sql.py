"""DuckDB reference queries for the jobs in ``ratings``.

Constants ending in ``_CTE`` are shared common table expressions.
"""

VALID_RATINGS_CTE = """
valid_ratings AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
)"""

LATEST_CTE = f"""{VALID_RATINGS_CTE},
latest AS (
    SELECT * FROM valid_ratings
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
),
business_means AS (
    SELECT business_id, count(*) AS raters, avg(stars) AS business_mean FROM latest GROUP BY ALL
),
supported AS (SELECT * FROM business_means WHERE raters >= 23),
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM latest GROUP BY ALL)"""

RATINGS_LATEST = f"""
WITH {LATEST_CTE}
SELECT user_id, business_id, latest.stars, latest.line_no, count(*) AS versions
FROM latest JOIN valid_ratings USING (user_id, business_id)
GROUP BY ALL"""

BUSINESS_RATING_PROFILES = f"""
WITH {LATEST_CTE}
SELECT business_id, raters, business_mean AS mean_stars, raters >= 23 AS supported,
       (SELECT count(*) FROM supported) AS catalogue_size
FROM business_means"""

USER_RATING_HISTORIES = f"""
WITH {LATEST_CTE}
SELECT user_id, count(*) AS rated, avg(stars) AS mean_stars,
       list(business_id ORDER BY business_id) AS business_ids,
       list(stars ORDER BY business_id) AS stars
FROM latest GROUP BY user_id"""

SUPPORTED_RATINGS = f"""
WITH {LATEST_CTE}
SELECT user_id, business_id, stars, business_mean, round(stars - business_mean, 9) AS deviation
FROM latest JOIN supported USING (business_id)"""

COLD_START_PAIRS = f"""
WITH {LATEST_CTE}
SELECT line_no, user_id, business_id, user_mean IS NOT NULL AS user_known,
       CASE WHEN raters IS NULL THEN 'unseen' WHEN raters < 23 THEN 'thin' ELSE 'supported' END
           AS business_state,
       coalesce(user_mean, CASE WHEN raters >= 23 THEN business_mean END, 2.5) AS fallback
FROM test_pairs LEFT JOIN user_means USING (user_id) LEFT JOIN business_means USING (business_id)
WHERE user_mean IS NULL OR coalesce(raters, 0) < 23"""

_SOURCE_INTEGRITY = """
SELECT '{source}' AS source, count(*) AS row_count,
       count(*) - count(user_id) AS null_users,
       count(*) - count(business_id) AS null_businesses,
       count(user_id) FILTER (user_id NOT IN (FROM known_users)) AS unknown_users,
       count(business_id) FILTER (business_id NOT IN (FROM known_businesses))
           AS unknown_businesses,
       count(*) FILTER (user_id IS NOT NULL AND business_id IS NOT NULL)
           - count(DISTINCT (user_id, business_id))
                 FILTER (user_id IS NOT NULL AND business_id IS NOT NULL) AS repeated_pairs
FROM {source}"""

INPUT_INTEGRITY_REPORT = f"""
WITH known_users AS (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL),
known_businesses AS (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
{_SOURCE_INTEGRITY.format(source="ratings")}
UNION ALL {_SOURCE_INTEGRITY.format(source="test_pairs")}
UNION ALL {_SOURCE_INTEGRITY.format(source="reviews")}
UNION ALL {_SOURCE_INTEGRITY.format(source="tips")}
UNION ALL
SELECT 'photos', count(*), NULL, count(*) - count(business_id), NULL,
       count(business_id) FILTER (business_id NOT IN (FROM known_businesses)), NULL
FROM photos"""
