"""DuckDB reference queries for the jobs in ``features``."""

from starcast.plans.ratings_sql import VALID_RATINGS_CTE

_FLAG_OR_NUMERAL = """
CASE WHEN {0} = 'True' THEN 1 WHEN {0} = 'False' THEN 0
     WHEN regexp_full_match({0}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({0} AS DOUBLE) END"""

BUSINESS_REVIEW_VOTES = """
SELECT business_id, count(*) AS review_rows,
       avg(useful) AS mean_useful, avg(funny) AS mean_funny, avg(cool) AS mean_cool
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id"""

USER_STATS_LATEST = """
SELECT user_id, average_stars, review_count::DOUBLE AS review_count, fans::DOUBLE AS fans,
       count(*) OVER (PARTITION BY user_id) AS records
FROM user_profiles WHERE user_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)"""

BUSINESS_STATS_LATEST = """
SELECT business_id, stars, review_count::DOUBLE AS review_count,
       count(*) OVER (PARTITION BY business_id) AS records
FROM businesses WHERE business_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)"""

_COUNTS_CTE = """
tips_by_user AS (
    SELECT user_id, count(*) AS n FROM tips WHERE user_id IS NOT NULL GROUP BY ALL
),
tips_by_business AS (
    SELECT business_id, count(*) AS n FROM tips WHERE business_id IS NOT NULL GROUP BY ALL
),
photos_by_business AS (
    SELECT business_id, count(*) AS n FROM photos WHERE business_id IS NOT NULL GROUP BY ALL
)"""

ENGAGEMENT_COUNTS = f"""
WITH {_COUNTS_CTE}
SELECT 'user_tips' AS measure, user_id AS entity_id, n AS row_count, avg(n) OVER () AS mean_count
FROM tips_by_user
UNION ALL SELECT 'business_tips', business_id, n, avg(n) OVER () FROM tips_by_business
UNION ALL SELECT 'business_photos', business_id, n, avg(n) OVER () FROM photos_by_business"""

_RECORD_MEANS_CTE = f"""{_COUNTS_CTE},
user_records AS (
    SELECT user_id, avg(average_stars) FILTER (isfinite(average_stars)) AS average_stars,
           avg(review_count) AS review_count, avg(fans) AS fans,
           avg(86400 * date_diff('day', try_cast(member_since AS DATE), DATE '2025-01-01'))
               FILTER (regexp_full_match(member_since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
               AS member_seconds
    FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id
),
business_records AS (
    SELECT business_id, avg(stars) FILTER (isfinite(stars)) AS stars,
           avg(review_count) AS review_count,
           avg({_FLAG_OR_NUMERAL.format("attributes.price_range")}) AS price_range,
           avg({_FLAG_OR_NUMERAL.format("attributes.takes_cards")}) AS takes_cards,
           avg({_FLAG_OR_NUMERAL.format("attributes.parking.lot")}) AS parking_lot
    FROM businesses WHERE business_id IS NOT NULL GROUP BY business_id
)"""

USER_FEATURE_TABLE = f"""
WITH {_RECORD_MEANS_CTE}
SELECT u.*, coalesce(t.n, (SELECT avg(n) FROM tips_by_user)) AS tip_count
FROM user_records u LEFT JOIN tips_by_user t USING (user_id)"""

BUSINESS_FEATURE_TABLE = f"""
WITH {_RECORD_MEANS_CTE}
SELECT b.*, coalesce(t.n, (SELECT avg(n) FROM tips_by_business)) AS tip_count,
       coalesce(p.n, (SELECT avg(n) FROM photos_by_business)) AS photo_count
FROM business_records b
LEFT JOIN tips_by_business t USING (business_id)
LEFT JOIN photos_by_business p USING (business_id)"""

_BASIC_FEATURES = f"""
SELECT line_no, user_id, business_id, mean_useful, mean_funny, mean_cool,
       if(isfinite(u.average_stars), u.average_stars, NULL) AS user_average_stars,
       u.review_count AS user_review_count, u.fans AS user_fans,
       if(isfinite(b.stars), b.stars, NULL) AS business_stars,
       b.review_count AS business_review_count, pairs.stars
FROM pairs
LEFT JOIN ({BUSINESS_REVIEW_VOTES}) v USING (business_id)
LEFT JOIN ({USER_STATS_LATEST}) u USING (user_id)
LEFT JOIN ({BUSINESS_STATS_LATEST}) b USING (business_id)"""

BASIC_TRAINING_FEATURES = f"""
WITH {VALID_RATINGS_CTE}, pairs AS (FROM valid_ratings) {_BASIC_FEATURES}"""

BASIC_TEST_FEATURES = f"WITH pairs AS (FROM test_pairs) {_BASIC_FEATURES}"

_EXTENDED_FEATURES = """
SELECT line_no, user_id, business_id,
       if(u.user_id IS NULL, 0, u.average_stars) AS user_average_stars,
       if(u.user_id IS NULL, 0, u.review_count) AS user_review_count,
       if(u.user_id IS NULL, 0, u.fans) AS user_fans,
       if(u.user_id IS NULL, 0, u.member_seconds) AS member_seconds,
       if(b.business_id IS NULL, 0, b.stars) AS business_stars,
       if(b.business_id IS NULL, 0, b.review_count) AS business_review_count,
       if(b.business_id IS NULL, 0, b.price_range) AS price_range,
       if(b.business_id IS NULL, 0, b.takes_cards) AS takes_cards,
       if(b.business_id IS NULL, 0, b.parking_lot) AS parking_lot,
       coalesce(tips_by_user.n, (SELECT avg(n) FROM tips_by_user)) AS user_tips,
       coalesce(tips_by_business.n, (SELECT avg(n) FROM tips_by_business)) AS business_tips,
       coalesce(photos_by_business.n, (SELECT avg(n) FROM photos_by_business)) AS business_photos,
       pairs.stars
FROM pairs
LEFT JOIN user_records u USING (user_id)
LEFT JOIN business_records b USING (business_id)
LEFT JOIN tips_by_user USING (user_id)
LEFT JOIN tips_by_business USING (business_id)
LEFT JOIN photos_by_business USING (business_id)"""

EXTENDED_TRAINING_FEATURES = f"""
WITH {VALID_RATINGS_CTE}, {_RECORD_MEANS_CTE}, pairs AS (FROM valid_ratings)
{_EXTENDED_FEATURES}
WHERE u.user_id IS NOT NULL AND b.business_id IS NOT NULL"""

EXTENDED_TEST_FEATURES = f"""
WITH {_RECORD_MEANS_CTE}, pairs AS (FROM test_pairs)
SELECT * EXCLUDE (stars) FROM ({_EXTENDED_FEATURES})"""

BUSINESS_ATTRIBUTE_COVERAGE = f"""
WITH leaves AS (
    SELECT attribute_path, line_no,
           CASE attribute_path
               WHEN 'price_range' THEN attributes.price_range
               WHEN 'takes_cards' THEN attributes.takes_cards
               WHEN 'takeout' THEN attributes.takeout
               WHEN 'wifi' THEN attributes.wifi
               WHEN 'parking.lot' THEN attributes.parking.lot
               ELSE attributes.parking.street
           END AS leaf
    FROM unnest(['price_range', 'takes_cards', 'takeout', 'wifi', 'parking.lot', 'parking.street'])
        AS paths(attribute_path)
    LEFT JOIN businesses ON true
),
numbers AS (SELECT *, {_FLAG_OR_NUMERAL.format("leaf")} AS number FROM leaves)
SELECT attribute_path, count(line_no) - count(leaf) AS missing, count(number) AS converted,
       count(leaf) FILTER (number IS NULL) AS unconverted, avg(number) AS mean_value
FROM numbers GROUP BY attribute_path"""

_BASIC_NAMES = """
mean_useful, mean_funny, mean_cool, user_average_stars, user_review_count, user_fans,
business_stars, business_review_count"""

FEATURE_RATING_CORRELATIONS = f"""
WITH cells AS (
    FROM ({BASIC_TRAINING_FEATURES}) UNPIVOT INCLUDE NULLS (cell FOR feature IN ({_BASIC_NAMES}))
)
SELECT feature, count(cell) AS present, count(stars) - count(cell) AS missing,
       avg(cell) AS mean_value,
       CASE WHEN count(DISTINCT cell) > 1 AND count(DISTINCT stars) FILTER (cell IS NOT NULL) > 1
            THEN round(corr(cell, stars), 9) END AS correlation
FROM unnest(regexp_extract_all('{_BASIC_NAMES}', '[a-z_]+')) AS features(feature)
LEFT JOIN cells USING (feature)
GROUP BY feature"""

FEATURE_DRIFT_REPORT = f"""
WITH both_matrices AS (
    SELECT true AS trains, * EXCLUDE (stars) FROM ({EXTENDED_TRAINING_FEATURES})
    UNION ALL SELECT false, * FROM ({EXTENDED_TEST_FEATURES})
)
SELECT feature,
       avg((cell IS NULL)::INT) FILTER (trains) AS training_missing,
       avg((cell IS NULL)::INT) FILTER (NOT trains) AS scoring_missing,
       avg(cell) FILTER (trains) AS training_mean, avg(cell) FILTER (NOT trains) AS scoring_mean,
       (scoring_mean - training_mean) / nullif(stddev_pop(cell) FILTER (trains), 0) AS shift
FROM both_matrices UNPIVOT INCLUDE NULLS (
    cell FOR feature IN (COLUMNS(* EXCLUDE (trains, line_no, user_id, business_id))))
GROUP BY feature"""
