"""DuckDB reference queries for the ``evaluation`` reports that don't need a trained model."""

from starcast.plans.neighbors_sql import (
    CENTERED_PREDICTIONS_CTE,
    CO_RATED_CTE,
    PEARSON_NEIGHBORS_CTE,
    PEARSON_PREDICTIONS_CTE,
    WEIGHTED_STARS,
)

_LABELLED_CTE = "pairs AS (SELECT * FROM test_pairs WHERE stars BETWEEN 1 AND 5)"

CF_RMSE_BY_SEGMENT = f"""
WITH {_LABELLED_CTE}, {PEARSON_PREDICTIONS_CTE}
SELECT CASE WHEN is_warm THEN 'warm' WHEN NOT is_warm THEN 'cold' ELSE 'all' END AS segment,
       count(*) AS row_count, sqrt(avg((prediction - stars) ** 2)) AS rmse
FROM pearson_predictions GROUP BY ROLLUP (is_warm) HAVING count(*) > 0"""

CF_ERROR_BANDS = f"""
WITH {_LABELLED_CTE}, {CO_RATED_CTE}, {CENTERED_PREDICTIONS_CTE}
SELECT floor(round(abs(prediction - stars), 6))::INT AS error_band, count(*) AS row_count
FROM centered_predictions GROUP BY ALL"""

NEIGHBOR_COUNT_SWEEP = f"""
WITH {_LABELLED_CTE}, {PEARSON_NEIGHBORS_CTE},
sizes AS (SELECT unnest([5, 10, 15, 25, 50]) AS k)
SELECT k, count(line_no) AS row_count, sqrt(avg((coalesce(warm, 3.0) - stars) ** 2)) AS rmse
FROM sizes LEFT JOIN pairs ON true
LEFT JOIN (
    SELECT k, user_id, business_id, {WEIGHTED_STARS} AS warm
    FROM pearson_neighbors JOIN sizes ON neighbor_rank <= k GROUP BY k, user_id, business_id
) USING (k, user_id, business_id)
GROUP BY k"""

SUPPORT_THRESHOLD_SWEEP = f"""
WITH {CO_RATED_CTE},
pair_sizes AS (
    SELECT count(*) AS common_raters FROM co_rated WHERE business_id < neighbor_id
    GROUP BY business_id, neighbor_id
),
sized_ratings AS (SELECT user_id, raters FROM latest JOIN business_means USING (business_id))
SELECT min_raters,
       (SELECT count(*) FROM business_means WHERE raters >= min_raters) AS kept_businesses,
       (SELECT count(*) FROM sized_ratings WHERE raters >= min_raters) AS kept_ratings,
       (SELECT count(*) FROM pair_sizes WHERE common_raters >= min_raters) AS correlated_pairs,
       (SELECT count(*) FROM test_pairs JOIN business_means USING (business_id)
        WHERE raters >= min_raters
          AND user_id IN (SELECT user_id FROM sized_ratings WHERE raters >= min_raters)
       ) AS served_rows
FROM unnest([5, 10, 23, 50, 100]) AS thresholds(min_raters)"""
