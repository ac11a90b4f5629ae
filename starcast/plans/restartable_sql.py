"""DuckDB reference query for pair file scoring, whose results must be unaffected by restarts."""

from starcast.plans.loads_sql import PAIRS_CSV_LOAD
from starcast.plans.neighbors_sql import PEARSON_PREDICTIONS_CTE

PAIR_SCORING_RESUME = f"""
WITH pairs AS (SELECT * FROM ({PAIRS_CSV_LOAD}) WHERE status != 'rejected'),
{PEARSON_PREDICTIONS_CTE}
SELECT line_no, file_name, user_id, business_id, prediction FROM pearson_predictions"""
