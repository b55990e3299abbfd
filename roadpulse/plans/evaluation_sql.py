"""DuckDB SQL equivalents of the `evaluation` jobs that use the saved models."""

from roadpulse.plans import steps_sql as steps

SCORED_PAIRS = f"""{steps.ARCHIVE_FEATURES}, {steps.PAIRS},
scored AS (
    SELECT pairs.*, {steps.WEIGHTED_FEATURES} - label AS error FROM pairs JOIN saved_models USING (horizon)
)"""

FORECAST_VS_BASELINES = f"""
WITH {SCORED_PAIRS},
errors AS (
    SELECT horizon, label, 'model' AS forecaster, error FROM scored
    UNION ALL SELECT horizon, label, 'persistence', speed - label FROM scored
    UNION ALL SELECT horizon, label, 'trailing_mean', rolling_mean_1h_speed - label FROM scored
)
SELECT horizon, forecaster, count(*) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(label) < max(label) THEN 1 - avg(error * error) / var_pop(label) END AS r2
FROM errors GROUP BY horizon, forecaster
"""

FORECAST_ERRORS_BY_REGION_HOUR = f"""
WITH {SCORED_PAIRS}
SELECT horizon, region_id, hour_of_day, count(*) AS n_pairs,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY ALL
"""

WORST_FORECAST_NODES = f"""
WITH {SCORED_PAIRS},
nodes AS (
    SELECT region_id, node_id, count(*) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
    FROM scored WHERE horizon = 1 GROUP BY ALL HAVING n_pairs >= 12
)
SELECT region_id, row_number() OVER (PARTITION BY region_id ORDER BY round(rmse, 6) DESC, node_id)::INTEGER AS rank_no,
       node_id, n_pairs, rmse, bias
FROM nodes QUALIFY rank_no <= 10
"""
