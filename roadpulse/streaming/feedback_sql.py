"""DuckDB SQL for the live model's error metrics after the recorded topics are fully consumed."""

from roadpulse.plans import steps_sql as steps

FORECAST_ERRORS_BY_HOUR = f"""
WITH {steps.ON_TIME_FEATURES}, {steps.PAIRS}
SELECT date_trunc('hour', ts + INTERVAL 5 MINUTE) AS target_hour, count(*) AS n_forecasts,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (SELECT *, {steps.WEIGHTED_FEATURES} - label AS error FROM pairs JOIN saved_models USING (horizon))
WHERE horizon = 1
GROUP BY ALL
"""
