"""DuckDB SQL equivalents of the `forecasts` jobs that use the saved models."""

from roadpulse.plans import steps_sql as steps

FORECAST_CONGESTION_RANKING = f"""
WITH {steps.WIDE_FEATURES}, {steps.LATEST_FEATURES},
scored AS (
    SELECT *, {steps.prediction_expr(6)} AS pred_30 FROM latest WHERE {steps.IS_COMPLETE} AND speed_limit > 0
)
SELECT region_id,
       row_number() OVER (PARTITION BY region_id ORDER BY round(pred_30 / speed_limit, 9), node_id)::INTEGER AS rank_no,
       node_id, ts, pred_30, pred_30 / speed_limit AS speed_ratio
FROM scored QUALIFY rank_no <= 10
"""

FORECAST_HISTORY = f"""
WITH {steps.ARCHIVE_FEATURES}
SELECT forecast.*, slots.speed AS actual_speed
FROM (SELECT {steps.FIVE_MINUTE_FORECAST} FROM features) forecast
LEFT JOIN slots ON slots.node_id = forecast.node_id AND slots.ts = ts_plus_5m
"""

COMBINED_HORIZON_FORECASTS = f"""
WITH {steps.ARCHIVE_FEATURES}
SELECT node_id, ts AS slot_ts, {steps.PREDICTION_LIST} FROM features WHERE {steps.IS_COMPLETE}
"""

RECURSIVE_FORECAST = f"""
WITH RECURSIVE {steps.ARCHIVE_FEATURES}, {steps.LATEST_FEATURES},
rolled AS (
    SELECT node_id, 0 AS step, ts, volume, {steps.ATTRIBUTE_LIST}, speeds
    FROM latest
    JOIN (SELECT node_id, list(speed ORDER BY ts DESC)[:13] AS speeds FROM slots GROUP BY ALL) USING (node_id)
    UNION ALL
    SELECT node_id, step + 1, ts + INTERVAL 5 MINUTE, volume, {steps.ATTRIBUTE_LIST},
           list_prepend({steps.prediction_expr(1)}, speeds)
    FROM (
        SELECT *, speeds[1] AS speed, speeds[2] AS lag1_speed, speeds[7] AS lag6_speed,
               list_avg(speeds[2:13]) AS rolling_mean_1h_speed,
               hour(ts) AS hour_of_day, dayofweek(ts) + 1 AS day_of_week
        FROM rolled WHERE step < 6
    )
)
SELECT node_id, step, ts AS target_ts, speeds[1] AS pred_speed FROM rolled WHERE step > 0
"""
