"""DuckDB reference queries for the final output of the `publishing` jobs."""

from roadpulse.plans import steps_sql as steps

REPLAYED_FORECASTS = f"""
WITH {steps.NODE_REGISTRY}, {steps.CELLS},
replayed AS (
    SELECT node_id, {steps.slot("sent_at")} AS ts,
           arg_min(reading, sent_at) FILTER (signal = 'speed') AS speed,
           arg_min(reading, sent_at) FILTER (signal = 'volume') AS volume
    FROM (SELECT signal, node_id, ts AS sent_at, reading FROM cells WHERE reading IS NOT NULL)
    GROUP BY ALL HAVING speed IS NOT NULL AND volume IS NOT NULL
),
{steps.feature_rows("replayed")}
SELECT {steps.FIVE_MINUTE_FORECAST} FROM features
"""

_CUTS = ", ".join(
    f"TIMESTAMP '2025-11-0{day} {hour:02d}:00:00'"
    for day in (3, 4)
    for hour in (6, 17, 18)
)

# Omits the payload because its number formatting is Spark-specific.
FORECAST_REVISIONS = f"""
WITH {steps.NODE_REGISTRY}, {steps.build_event_ctes()},
delivered AS (
    SELECT * FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS delivery FROM paired)
    WHERE delivery = 7 OR completed_at < [{_CUTS}][delivery]
),
{steps.feature_rows("delivered", partition="node_id, delivery")},
versions AS (
    SELECT * EXCLUDE (delivery),
           lag(pred_speed_5m) OVER (PARTITION BY node_id, ts_now ORDER BY delivery) AS previous_pred, delivery
    FROM (SELECT {steps.FIVE_MINUTE_FORECAST}, delivery FROM features)
)
SELECT *, row_number() OVER (PARTITION BY node_id, ts_now ORDER BY delivery)::INTEGER AS revision_no,
       node_id::VARCHAR AS msg_key
FROM versions WHERE abs(pred_speed_5m - previous_pred) > 1e-6
"""
