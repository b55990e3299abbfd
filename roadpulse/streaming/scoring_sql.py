"""DuckDB reference queries for the output of the `scoring` jobs once the recorded topics are fully consumed."""

from roadpulse.plans import steps_sql as steps

COMPLETION_ORDER_FORECASTS = f"""
WITH {steps.COMPLETION_ORDER_FEATURES}
SELECT {steps.FIVE_MINUTE_FORECAST} FROM features
"""

FORECASTS_WITHOUT_BACKLOG = f"""
WITH {steps.NODE_REGISTRY}, {steps.build_event_ctes("arrived_at >= '2025-11-03 12:00:00'")},
{steps.feature_rows("paired", "completed_at, ts")}
SELECT {steps.FIVE_MINUTE_FORECAST} FROM features
"""

SEEDED_FORECASTS = f"""
WITH {steps.NODE_REGISTRY}, {steps.SLOTS}, {steps.build_event_ctes()},
seeds AS (
    SELECT node_id, ts, speed FROM slots WHERE ts < '2025-11-03' AND speed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY ts DESC) <= 12
),
seeded AS (SELECT * FROM seeds UNION ALL BY NAME SELECT * FROM paired),
{steps.feature_rows("seeded", "completed_at NULLS FIRST, ts")}
SELECT {steps.FIVE_MINUTE_FORECAST} FROM features WHERE completed_at IS NOT NULL
"""

LATEST_FORECASTS = f"""
WITH {steps.COMPLETION_ORDER_FEATURES}, {steps.LATEST_FEATURES}
SELECT node_id, ts AS ts_now, {steps.PREDICTION_LIST} FROM latest
"""
