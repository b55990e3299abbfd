"""DuckDB reference queries for the final output of the `online_features` jobs on the recorded topics."""

from roadpulse.plans import steps_sql as steps

COMPLETION_ORDER_FEATURES = f"""
WITH {steps.COMPLETION_ORDER_FEATURES}
SELECT node_id, ts AS event_ts, {steps.FEATURE_LIST} FROM features
"""

TIME_ORDERED_FEATURES = f"""
WITH {steps.ON_TIME_FEATURES}
SELECT node_id, ts AS event_ts, {steps.FEATURE_LIST} FROM features
"""

SESSIONIZED_FEATURES = f"""
WITH {steps.NODE_REGISTRY}, {steps.build_event_ctes(steps.IS_ON_TIME)},
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY node_id ORDER BY ts) + INTERVAL 60 MINUTE, true) AS opens_run
    FROM paired
),
runs AS (
    SELECT *, max(ts) FILTER (opens_run) OVER (PARTITION BY node_id ORDER BY ts) AS run_start FROM marked
),
{steps.feature_rows("runs", partition="node_id, run_start")}
SELECT node_id, ts AS event_ts, run_start, {steps.FEATURE_LIST} FROM features
"""

NODE_HISTORIES = f"""
WITH {steps.build_event_ctes()}
SELECT node_id, count(*) AS n_events, last(ts ORDER BY completed_at, ts) AS last_event_ts,
       list(speed ORDER BY completed_at DESC, ts DESC)[:12] AS last_speeds, count(*) >= 12 AS is_warm
FROM paired GROUP BY node_id
"""
