"""DuckDB SQL equivalents of the `congestion` jobs."""

from roadpulse.plans import steps_sql as steps

CONGESTION_EPISODES = f"""
WITH {steps.NODE_REGISTRY}, {steps.SLOTS},
jammed AS (
    SELECT *, lag(ts) OVER (PARTITION BY node_id ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 5 MINUTE AS opens
    FROM slots JOIN register USING (node_id) WHERE speed >= 0 AND speed < speed_limit / 2
)
SELECT node_id, jam_start, max(ts) + INTERVAL 5 MINUTE AS jam_end, count(*) AS n_slots,
       min(speed) AS min_speed, sum(volume) AS n_vehicles
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY node_id ORDER BY ts) AS jam_start FROM jammed)
GROUP BY node_id, jam_start
"""

CONGESTION_WARNING_SKILL = f"""
WITH {steps.ARCHIVE_FEATURES}, {steps.PAIRS},
flowing AS (
    SELECT pairs.horizon, label < speed_limit / 2 AS jam, {steps.WEIGHTED_FEATURES} < speed_limit / 2 AS warned
    FROM pairs JOIN saved_models USING (horizon) WHERE speed >= speed_limit / 2 AND label >= 0
)
SELECT horizon, count(*) AS n_pairs, count(*) FILTER (jam) AS n_jams, count(*) FILTER (warned) AS n_warnings,
       count(*) FILTER (jam AND warned) AS n_hits, avg(warned::INTEGER) FILTER (jam) AS hit_rate,
       avg((NOT jam)::INTEGER) FILTER (warned) AS false_alarm_share
FROM flowing GROUP BY horizon
"""
