"""DuckDB reference queries for the final output of the `monitors` jobs on the recorded topics."""

from roadpulse.plans import steps_sql as steps

JOIN_FANOUT = f"""
WITH {steps.MESSAGES}
SELECT node_id, ts AS slot_ts,
       count(*) FILTER (topic = 'speed') AS n_speed, count(*) FILTER (topic = 'volume') AS n_volume,
       n_speed * n_volume AS n_pairs,
       min(reading) FILTER (topic = 'speed') AS min_speed, max(reading) FILTER (topic = 'speed') AS max_speed
FROM valid GROUP BY node_id, ts HAVING n_pairs > 1
"""

REGION_SPEED_WINDOWS = f"""
WITH {steps.NODE_REGISTRY}, {steps.build_event_ctes(steps.IS_ON_TIME)}
SELECT region_id, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(minutes_back) AS window_start,
       count(*) AS n_events, avg(speed) AS mean_speed, sum(volume) AS total_volume
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM paired) JOIN register USING (node_id)
WHERE region_id IS NOT NULL
GROUP BY ALL
"""

INACTIVITY_GAPS = f"""
WITH {steps.MESSAGES}
SELECT node_id, arrived_at AS last_heard_at,
       lead(arrived_at) OVER (PARTITION BY node_id ORDER BY arrived_at) AS resumed_at
FROM valid WHERE topic = 'speed'
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM speed_messages)) > last_heard_at + INTERVAL 30 MINUTE
"""
