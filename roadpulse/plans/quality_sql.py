"""DuckDB reference queries for the `quality` jobs."""

from roadpulse.plans import steps_sql as steps

DETECTOR_HEALTH = f"""
WITH {steps.SLOTS},
islands AS (
    SELECT *, ts - to_minutes(5 * row_number() OVER (PARTITION BY node_id, speed ORDER BY ts)) AS island
    FROM slots
)
SELECT node_id, count(*) AS n_slots, count(*) - count(speed) AS n_missing,
       count(*) FILTER (speed < 0 OR speed > 200) AS n_impossible,
       max(flat_run) AS longest_flat_run, max(ts) AS last_slot_ts
FROM (SELECT *, count(speed) OVER (PARTITION BY node_id, speed, island) AS flat_run FROM islands)
GROUP BY node_id
"""

ARCHIVE_SETTLING_TIMES = f"""
WITH {steps.SLOTS},
firsts AS (
    SELECT node_id, ts, speed AS first_speed FROM placed
    QUALIFY row_number() OVER (PARTITION BY node_id, ts ORDER BY received_at, reading_id) = 1
)
SELECT floor((epoch_us(received_at) - epoch_us(ts)) / 3600e6)::BIGINT AS hours_after, count(*) AS n_slots,
       count(*) FILTER (speed IS DISTINCT FROM first_speed) AS n_changed,
       avg(nullif(abs(speed - first_speed), 0)) AS mean_change
FROM slots JOIN firsts USING (node_id, ts)
GROUP BY ALL
"""
