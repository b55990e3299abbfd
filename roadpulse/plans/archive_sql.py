"""DuckDB SQL equivalents of the `archive` jobs."""

from roadpulse.plans import steps_sql as steps
from roadpulse.schemas import HORIZONS, label_name, minutes_ahead


def _speed_at_offset_sql(minutes: int) -> str:
    return f"(SELECT speed FROM slots WHERE node_id = here.node_id AND ts = here.ts + to_minutes({minutes}))"


SLOT_SERIES = f"""
WITH {steps.SLOTS}
SELECT node_id, ts AS slot_ts, reading_id, speed, volume, n_readings
FROM slots JOIN (SELECT node_id, ts, count(*) AS n_readings FROM placed GROUP BY ALL) USING (node_id, ts)
"""

ENRICHED_READINGS = f"""
WITH {steps.NODE_REGISTRY}, {steps.READINGS}
SELECT reading_id, readings.node_id, epoch_us(date_trunc('second', ts)) // 1000000 AS ts_long, speed, volume,
       register.node_id IS NOT NULL AS listed, {steps.ATTRIBUTE_LIST},
       hour(ts)::INTEGER AS hour_of_day, (dayofweek(ts) + 1)::INTEGER AS day_of_week
FROM readings LEFT JOIN register ON register.node_id = readings.node_id
"""

SLOT_FEATURES = f"""
WITH {steps.ARCHIVE_FEATURES}
SELECT node_id, ts AS slot_ts, {steps.FEATURE_LIST} FROM features
"""

HORIZON_LABELS = f"""
WITH {steps.ARCHIVE_FEATURES}
SELECT node_id, ts AS slot_ts, speed,
       {", ".join(f"{_speed_at_offset_sql(minutes_ahead(h))} AS {label_name(h)}" for h in HORIZONS)}
FROM features here
"""

RAW_LAG_FEATURES = f"""
WITH {steps.READINGS}
SELECT reading_id, node_id, ts, speed,
       lag(speed, 1) OVER earlier AS lag1_speed,
       lag(speed, 6) OVER earlier AS lag6_speed,
       avg(speed) OVER (earlier ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS trailing_mean_speed
FROM readings WHERE node_id IS NOT NULL AND ts IS NOT NULL
WINDOW earlier AS (PARTITION BY node_id ORDER BY ts, reading_id)
QUALIFY row_number() OVER earlier > 12
"""

CLOCK_LAG_FEATURES = f"""
WITH {steps.SLOTS}
SELECT node_id, ts AS slot_ts, speed, {_speed_at_offset_sql(-5)} AS speed_5m_ago, {_speed_at_offset_sql(-30)} AS speed_30m_ago,
       count(speed) OVER past_hour AS n_last_hour, avg(speed) OVER past_hour AS mean_last_hour
FROM slots here
WINDOW past_hour AS (
    PARTITION BY node_id ORDER BY ts RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
)
"""

LATEST_FEATURE_VECTORS = f"""
WITH {steps.ARCHIVE_FEATURES}, {steps.LATEST_FEATURES}
SELECT node_id, ts AS slot_ts, [coalesce(x, 'NaN'::DOUBLE) FOR x IN [{steps.FEATURE_LIST}]] AS features,
       {steps.IS_COMPLETE} AS is_complete
FROM latest
"""

SERIES_GAPS = f"""
WITH {steps.SLOTS}
SELECT node_id, previous + INTERVAL 5 MINUTE AS gap_start, ts - INTERVAL 5 MINUTE AS gap_end,
       date_diff('minute', previous, ts) // 5 - 1 AS n_missing
FROM (SELECT node_id, ts, lag(ts) OVER (PARTITION BY node_id ORDER BY ts) AS previous FROM slots)
WHERE n_missing > 0
"""

WEEKLY_PROFILE_LOCAL_TIME = f"""
WITH {steps.SLOTS}
SELECT node_id, (dayofweek(clock) + 1)::INTEGER AS day_of_week, hour(clock)::INTEGER AS hour_of_day,
       count(*) AS n_slots, avg(speed) AS mean_speed, avg(volume) AS mean_volume
FROM (SELECT *, timezone('Europe/Berlin', timezone('UTC', ts)) AS clock FROM slots)
GROUP BY ALL
"""

FILLED_SERIES = f"""
WITH {steps.SLOTS},
reached AS (
    SELECT *, ts + to_minutes(age) AS slot_ts
    FROM (SELECT *, unnest([0, 5, 10, 15, 20, 25, 30]) AS age FROM slots)
    QUALIFY slot_ts <= max(ts) OVER (PARTITION BY node_id)
)
SELECT node_id, slot_ts, arg_min(speed, age) AS speed, arg_min(volume, age) AS volume,
       min(age) FILTER (speed IS NOT NULL) AS speed_age_min, min(age) FILTER (volume IS NOT NULL) AS volume_age_min,
       min(age) > 0 AS is_added
FROM reached GROUP BY ALL HAVING NOT is_added OR count(speed) + count(volume) > 0
"""
