"""DuckDB reference queries for the final output of the `ingest` jobs on the recorded topics."""

from roadpulse.plans import steps_sql as steps

MESSAGES_BY_HOUR_AND_STATUS = f"""
WITH {steps.MESSAGES}
SELECT topic, date_trunc('hour', arrived_at) AS arrival_hour, status, count(*) AS n_messages
FROM decoded GROUP BY ALL
"""

FIRST_MESSAGES = f"""
WITH {steps.build_event_ctes()}
SELECT topic, node_id, ts AS slot_ts, message_id, arrived_at, event_ts, reading FROM firsts
"""

ENRICHED_EVENTS = f"""
WITH {steps.NODE_REGISTRY}, {steps.build_event_ctes()}
SELECT node_id, ts AS event_ts, speed, volume, {steps.ATTRIBUTE_LIST},
       hour(ts)::INTEGER AS hour_of_day, (dayofweek(ts) + 1)::INTEGER AS day_of_week
FROM paired LEFT JOIN register USING (node_id)
"""

ON_TIME_EVENTS = f"""
WITH {steps.build_event_ctes(steps.IS_ON_TIME)}
SELECT node_id, ts AS event_ts, speed, volume, completed_at FROM paired
"""

UNPAIRED_MESSAGES = f"""
WITH {steps.build_event_ctes(steps.IS_ON_TIME)}
SELECT node_id, ts AS slot_ts, topic, message_id, reading FROM firsts ANTI JOIN paired USING (node_id, ts)
"""
