"""DuckDB SQL equivalents of the `audits` jobs."""

from roadpulse.plans import steps_sql as steps
from roadpulse.schemas import ATTRIBUTES, FEATURES


def _feature_stats_sql(feature_ctes: str) -> str:
    summaries = (
        f"SELECT '{name}' AS feature, count({name}) AS n, avg({name}) AS mean, "
        f"CASE WHEN min({name}) = max({name}) THEN 0 ELSE stddev_pop({name}) END AS sd FROM features"
        for name in FEATURES
    )
    return f"WITH {feature_ctes} {' UNION ALL '.join(summaries)}"


DECODED_MESSAGES = f"""
WITH {steps.MESSAGES}
SELECT topic, message_id, event_ts, node_id, reading, status FROM decoded
"""

NODES_WITHOUT_ATTRIBUTES = f"""
WITH {steps.NODE_REGISTRY}, {steps.READINGS}, {steps.MESSAGES}
SELECT node_id, CASE WHEN node_id IN (SELECT node_id FROM register) THEN 'incomplete' ELSE 'unlisted' END AS problem,
       count(reading_id) AS n_readings, count(message_id) AS n_messages
FROM (SELECT node_id, reading_id FROM readings UNION ALL BY NAME SELECT node_id, message_id FROM valid)
WHERE node_id IS NOT NULL
  AND node_id NOT IN (SELECT node_id FROM register WHERE {" AND ".join(f"{a} IS NOT NULL" for a in ATTRIBUTES)})
GROUP BY node_id
"""

BATCH_STREAM_PARITY = f"""
WITH {steps.build_event_ctes()},
compared AS (
    SELECT node_id, row_number() OVER batch > 12 AS in_batch, row_number() OVER online > 12 AS in_online,
           greatest(
               abs(lag(speed, 1) OVER batch - lag(speed, 1) OVER online),
               abs(lag(speed, 6) OVER batch - lag(speed, 6) OVER online),
               abs(avg(speed) OVER batch - avg(speed) OVER online)
           ) AS difference
    FROM paired SEMI JOIN road_nodes USING (node_id)
    WINDOW batch AS (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
           online AS (PARTITION BY node_id ORDER BY completed_at, ts ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT node_id, count(*) AS n_events,
       count(*) FILTER (in_batch AND in_online) AS n_both,
       count(*) FILTER (in_batch AND NOT in_online) AS n_batch_only,
       count(*) FILTER (in_batch AND in_online AND difference > 0.000001) AS n_different
FROM compared GROUP BY node_id
"""

FEATURE_DRIFT = f"""
SELECT feature, train.n AS n_train, live.n AS n_live, train.mean AS mean_train, live.mean AS mean_live,
       train.sd AS sd_train, live.sd AS sd_live, (live.mean - train.mean) / nullif(train.sd, 0) AS shift
FROM ({_feature_stats_sql(steps.WIDE_FEATURES)}) train
JOIN ({_feature_stats_sql(steps.SLOT_ORDER_FEATURES)}) live USING (feature)
"""
