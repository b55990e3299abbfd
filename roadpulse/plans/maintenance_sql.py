"""DuckDB reference queries for the `maintenance` jobs, written as full rebuilds of their output tables."""

from roadpulse.plans import steps_sql as steps

_LOAD_NUMBER_EXPR = "CASE WHEN received_at < '2025-10-27' THEN 1 WHEN received_at < '2025-11-02' THEN 2 ELSE 3 END"

UPSERTED_SLOT_TABLE = f"""
WITH {steps.SLOTS}
SELECT node_id, ts AS slot_ts, reading_id, received_at, speed, volume, first_load, {_LOAD_NUMBER_EXPR} AS last_load
FROM slots JOIN (SELECT node_id, ts, min({_LOAD_NUMBER_EXPR}) AS first_load FROM placed GROUP BY ALL) USING (node_id, ts)
"""

UPDATED_FEATURE_TABLE = f"""
WITH {steps.ARCHIVE_FEATURES},
known AS (
    SELECT *, true AS was_there FROM (SELECT DISTINCT node_id, ts FROM placed WHERE received_at < '2025-11-02')
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY ts) > 12
)
SELECT node_id, ts AS slot_ts, {steps.FEATURE_LIST}, was_there IS NULL AS is_new
FROM features LEFT JOIN known USING (node_id, ts)
"""

BACKFILLED_FEATURE_DAY = f"""
WITH {steps.ARCHIVE_FEATURES}
SELECT node_id, ts AS slot_ts, {steps.FEATURE_LIST} FROM features WHERE ts::DATE = '2025-11-02'
"""

MERGED_ARCHIVE = f"""
WITH {steps.SLOTS}, {steps.build_event_ctes()}
SELECT node_id, ts AS slot_ts,
       coalesce(slots.speed, paired.speed) AS speed, coalesce(slots.volume, paired.volume) AS volume,
       CASE WHEN completed_at IS NULL THEN 'archive' WHEN reading_id IS NULL THEN 'topics' ELSE 'both' END AS origin
FROM slots FULL JOIN paired USING (node_id, ts)
"""
