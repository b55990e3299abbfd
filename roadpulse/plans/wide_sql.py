"""DuckDB reference queries for the `wide` jobs."""

from roadpulse.plans import steps_sql as steps

WIDE_TO_LONG = f"""
WITH {steps.NODE_REGISTRY}, {steps.JOINED_CELLS}
SELECT * FROM joined JOIN register USING (node_id)
"""

WIDE_FEATURE_TABLE = f"""
WITH {steps.WIDE_FEATURES}
SELECT node_id, ts, {steps.FEATURE_LIST} FROM features
"""

WIDE_ROW_CHECK = f"""
SELECT first_node, ts, coalesce(s.n, 0) AS speed_rows, coalesce(v.n, 0) AS volume_rows,
       ts <> {steps.slot("ts")} AS off_grid
FROM (SELECT first_node, ts, count(*) AS n FROM speed_wide GROUP BY ALL) s
FULL JOIN (SELECT first_node, ts, count(*) AS n FROM volume_wide GROUP BY ALL) v USING (first_node, ts)
WHERE speed_rows <> 1 OR volume_rows <> 1 OR off_grid
"""

WIDE_NODE_PROFILE = f"""
WITH {steps.CELLS},
counted AS (
    SELECT *, count(reading) OVER (PARTITION BY signal, node_id ORDER BY ts) AS filled_so_far
    FROM (SELECT DISTINCT * FROM cells)
),
runs AS (
    SELECT *, count(*) FILTER (reading IS NULL) OVER (PARTITION BY signal, node_id, filled_so_far) AS run
    FROM counted
)
SELECT signal AS signal_name, node_id, count(*) AS n_times, count(*) - count(reading) AS n_missing,
       max(run) AS longest_missing_run, min(reading) AS min_value, max(reading) AS max_value,
       avg(reading) AS mean_value, node_id IN (SELECT node_id FROM road_nodes) AS listed
FROM runs GROUP BY signal, node_id
"""

NODE_ROW_INDEX = f"""
WITH {steps.NODE_REGISTRY}
SELECT row_number() OVER (ORDER BY node_id) - 1 AS row_index, * FROM register
"""

TRAINING_ROW_FUNNEL = f"""
WITH {steps.WIDE_FEATURES}, {steps.PAIRS}
SELECT 'speed_cells' AS stage, count(DISTINCT (node_id, ts)) AS n_rows FROM cells WHERE signal = 'speed'
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'listed', count(*) FROM joined JOIN register USING (node_id)
UNION ALL SELECT 'warm', count(*) FROM features
UNION ALL SELECT 'complete', count(*) FROM features WHERE {steps.IS_COMPLETE}
UNION ALL SELECT 'pairs_' || h, (SELECT count(*) FROM pairs WHERE horizon = h) FROM range(1, 7) horizons(h)
"""
