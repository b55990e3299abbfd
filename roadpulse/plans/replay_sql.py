"""DuckDB reference query for the output of a replay with a message limit."""

from roadpulse.plans import steps_sql as steps

FIRST_REPLAYED_MESSAGES = f"""
WITH {steps.CELLS}
SELECT signal AS topic, row_number() OVER (PARTITION BY signal ORDER BY ts, node_id) - 1 AS seq_no,
       'node_' || node_id AS msg_key, ts, reading
FROM cells QUALIFY seq_no < 2550
"""
