"""Common table expressions (CTEs) shared by the DuckDB reference queries in the `*_sql` modules.

They refer to the input tables by name and are written for clarity, not for scale.
"""

from roadpulse.schemas import (
    ATTRIBUTES,
    FEATURES,
    HORIZONS,
    prediction_name,
    weight_name,
)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def slot(ts: str) -> str:
    return f"time_bucket(INTERVAL 5 MINUTE, {ts})"


def prediction_expr(horizon: int) -> str:
    """Return a scalar subquery that scores the current feature row with the saved model for `horizon`."""
    return f"(SELECT {WEIGHTED_FEATURES} FROM saved_models WHERE horizon = {horizon})"


def feature_rows(
    source_table: str, order: str = "ts", partition: str = "node_id"
) -> str:
    """Build the `features` CTE from a table of `node_id`, `ts`, `speed` and `volume`. Requires the `register` CTE."""
    return f"""
features AS (
    SELECT *,
           lag(speed, 1) OVER earlier AS lag1_speed,
           lag(speed, 6) OVER earlier AS lag6_speed,
           avg(speed) OVER (earlier ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_mean_1h_speed,
           hour(ts)::INTEGER AS hour_of_day,
           (dayofweek(ts) + 1)::INTEGER AS day_of_week
    FROM {source_table} JOIN register USING (node_id)
    WINDOW earlier AS (PARTITION BY {partition} ORDER BY {order})
    QUALIFY row_number() OVER earlier > 12
)"""


def build_event_ctes(condition: str = "true") -> str:
    """Build the CTEs that deduplicate (`firsts`) and join (`paired`) the valid messages matching `condition`."""
    return f"""{MESSAGES},
firsts AS (
    SELECT * FROM valid WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY topic, node_id, ts ORDER BY arrived_at, message_id) = 1
),
paired AS (
    SELECT node_id, ts, s.reading AS speed, v.reading AS volume,
           greatest(s.arrived_at, v.arrived_at) AS completed_at
    FROM firsts s JOIN firsts v USING (node_id, ts)
    WHERE s.topic = 'speed' AND v.topic = 'volume'
)"""


ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
FEATURE_LIST = ", ".join(FEATURES)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
IS_ON_TIME = "abs(epoch_us(arrived_at) - epoch_us(event_ts)) <= 1800000000"
WEIGHTED_FEATURES = " + ".join(
    ["intercept", *(f"{weight_name(name)} * {name}" for name in FEATURES)]
)
PREDICTION_LIST = ", ".join(
    f"{prediction_expr(horizon)} AS {prediction_name(horizon)}" for horizon in HORIZONS
)

NODE_REGISTRY = f"""
register AS (
    SELECT node_id, {", ".join(f"{finite_or_null(name)} AS {name}" for name in ATTRIBUTES)} FROM road_nodes
)"""

CELLS = f"""
cells AS (
    SELECT signal, first_node + substr(node_column, 6)::BIGINT AS node_id, ts, {finite_or_null("cell")} AS reading
    FROM (SELECT 'speed' AS signal, * FROM speed_wide UNION ALL BY NAME SELECT 'volume' AS signal, * FROM volume_wide)
    UNPIVOT INCLUDE NULLS (cell FOR node_column IN (COLUMNS('^node_[0-9]+$')))
)"""

JOINED_CELLS = f"""{CELLS},
joined AS (
    SELECT node_id, ts, s.reading AS speed, v.reading AS volume
    FROM (SELECT DISTINCT * FROM cells WHERE signal = 'speed') s
    JOIN (SELECT DISTINCT * FROM cells WHERE signal = 'volume') v USING (node_id, ts)
)"""

READINGS = f"""
readings AS (
    SELECT DISTINCT reading_id, node_id, ts, received_at, {finite_or_null("speed")} AS speed, {finite_or_null("volume")} AS volume
    FROM node_readings
)"""

SLOTS = f"""{READINGS},
placed AS (
    SELECT * REPLACE ({slot("ts")} AS ts) FROM readings WHERE node_id IS NOT NULL AND ts IS NOT NULL
),
slots AS (
    SELECT * FROM placed
    QUALIFY row_number() OVER (PARTITION BY node_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
)"""

MESSAGES = rf"""
objects AS (
    SELECT * EXCLUDE (payload),
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM (SELECT 'speed' AS topic, * FROM speed_messages UNION ALL SELECT 'volume', * FROM volume_messages)
),
fields AS (
    SELECT *,
           regexp_extract(
               body ->> '$.timestamp',
               '^(\d{{4}}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['clock', 'sign', 'hours', 'minutes']
           ) AS stamp,
           CASE WHEN json_type(body, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.value' AS DOUBLE) END AS number
    FROM objects
),
decoded AS (
    SELECT topic, message_id, shard, arrived_at,
           try_cast(stamp.clock AS TIMESTAMP) - to_minutes(coalesce(
               try_cast(stamp.sign || stamp.hours AS INTEGER) * 60 + try_cast(stamp.sign || stamp.minutes AS INTEGER), 0
           )) AS event_ts,
           try_cast(regexp_extract(body ->> '$.node_id', '[0-9]+') AS BIGINT) AS node_id,
           {finite_or_null("number")} AS reading,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN event_ts IS NULL THEN 'bad_timestamp'
                WHEN node_id IS NULL THEN 'bad_node'
                WHEN reading IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM fields
),
valid AS (
    SELECT *, {slot("event_ts")} AS ts FROM decoded WHERE status = 'ok'
)"""

# Builds `pairs` from `features`. A self-join is enough: any row after a feature row is also a feature row.
PAIRS = f"""
pairs AS (
    SELECT complete.*, later.speed AS label
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon FROM features WHERE {IS_COMPLETE}) complete
    JOIN features later ON later.node_id = complete.node_id AND later.ts = complete.ts + to_minutes(5 * horizon)
    WHERE later.speed IS NOT NULL
)"""

LATEST_FEATURES = """
latest AS (
    SELECT * FROM features QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY ts DESC) = 1
)"""

WIDE_FEATURES = f"{NODE_REGISTRY}, {JOINED_CELLS}, {feature_rows('joined')}"
ARCHIVE_FEATURES = f"{NODE_REGISTRY}, {SLOTS}, {feature_rows('slots')}"
SLOT_ORDER_FEATURES = f"{NODE_REGISTRY}, {build_event_ctes()}, {feature_rows('paired')}"
COMPLETION_ORDER_FEATURES = f"{NODE_REGISTRY}, {build_event_ctes()}, {feature_rows('paired', 'completed_at, ts')}"
ON_TIME_FEATURES = (
    f"{NODE_REGISTRY}, {build_event_ctes(IS_ON_TIME)}, {feature_rows('paired')}"
)

FIVE_MINUTE_FORECAST = f"node_id, ts AS ts_now, ts + INTERVAL 5 MINUTE AS ts_plus_5m, {prediction_expr(1)} AS pred_speed_5m"
