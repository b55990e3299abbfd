"""Definitions shared by all jobs: time slots, model features and table schemas."""

from datetime import timedelta

# Measurements are aligned to five-minute slots, each identified by its start time.
SLOT_DURATION = timedelta(minutes=5)

# Number of preceding rows a node needs before a row is scored (one hour if there are no gaps).
HISTORY_ROWS = 12

# Horizon h forecasts the speed h slots ahead.
HORIZONS = (1, 2, 3, 4, 5, 6)

# The two signals a detector reports. Each has a wide table and a topic of the same name.
SIGNALS = ("speed", "volume")

# Model features, in the order used by both training and scoring.
LAGS = {"lag1_speed": 1, "lag6_speed": 6}
ROLLING_MEAN = "rolling_mean_1h_speed"
HISTORY_FEATURES = (*LAGS, ROLLING_MEAN)
ATTRIBUTES = ("speed_limit", "length", "num_segments", "region_id")
CALENDAR_FEATURES = ("hour_of_day", "day_of_week")
FEATURES = (*SIGNALS, *HISTORY_FEATURES, *ATTRIBUTES, *CALENDAR_FEATURES)


def _fields(names: tuple[str, ...]) -> str:
    return ", ".join(
        f"{name} {'int' if name in CALENDAR_FEATURES else 'double'}" for name in names
    )


FEATURE_FIELDS = _fields(FEATURES)
EVENT_SCHEMA = f"node_id bigint, event_ts timestamp, {_fields((*SIGNALS, *ATTRIBUTES, *CALENDAR_FEATURES))}"
TOPIC_SCHEMA = (
    "message_id bigint, shard int, msg_key string, payload string, arrived_at timestamp"
)
PAYLOAD_SCHEMA = "timestamp string, node_id string, value double"
FORECAST_SCHEMA = (
    "node_id bigint, ts_now timestamp, ts_plus_5m timestamp, pred_speed_5m double"
)
FORECAST_COLUMNS = ("node_id", "ts_now", "ts_plus_5m", "pred_speed_5m")


def minutes_ahead(horizon: int) -> int:
    return horizon * SLOT_DURATION // timedelta(minutes=1)


def label_name(horizon: int) -> str:
    return f"label_{minutes_ahead(horizon)}"


def prediction_name(horizon: int) -> str:
    return f"pred_{minutes_ahead(horizon)}"


def weight_name(feature: str) -> str:
    return f"w_{feature}"


PREDICTIONS = tuple(prediction_name(horizon) for horizon in HORIZONS)
PREDICTION_FIELDS = _fields(PREDICTIONS)
