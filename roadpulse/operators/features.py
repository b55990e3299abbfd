"""Lag features, rolling means and labels for long-format time series.

History features are row-based, so they span gaps. Labels are time-based, so a gap never shifts them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    desc,
    lag,
    lit,
    row_number,
    unix_micros,
)

from roadpulse.functions.clock import to_micros
from roadpulse.operators.blocks import SeriesCuts
from roadpulse.operators.enrich import enrich
from roadpulse.operators.ranking import top_n_per_group
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.schemas import (
    FEATURES,
    HISTORY_ROWS,
    LAGS,
    SLOT_DURATION,
    ROLLING_MEAN,
    label_name,
)


def node_window() -> WindowSpec:
    """Return a per-node window ordered by slot. Partition size is bounded by the time range, not the reading count."""
    return Window.partitionBy("node_id").orderBy("slot_ts")


def with_history_features(
    df: DataFrame, window: WindowSpec, prefix: str = ""
) -> DataFrame:
    """Add the lags, the rolling mean of the previous 12 speeds, and `is_warm`: whether 12 previous rows exist."""
    columns = {name: lag("speed", offset).over(window) for name, offset in LAGS.items()}
    columns[ROLLING_MEAN] = avg("speed").over(window.rowsBetween(-HISTORY_ROWS, -1))
    columns["is_warm"] = row_number().over(window) > HISTORY_ROWS
    return df.withColumns({prefix + name: value for name, value in columns.items()})


def with_labels(slots: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add the speed exactly h slots later for each horizon h, or null if that slot is missing.

    Slots are unique, so the target is within the next h rows. Using `lead` reuses the sort of `with_history_features`.
    """
    over = "over (partition by node_id order by slot_ts)"
    steps = range(1, max(horizons, default=0) + 1)
    with_leads = slots.selectExpr(
        "*",
        *(f"lead(speed, {step}) {over} as speed_{step}" for step in steps),
        *(
            f"unix_micros(lead(slot_ts, {step}) {over}) - unix_micros(slot_ts) as wait_{step}"
            for step in steps
        ),
    )
    labels = []
    for horizon in horizons:
        when_clauses = " ".join(
            f"when wait_{step} then speed_{step}" for step in steps[:horizon]
        )
        labels.append(
            f"case {to_micros(horizon * SLOT_DURATION)}L {when_clauses} end as {label_name(horizon)}"
        )
    return with_leads.selectExpr(*slots.columns, *labels)


def build_feature_rows(
    df: DataFrame, registry: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Keep the rows of registered nodes that have a full history, and add node attributes and calendar features."""
    return enrich(df.filter("is_warm"), registry, "slot_ts").select(
        *SLOT_KEY, *FEATURES, *passthrough_cols
    )


def feature_rows(
    slots: DataFrame, registry: DataFrame, horizons: Sequence[int] = ()
) -> DataFrame:
    """Build all feature rows, with a label for each of `horizons`, in a single shuffle by node."""
    labelled = with_labels(with_history_features(slots, node_window()), horizons)
    return build_feature_rows(labelled, registry, *map(label_name, horizons))


def latest_feature_rows(slots: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each node's latest feature row, with `earlier_speeds` newest first. Only 13 rows per node are sorted."""
    recent = top_n_per_group(slots, ["node_id"], [desc("slot_ts")], HISTORY_ROWS + 1)
    window = node_window()
    lagged_speeds = array(
        *(lag("speed", offset).over(window) for offset in range(1, HISTORY_ROWS + 1))
    )
    latest = (
        with_history_features(recent, window)
        .withColumn("earlier_speeds", lagged_speeds)
        .filter("rank_no = 1")
    )
    return build_feature_rows(latest, registry, "earlier_speeds")


def affected_feature_rows(
    slots: DataFrame, changed: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the feature rows that depend on the `changed` slots: each slot's own row and the next 12.

    `changed` must have one row per slot. `slots` must include those slots and at least the 12 rows on either side.
    """
    flagged = slots.join(
        changed.select(*SLOT_KEY, lit(True).alias("is_changed")), SLOT_KEY, "left"
    )
    window = node_window()
    is_affected = F.max("is_changed").over(window.rowsBetween(-HISTORY_ROWS, 0))
    affected = (
        with_history_features(flagged, window)
        .withColumn("is_affected", is_affected)
        .filter("is_affected")
    )
    return build_feature_rows(affected, registry)


def with_time_based_history(slots: DataFrame) -> DataFrame:
    """Add the speeds exactly 5 and 30 minutes earlier, and the count and mean of the past hour's speeds."""
    slot_micros = to_micros(SLOT_DURATION)
    time_window = Window.partitionBy("node_id").orderBy("instant")
    past_hour = time_window.rangeBetween(-HISTORY_ROWS * slot_micros, -slot_micros)
    columns = {
        "speed_5m_ago": F.max("speed").over(
            time_window.rangeBetween(-slot_micros, -slot_micros)
        ),
        "speed_30m_ago": F.max("speed").over(
            time_window.rangeBetween(-6 * slot_micros, -6 * slot_micros)
        ),
        "n_last_hour": count("speed").over(past_hour),
        "mean_last_hour": avg("speed").over(past_hour),
    }
    return (
        slots.withColumn("instant", unix_micros("slot_ts"))
        .withColumns(columns)
        .drop("instant")
    )


def with_history_in_blocks(
    df: DataFrame, position_cols: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Apply `with_history_features` to series of unbounded size, splitting long ones into blocks.

    `position_cols` is the series key followed by its integer sort columns. `n_rows` is an approximate row count, for
    callers that can get one more cheaply than by counting `df`.
    """
    key, *order_by = position_cols
    boundaries = SeriesCuts.find(
        df.select(*position_cols), df.count() if n_rows is None else n_rows
    )
    window = Window.partitionBy(key, "block").orderBy(*order_by)
    return (
        with_history_features(boundaries.spread(df), window)
        .filter("not is_copy")
        .drop("block", "is_copy")
    )
