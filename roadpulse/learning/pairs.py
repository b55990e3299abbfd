"""Training pairs: feature rows without nulls, each labelled with its node's speed exactly h slots later."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, unix_micros

from roadpulse.functions.clock import to_micros
from roadpulse.functions.numbers import deterministic_random
from roadpulse.schemas import ATTRIBUTES, LAGS, SIGNALS, SLOT_DURATION, label_name

# Holdout fraction and seed for the train/test split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42


def has_all_features() -> Column:
    """Check that no feature is null. A non-null lag implies a non-null mean, and calendar features are never null."""
    return expr(
        " and ".join(f"{name} is not null" for name in (*SIGNALS, *LAGS, *ATTRIBUTES))
    )


def is_held_out(ts_col: str, seed: int = SPLIT_SEED) -> Column:
    """Check whether a feature row is in the test set. Splitting by row evaluates all horizons on the same rows.

    The split hashes the node id and timestamp, so it is independent of row order and partitioning.
    """
    return deterministic_random(lit(seed), "node_id", ts_col) < TEST_FRACTION


def is_label_known_before(cutoff: datetime, horizon: int | Column) -> Column:
    """Check whether a pair's label was measured before `cutoff`.

    A model trained on these pairs can be tested without leakage on pairs whose slot is at or after `cutoff`.
    """
    return unix_micros("slot_ts") + lit(horizon).cast("bigint") * to_micros(
        SLOT_DURATION
    ) < unix_micros(lit(cutoff))


def to_pairs(
    labelled_df: DataFrame,
    horizons: Sequence[int],
    **column_builders: Callable[[int], Column],
) -> DataFrame:
    """Unpivot to one row per training pair, with `horizon`, `label` and any extra horizon-dependent columns."""
    horizon_structs = (
        struct(
            lit(horizon).alias("horizon"),
            col(label_name(horizon)).alias("label"),
            *(
                build_column(horizon).alias(name)
                for name, build_column in column_builders.items()
            ),
        )
        for horizon in horizons
    )
    pairs_df = labelled_df.filter(has_all_features()).select(
        "*", inline(array(*horizon_structs))
    )
    return pairs_df.filter("label is not null").drop(*map(label_name, horizons))
