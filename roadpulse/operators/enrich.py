"""Enrich rows with static node attributes and calendar features."""

from pyspark.sql import DataFrame

from roadpulse.functions.clock import calendar_features


def enrich(
    df: DataFrame, registry: DataFrame, time_col: str, how: str = "inner"
) -> DataFrame:
    """Add node attributes and the UTC hour and weekday of `time_col` to a batch or streaming DataFrame.

    An inner join drops unregistered nodes; a left join keeps them with null attributes. The registry grows with
    the network, so it has no broadcast hint: `read_node_registry` lets Spark broadcast it only while it is small.
    """
    return df.join(registry, "node_id", how).withColumns(calendar_features(time_col))
