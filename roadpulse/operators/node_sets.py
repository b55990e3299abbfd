"""Broadcast helpers for joining large tables to a node set whose size Spark cannot estimate in advance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# At one or two columns per node, this takes tens of megabytes on each executor.
MAX_BROADCAST_NODES = 1_000_000


def can_broadcast(nodes: DataFrame) -> bool:
    """Check whether `nodes` is small enough to broadcast, which avoids shuffling the large table. Triggers a count."""
    return nodes.count() <= MAX_BROADCAST_NODES


def broadcast_if_small(nodes: DataFrame) -> DataFrame:
    return broadcast(nodes) if can_broadcast(nodes) else nodes
