"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs generate more classes than the default codegen cache holds, and evicted classes have to warm up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the spark-submit value, or all local cores if unset."""
    builder = SparkSession.builder.appName("roadpulse").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a shuffle: the larger of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Partitions lost by an executor are recomputed."""
    # Without this setting, AQE cannot coalesce the shuffle partitions of a cached result, however small it is.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within the block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
