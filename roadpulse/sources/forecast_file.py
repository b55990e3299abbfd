"""Write the forecast file: one line of six comma-separated predictions per node, sorted by node ID, with no header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from roadpulse.schemas import PREDICTIONS
from roadpulse.sources.storage import list_visible_names


def format_forecast_line() -> Column:
    """Format a node's predictions as a CSV line. Nulls become empty fields to preserve each horizon's position."""
    return concat_ws(
        ",", *(coalesce(col(name).cast("string"), lit("")) for name in PREDICTIONS)
    )


def write_forecast_file(
    forecast_df: DataFrame, path: str, single_file: bool = True
) -> None:
    """Overwrite `path` with the forecast as text. Raise `FileExistsError` if it holds anything but text part files.

    Lines are formatted in parallel, but a single file is written by one task. If there are too many nodes for
    that, `single_file=False` writes multiple part files that yield the same lines when read in file name order.
    """
    if not all(
        name.startswith("part-") and ".txt" in name
        for name in list_visible_names(forecast_df.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a forecast's text, and is not replaced"
        )
    lines_df = forecast_df.select("node_id", format_forecast_line().alias("line"))
    sorted_df = (
        lines_df.repartition(1).sortWithinPartitions("node_id")
        if single_file
        else lines_df.orderBy("node_id")
    )
    sorted_df.select("line").write.mode("overwrite").text(path)
