"""Gaps-and-islands grouping of consecutive hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltfare.functions.clock import hour_number


def group_consecutive_hours(zone_hours: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group each key's rows into maximal runs of consecutive ``hour_start`` values.

    The difference between the hour number and the row number is constant within a run, so it serves as the group id.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("hour_start"))
    return zone_hours.withColumn(
        "stretch", hour_number(col("hour_start")) - row_number
    ).groupBy(*keys, "stretch")
