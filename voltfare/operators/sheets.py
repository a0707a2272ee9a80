"""Pivot zone-hours back into wide-format, hour-by-zone sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def hourly_sheet(
    zone_hours: DataFrame, zone_list: DataFrame, measure: str, scope: Sequence[str]
) -> DataFrame:
    """Return one row per network and hour, with ``grids`` ordered by ``line_no`` and the matching measure values.

    Zones vary by network, so the sheet's columns are stored as two parallel arrays. Each row is as wide as one line
    of the network's source files. Missing values are null, and unlisted zones are excluded.
    """
    scope = list(scope)
    layouts = zone_list.groupBy(*scope).agg(
        sort_array(collect_list(struct("line_no", "grid"))).alias("layout")
    )
    cell = when(
        col("line_no").isNotNull(), struct("line_no", col(measure).alias("value"))
    )
    joined = zone_hours.join(zone_list, [*scope, "grid"], "left")
    hourly = (
        joined.groupBy(*scope, "hour_start")
        .agg(collect_list(cell).alias("cells"))
        .join(layouts, scope)
    )
    missing_cells = transform(
        array_except("layout.line_no", "cells.line_no"),
        lambda line_no: struct(
            line_no.alias("line_no"), lit(None).cast("double").alias("value")
        ),
    )
    values = sort_array(concat("cells", missing_cells))["value"]
    return hourly.select(
        *scope, "hour_start", col("layout.grid").alias("grids"), values.alias(measure)
    )
