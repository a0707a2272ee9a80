"""Error metrics for each imputation method, evaluated against observed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, count, inline, last, lit, struct

from voltfare.feeds import MEASURES, ZONE_HOUR
from voltfare.operators import graph
from voltfare.operators.impute import with_medians
from voltfare.operators.metrics import mae, rmse

METHODS = ("forward", "neighbor", "median")
ZONE_HOURS_PER_TASK = 500_000


def leave_one_out_errors(
    observed: DataFrame, edges: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the error per measure and method by imputing each observed value as if it alone were missing.

    This tests the assumption that a zone's history, or else its neighbours, predict it better than the network median.
    ``observed`` is scanned several times and should be materialized.
    """
    means = [avg(name).alias(f"{name}_neighbor") for name in measures]
    values = observed.select(*ZONE_HOUR, *measures)
    num_tasks = observed.count() // ZONE_HOURS_PER_TASK
    neighbor_means = graph.aggregate_neighbors(
        values, graph.reverse_edges(graph.links(edges)), means, min_tasks=num_tasks
    )
    lookback = (
        Window.partitionBy("grid")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    estimates = (
        with_medians(observed, measures)
        .join(neighbor_means, list(ZONE_HOUR), "left")
        .withColumns(
            {
                f"{name}_forward": last(name, ignorenulls=True).over(lookback)
                for name in measures
            }
        )
    )
    error_structs = (
        struct(lit(name), lit(method), col(f"{name}_{method}") - col(name))
        for name in measures
        for method in METHODS
    )
    errors = estimates.select(
        inline(array(*error_structs)).alias("measure", "method", "error")
    ).dropna()
    error = col("error")
    return errors.groupBy("measure", "method").agg(
        count("*").alias("cells"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        avg(error).alias("bias"),
    )
