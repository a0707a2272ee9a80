"""Impute missing hourly measures from the zone's own history, then its neighbors, then the network median.

No step adds rows or changes a non-null value. After ``track_sources``, each step also records which values it filled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, count_if, first, last, when

from voltfare.feeds import FEEDS, MEASURES, ZONE_HOUR
from voltfare.operators import graph
from voltfare.operators.joins import attach_summary
from voltfare.operators.medians import exact_medians
from voltfare.sources.scratch import materialize

SOURCE_COLUMNS = {feed.measure: f"{feed.name}_source" for feed in FEEDS}


def track_sources(zone_hours: DataFrame) -> DataFrame:
    """Add a ``<feed>_source`` column per measure: 'observed', or 'missing' until a step imputes the value."""
    return zone_hours.withColumns(
        {
            source: when(col(measure).isNull(), "missing").otherwise("observed")
            for measure, source in SOURCE_COLUMNS.items()
        }
    )


def filled_cells() -> Column:
    """Count the imputed measures in each row. Requires the columns added by ``track_sources``."""
    return reduce(
        add,
        (
            (~col(source).isin("observed", "missing")).cast("int")
            for source in SOURCE_COLUMNS.values()
        ),
    )


def has_null_measure(measures: Sequence[str]) -> Column:
    """Return a condition that is true when any of the measures is null."""
    return reduce(or_, (col(name).isNull() for name in measures))


def measures_with_nulls(zone_hours: DataFrame, measures: Sequence[str]) -> list[str]:
    """Return the measures that contain nulls. On Parquet input, predicate pushdown skips row groups without nulls."""
    null_counts = (
        zone_hours.filter(has_null_measure(measures))
        .agg(*(count_if(col(name).isNull()) for name in measures))
        .first()
    )
    return [name for name, count in zip(measures, null_counts) if count]


def fill_nulls(
    zone_hours: DataFrame, fill_values: Mapping[str, Column], method: str
) -> DataFrame:
    """Replace each measure's nulls with its fill value, recording ``method`` as the source if sources are tracked."""
    updates = {}
    for measure, fill_value in fill_values.items():
        updates[measure] = coalesce(measure, fill_value)
        if (source := SOURCE_COLUMNS.get(measure)) in zone_hours.columns:
            updates[source] = when(
                col(measure).isNull() & fill_value.isNotNull(), method
            ).otherwise(col(source))
    return zone_hours.withColumns(updates)


def fill_forward(
    zone_hours: DataFrame, measures: Sequence[str] = MEASURES, scope: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls with the zone's last non-null value, with no lookback limit."""
    return fill_nulls(
        zone_hours, {name: _latest(name, scope) for name in measures}, "forward"
    )


def fill_forward_backward(
    zone_hours: DataFrame, measures: Sequence[str] = MEASURES, scope: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill nulls, then backward-fill the rest.

    Only leading nulls remain after the forward fill, and their next non-null value is the zone's first. Both
    directions therefore share one shuffle, one sort and one pass over the sorted rows.
    """
    methods = {"forward": _latest, "backward": _first_non_null}
    fill_values = {
        f"{name}_{method}": fill_fn(name, scope)
        for method, fill_fn in methods.items()
        for name in measures
    }
    filled = zone_hours.withColumns(fill_values)
    for method in methods:
        filled = fill_nulls(
            filled, {name: col(f"{name}_{method}") for name in measures}, method
        )
    return filled.drop(*fill_values)


def _latest(measure: str, scope: Sequence[str]) -> Column:
    return last(measure, ignorenulls=True).over(
        _history_window(scope, until=Window.currentRow)
    )


def _first_non_null(measure: str, scope: Sequence[str]) -> Column:
    return first(measure, ignorenulls=True).over(
        _history_window(scope, until=Window.unboundedFollowing)
    )


def _history_window(scope: Sequence[str], until: int) -> WindowSpec:
    return (
        Window.partitionBy(*scope, "grid")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, until)
    )


def neighbor_candidates(
    zone_hours: DataFrame,
    edges: DataFrame,
    measures: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """For each zone with nulls (``grid``), return the rows of its positive-weight out-neighbors (``node_id``)."""
    zones_with_nulls = (
        zone_hours.filter(has_null_measure(measures)).select(*scope, "grid").distinct()
    )
    reversed_edges = graph.reverse_edges(edges.filter(col("weight") > 0).drop("weight"))
    candidates = graph.send_to_neighbors(
        zone_hours.select(*scope, *ZONE_HOUR, *measures), reversed_edges, scope
    )
    # Spark pushes this semi join down to the edges, so it applies before the fan-out.
    return candidates.join(zones_with_nulls, [*scope, "grid"], "semi")


def fill_from_patches(
    zone_hours: DataFrame,
    patches: DataFrame,
    measures: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls from the ``<measure>_patch`` columns of ``patches``. Complete rows bypass the join."""
    incomplete = zone_hours.filter(has_null_measure(measures)).join(
        patches, [*scope, *ZONE_HOUR], "left"
    )
    patched = fill_nulls(
        incomplete, {name: col(f"{name}_patch") for name in measures}, "neighbor"
    )
    return zone_hours.filter(~has_null_measure(measures)).unionByName(
        materialize(patched.select(zone_hours.columns), "patched")
    )


def fill_from_neighbors(
    zone_hours: DataFrame,
    edges: DataFrame,
    measures: Sequence[str] = MEASURES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the unweighted mean of the neighbors' values in the same hour. Filled values do not propagate.

    ``zone_hours`` is scanned several times and should be materialized.
    """
    candidates = neighbor_candidates(zone_hours, edges, measures, scope)
    means = candidates.groupBy(*scope, *ZONE_HOUR).agg(
        *(avg(name).alias(f"{name}_patch") for name in measures)
    )
    return fill_from_patches(zone_hours, means, measures, scope)


def with_medians(
    zone_hours: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_median``, the exact median over the network's zone-hours. All columns share the same scans."""
    return attach_summary(zone_hours, exact_medians(zone_hours, columns, scope), scope)


def fill_from_medians(
    zone_hours: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Fill remaining nulls from the ``<measure>_median`` columns, then drop those columns."""
    median_columns = {name: f"{name}_median" for name in measures}
    filled = fill_nulls(
        zone_hours,
        {name: col(column) for name, column in median_columns.items()},
        "median",
    )
    return filled.drop(*median_columns.values())
