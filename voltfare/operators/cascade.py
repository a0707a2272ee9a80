"""Neighbour imputation that propagates across adjacent zones with missing values.

Within one hour and measure (a *layer*), gaps are imputed in ascending ``grid`` order, and each imputed value is an
input to its higher-numbered neighbours. Most gaps depend on no other gap and are resolved by a single aggregation.
For the remaining dependency chains, a join per link would be very slow. Instead they are range-partitioned in that
same order and each task resolves what it can in one scan. Only a chain that crosses a partition boundary needs
another iteration, and a large layer is distributed across many tasks.

A gap is represented by *terms*: the sum (``total``) and count (``values``) of the neighbour values known so far, and
one row for each unresolved ``upstream`` gap that it depends on.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from voltfare.feeds import MEASURES, ZONE_HOUR
from voltfare.functions.numeric import coalesce_zero
from voltfare.operators import kernels
from voltfare.operators.impute import (
    has_null_measure,
    neighbor_candidates,
    fill_from_patches,
)
from voltfare.sources.scratch import materialize


def cascade_from_neighbors(
    zone_hours: DataFrame,
    edges: DataFrame,
    measures: Sequence[str] = MEASURES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Impute nulls like ``fill_from_neighbors``, but also use the values imputed for lower-numbered neighbours."""
    layer = [*scope, "hour_start", "measure"]
    terms = _terms(zone_hours, edges, measures, scope, layer)
    aggs = [
        try_divide(F.sum("total"), F.sum("values")).alias("mean"),
        count("upstream").alias("waits"),
    ]
    cells = materialize(terms.groupBy(*layer, "grid").agg(*aggs), "cascade-cells")
    resolved = [cells.filter("waits = 0").drop("waits")]
    pending = terms.join(cells.filter("waits > 0"), [*layer, "grid"], "semi")
    while not pending.isEmpty():
        updated = materialize(
            _sweep(_propagate_resolved(pending, resolved[-1], layer), layer), "cascade"
        )
        resolved.append(
            updated.filter("settled").select(
                *layer, "grid", try_divide("total", "values").alias("mean")
            )
        )
        pending = updated.filter(~col("settled")).drop("settled")

    means = reduce(DataFrame.unionByName, resolved)
    patches = means.groupBy(*scope, *ZONE_HOUR).agg(
        *(
            F.max(when(col("measure") == name, col("mean"))).alias(f"{name}_patch")
            for name in measures
        )
    )
    return fill_from_patches(zone_hours, patches, measures, scope)


def _terms(
    zone_hours: DataFrame,
    edges: DataFrame,
    measures: Sequence[str],
    scope: Sequence[str],
    layer: Sequence[str],
) -> DataFrame:
    keys = [*scope, *ZONE_HOUR]
    cell_keys = [*layer, "grid"]
    is_null = col("value").isNull()
    gaps = (
        zone_hours.filter(has_null_measure(measures))
        .unpivot(keys, list(measures), "measure", "value")
        .filter(is_null)
    )
    candidates = neighbor_candidates(zone_hours, edges, measures, scope)
    candidates = candidates.unpivot(
        [*keys, "node_id"], list(measures), "measure", "value"
    )
    usable = candidates.filter(~is_null | (col("node_id") < col("grid"))).join(
        gaps, cell_keys, "semi"
    )
    # Add a term for every gap so that gaps without neighbours still resolve, to null.
    terms = usable.unionByName(gaps, allowMissingColumns=True).withColumn(
        "upstream", when(is_null, col("node_id"))
    )
    aggs = [
        coalesce_zero(F.sum("value")).alias("total"),
        count("value").alias("values"),
    ]
    return materialize(
        terms.groupBy(*cell_keys, "upstream").agg(*aggs), "cascade-terms"
    )


def _sweep(terms: DataFrame, layer: Sequence[str]) -> DataFrame:
    schema = terms.withColumn("settled", lit(False)).schema.toNullable()
    sorted_terms = terms.repartitionByRange(*layer, "grid").sortWithinPartitions(
        *layer, "grid", "upstream"
    )
    return sorted_terms.mapInArrow(partial(kernels.sweep_cells, layer=layer), schema)


def _propagate_resolved(
    pending: DataFrame, resolved: DataFrame, layer: Sequence[str]
) -> DataFrame:
    """Replace dependencies on gaps resolved in another partition with their imputed values."""
    lookup = resolved.select(
        *layer, col("grid").alias("upstream"), "mean", lit(True).alias("arrived")
    )
    updates = {
        "upstream": when(col("arrived").isNull(), col("upstream")),
        "total": col("total") + coalesce_zero(col("mean")),
        "values": col("values") + col("mean").isNotNull().cast("long"),
    }
    return (
        pending.join(lookup, [*layer, "upstream"], "left")
        .withColumns(updates)
        .select(pending.columns)
    )
