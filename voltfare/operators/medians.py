"""Exact medians with bounded memory use, for any number of rows.

Spark's ``median`` is exact, but holds every distinct value of a group in one task's memory. Clipping a column to
bounds around its middle values preserves the median and reduces cardinality. For large columns, the bounds are first
estimated with a quantile sketch, whose error is guaranteed to be bounded, and ``median`` runs on the clipped values.
Each pass cuts the candidate rows about 70-fold: one suffices for 70 million rows, four for 10^13. Low-cardinality
columns, such as counts or prices, are not clipped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    floor,
    get,
    lit,
    median,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from voltfare.functions.numeric import clip
from voltfare.operators.joins import attach_summary
from voltfare.session import get_cluster_parallelism

MAX_DISTINCT_VALUES = 1_000_000
# Number of quantile slices in the sketch. Each cut point has a rank error of at most half a slice.
SLICES = 500
SPARE_SLICES = 2
# Maximum number of slices between the new bounds: the middle slices, the padding and the sketch error.
BRACKET_SLICES = 2 * SPARE_SLICES + 3
# Relative error of the approximate distinct count, and the safety factor applied before comparing it to the limit.
DISTINCT_ERROR = 0.1
DISTINCT_MARGIN = 10


def exact_medians(
    rows: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    max_distinct: int = MAX_DISTINCT_VALUES,
) -> DataFrame:
    """Return one row per network with ``<column>_median``, the median of each column's non-null, finite values.

    ``rows`` is scanned once per pass and should be materialized.
    """
    values = rows.select(*scope, *(col(name).cast("double") for name in columns))
    candidate_count = values.count()
    cols_to_clip = (
        _high_cardinality_columns(values, columns, max_distinct)
        if candidate_count > max_distinct
        else []
    )
    # Each task produces a sketch for the final merge, so the partition count must not grow with the data.
    values = values.coalesce(get_cluster_parallelism(rows.sparkSession)).withColumns(
        {
            f"{name}_{side}": lit(limit)
            for name in cols_to_clip
            for side, limit in (("low", -math.inf), ("high", math.inf))
        }
    )
    while cols_to_clip and candidate_count > max_distinct:
        bounds = _narrower_brackets(values, cols_to_clip, scope)
        values = attach_summary(values.select(*scope, *columns), bounds, scope)
        candidate_count = candidate_count * BRACKET_SLICES / SLICES
    clipped = {
        name: clip(col(name), col(f"{name}_low"), col(f"{name}_high"))
        for name in cols_to_clip
    }
    return values.groupBy(*scope).agg(
        *(median(clipped.get(name, name)).alias(f"{name}_median") for name in columns)
    )


def _high_cardinality_columns(
    values: DataFrame, columns: Sequence[str], max_distinct: int
) -> list[str]:
    estimates = values.agg(
        *(approx_count_distinct(name, DISTINCT_ERROR) for name in columns)
    ).first()
    return [
        name
        for name, cardinality in zip(columns, estimates)
        if DISTINCT_MARGIN * cardinality > max_distinct
    ]


def _narrower_brackets(
    values: DataFrame, columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    sketches = values.groupBy(*scope).agg(
        *(_sketch(name).alias(name) for name in columns)
    )
    bound_cols = []
    for name in columns:
        sketch = col(name)
        for side, margin in (("low", -SPARE_SLICES), ("high", SPARE_SLICES)):
            cut_point = get(
                sketch["cuts"], (sketch[f"{side}_slice"] + margin).try_cast("int")
            )
            bound_cols.append(coalesce(cut_point, sketch[side]).alias(f"{name}_{side}"))
    return sketches.select(*scope, *bound_cols)


def _sketch(name: str) -> Column:
    """Aggregate the current bounds, the quantiles between them, and the slice indices of the two middle values."""
    value = col(name)
    low = col(f"{name}_low")
    high = col(f"{name}_high")
    candidate = when((value > low) & (value < high), value)
    median_rank = count(value) / 2 - count_if(value <= low)
    probabilities = expr(
        f"array({', '.join(f'{i / SLICES}D' for i in range(SLICES + 1))})"
    )
    return struct(
        first(low).alias("low"),
        first(high).alias("high"),
        percentile_approx(candidate, probabilities, 2 * SLICES).alias("cuts"),
        floor(SLICES * try_divide(median_rank - 1, count(candidate))).alias(
            "low_slice"
        ),
        ceil(SLICES * try_divide(median_rank + 1, count(candidate))).alias(
            "high_slice"
        ),
    )
