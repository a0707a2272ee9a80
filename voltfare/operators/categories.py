"""Helpers for small, fixed lists of categories, such as signals, weekdays or scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline, lit, struct

Categories = Sequence[Mapping[str, str | int | float]]


def explode_categories(categories: Categories) -> Column:
    """Return a generator expression that emits one row per category, with the category's fields as columns."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in category.items()))
        for category in categories
    )
    return inline(array(*structs))


def with_all_categories(
    totals: DataFrame,
    categories: Categories,
    keys: Sequence[str],
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Return one row per category, filling the ``zeros`` columns with 0 for categories missing from ``totals``.

    ``totals`` has at most one row per category, so it is safe to broadcast.
    """
    all_categories = totals.sparkSession.range(1, numPartitions=1).select(
        explode_categories(categories)
    )
    return all_categories.join(broadcast(totals), list(keys), "left").fillna(
        0, list(zeros)
    )
