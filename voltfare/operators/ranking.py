"""Compute exact ranks and row numbers without a global sort.

A ranking window sorts each group in a single task. To avoid that, these windows run only over bounded blocks of a
group, or over per-block row counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from voltfare.operators.joins import broadcast_if_single_network
from voltfare.sources.scratch import materialize

DIGIT_BITS = 21
POSITION_BLOCK_BITS = 16


def key_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    rank_fn: Callable[[Column], Column],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keys`` of the row at a given rank in each network, ordered by those keys.

    ``rank_fn`` maps the row count to the 1-based target rank. Each key must be a bigint id or have low cardinality,
    as hours do. Uses radix selection: the sort key is split into digits with at most a few million values, and each
    pass counts the remaining rows by the next digit and keeps only the bucket containing the target row.
    """
    digits = {name: digit for key in keys for name, digit in _digits(df, key).items()}
    digits_df = df.select(
        *scope, *(digit.alias(name) for name, digit in digits.items())
    )
    prefix, selected = list(scope), None
    for digit in digits:
        window = Window.partitionBy(*prefix)
        if selected is None:
            buckets = (
                digits_df.groupBy(*prefix, digit)
                .count()
                .withColumn("rank", rank_fn(F.sum("count").over(window)))
            )
        else:
            buckets = (
                digits_df.join(broadcast_if_single_network(selected, scope), prefix)
                .groupBy(*prefix, digit, "rank")
                .count()
            )
        preceding_count = F.sum("count").over(window.orderBy(digit)) - col("count")
        prefix = [*prefix, digit]
        ranked = buckets.withColumn("rank", col("rank") - preceding_count)
        selected = ranked.filter(col("rank").between(1, col("count"))).drop("count")
    return selected.select(*scope, *keys)


def with_position(
    df: DataFrame, group_keys: Sequence[str], order_column: str
) -> DataFrame:
    """Add ``position``, a 1-based row number per group, ordered by a unique integer column that may have gaps.

    Rows are numbered in blocks of consecutive ``order_column`` values to distribute large groups across tasks.
    """
    blocks = df.withColumn("block", shiftright(order_column, POSITION_BLOCK_BITS))
    block_keys = [*group_keys, "block"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("block")
    ) - col("count")
    offsets = (
        blocks.groupBy(*block_keys)
        .count()
        .select(*block_keys, preceding_count.alias("offset"))
    )
    block_position = row_number().over(
        Window.partitionBy(*block_keys).orderBy(order_column)
    )
    return blocks.join(offsets, block_keys).select(
        *df.columns, (col("offset") + block_position).alias("position")
    )


def with_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Sequence[Column | str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the cumulative sum of ``amount`` over preceding rows in the group (0 for the first row).

    Rows are range-partitioned to distribute large groups across tasks, and each partition is offset by the totals of
    the preceding ones. For integer or decimal amounts, partition boundaries do not affect the result. Null keys are
    grouped like any other value.
    """
    ranges = df.repartitionByRange(*group_keys, *order_by).withColumn(
        "range_no", spark_partition_id()
    )
    ranges = materialize(ranges, "ranges").withColumn(
        "piece", struct("range_no", *group_keys)
    )
    totals = ranges.groupBy("range_no", *group_keys).agg(F.sum(amount).alias("total"))
    range_offset = F.sum("total").over(
        Window.partitionBy(*group_keys).orderBy("range_no")
    ) - col("total")
    offsets = totals.select(
        struct("range_no", *group_keys).alias("piece"), range_offset.alias("offset")
    )
    window = (
        Window.partitionBy("piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_total = col("offset") + F.sum(amount).over(window) - amount
    return ranges.join(offsets, "piece").select(
        *df.columns, preceding_total.alias("before")
    )


def _digits(df: DataFrame, key: str) -> dict[str, Column]:
    """Return expressions for the key's non-constant leading radix digits, followed by the key itself."""
    if dict(df.dtypes)[key] != "bigint":
        return {key: col(key)}
    min_key, max_key = df.agg(F.min(key), F.max(key)).fillna(0).first()
    shifts = (
        shift
        for shift in (2 * DIGIT_BITS, DIGIT_BITS)
        if min_key >> shift != max_key >> shift
    )
    return {
        **{f"{key}_above_{shift}": shiftright(key, shift) for shift in shifts},
        key: col(key),
    }
