"""Deterministic train/test split of labelled rows, without a global sort."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, lit, struct, when

from voltfare.config import Holdout
from voltfare.operators.joins import attach_summary
from voltfare.operators.ranking import key_at_rank

TRAIN, TEST = "train", "test"
SORT_KEYS = {"zone": ("grid", "hour_start"), "time": ("hour_start", "grid")}


def with_split(
    df: DataFrame,
    holdout: Holdout = Holdout(),
    scope: Sequence[str] = (),
    column: str = "split",
) -> DataFrame:
    """Mark the last ``holdout.share`` of each network's rows, rounded up, as 'test' and the rest as 'train'.

    Zone order holds out the highest zone ids, which tests generalization to unseen zones; time order holds out the
    latest hours. The key of the first test row is found by rank selection, and every row is compared with it.
    ``df`` is scanned several times and should be materialized.
    """
    keys = SORT_KEYS[holdout.order]
    # Use Decimal: a floating-point product can land just above an integer and be rounded up incorrectly.
    test_share = lit(Decimal(str(holdout.share)))
    boundary = key_at_rank(
        df, keys, lambda count: count - ceil(count * test_share).cast("long") + 1, scope
    )
    boundary = boundary.select(
        *scope, *(col(key).alias(f"first_test_{key}") for key in keys)
    )
    is_test = struct(*keys) >= struct(
        *(col(f"first_test_{key}").alias(key) for key in keys)
    )
    with_boundary = attach_summary(df, boundary, scope)
    return with_boundary.select(
        *df.columns, when(is_test, TEST).otherwise(TRAIN).alias(column)
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the 'train' split."""
    return df.filter(col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the 'test' split."""
    return df.filter(col("split") == TEST)
