"""Document keys, and helpers for joining operator results back to the documents.

Operators work on narrow tables keyed by ``row`` and join their results to the documents once, at the end. This
shuffles the texts at most once and prevents name collisions between input and intermediate columns.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from voltfare.operators.joins import ROWS_PER_SALT, fits_broadcast, salted_join
from voltfare.operators.ranking import with_running_total
from voltfare.sources.scratch import materialize


def document_key(content: Sequence[str] = ("text",)) -> Column:
    """Build the ``row`` join key from the id and a content hash. It is never null, so rows with null ids still join."""
    return struct(col("doc_id"), xxhash64(*content).alias("content")).alias("row")


def first_row_by_id() -> Column:
    """Return the aggregate ``first``, whose ``row`` field is the key with the smallest id. Null ids sort last."""
    return F.min(struct(col("row.doc_id").isNull().alias("unnamed"), "row")).alias(
        "first"
    )


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def with_row_number(docs: DataFrame, key: Column, name: str) -> DataFrame:
    """Add the column ``name``, a zero-based row number within each ``key``, even if a key spans multiple tasks.

    Rows are ordered by a hash of all their columns, so partitioning only affects the order of exact duplicates.
    """
    keyed = docs.select(
        key.alias("key"),
        struct("*").alias("doc"),
        monotonically_increasing_id().alias("serial"),
    )
    keyed = materialize(
        keyed.withColumn("draw", xxhash64(col("doc").cast("string"))), "repeats"
    )
    numbered = with_running_total(keyed, lit(1), ["draw", "serial"], ["key"])
    return numbered.select("doc.*", col("before").alias(name))


def join_to_documents(
    docs: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    content: Sequence[str] = ("text",),
    weight: Column | None = None,
) -> DataFrame:
    """Join ``annotations``, which must be unique on ``row``, to the documents, replacing columns of the same name.

    Uses a broadcast join if ``annotations`` is small enough. Otherwise uses a shuffle join, salting any hot keys.
    """
    join_key = temp_column_name()
    added_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in annotations.columns if name != "row"]
    )
    keyed = docs.withColumn(join_key, document_key(content)).drop(*added_cols)
    lookup = annotations.withColumnRenamed("row", join_key)
    if fits_broadcast(lookup, weight):
        return keyed.join(broadcast(lookup), join_key, how).drop(join_key)
    # The ids alone are enough to rule out skew, which avoids scanning the texts.
    if docs.groupBy("doc_id").count().filter(col("count") > ROWS_PER_SALT).isEmpty():
        return keyed.join(lookup, join_key, how).drop(join_key)
    doc_col = temp_column_name()
    joined = salted_join(
        keyed.select(join_key, struct("*").alias(doc_col)),
        lookup,
        [join_key],
        how,
        ROWS_PER_SALT,
        salt_by=(),
    )
    return joined.select(
        f"{doc_col}.*", *(name for name in added_cols if name in joined.columns)
    ).drop(join_key)


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping a single copy of each ``row`` marked ``is_first`` in ``groups``."""
    key_counts = groups.groupBy("row", "is_first").count()
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1)), "duplicates"
    )
    canonical_copies = join_to_documents(
        docs, duplicate_keys.filter("is_first").select("row"), "semi"
    )
    return join_to_documents(docs, duplicate_keys.select("row"), "anti").union(
        canonical_copies.dropDuplicates(["doc_id", "text"])
    )
