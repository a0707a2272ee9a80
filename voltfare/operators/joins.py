"""Broadcast and skew-aware join strategies that scale to any network size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from voltfare.session import get_cluster_parallelism
from voltfare.sources import files
from voltfare.sources.scratch import materialize

BROADCAST_SETTING = "spark.voltfare.maxBroadcastRows"
MAX_BROADCAST_ROWS = 500_000
BYTES_PER_CORE = 64 * 2**20
MATCHES_PER_SHARD = 256
ROWS_PER_SALT = 10_000
SALT_BUCKETS = 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in narrow rows. It affects only the query plan, never the result."""
    return int(spark.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_ROWS)))


def fits_broadcast(lookup: DataFrame, weight: Column | None = None) -> bool:
    """Return whether a table is small enough to broadcast. A variable-length row counts as ``weight`` narrow rows."""
    row_count = (
        lookup.count() if weight is None else lookup.agg(F.sum(weight)).first()[0] or 0
    )
    return row_count <= broadcast_limit(lookup.sparkSession)


def broadcast_if_small(lookup: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup table is small enough; otherwise leave it to a shuffle join."""
    return broadcast(lookup) if fits_broadcast(lookup, weight) else lookup


def join_skewed_single_pass(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to potentially skewed input that can be read only once, such as a stream.

    A narrow lookup table within the broadcast threshold is broadcast. A larger one is replicated across salt buckets,
    and each input row is assigned a bucket by hashing its columns.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), SALT_BUCKETS))
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup``, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup, weight):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, salt_by=salt_by)


def join_skewed_with_size(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], max_lookup_rows: int
) -> DataFrame:
    """Run an inner ``join_skewed`` given a known upper bound on the lookup table's size, in narrow rows."""
    if max_lookup_rows <= broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys))
    return salted_join(rows, lookup, keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows`` and replicates only their lookup rows.

    The number of salted keys is capped at the partition count, so no key past the cap exceeds one partition's share.
    The salt is a hash of the ``salt_by`` columns (all by default) and the input partition ID. This also distributes
    duplicate rows, and a retried task computes the same salts regardless of row order.
    """
    keys = list(keys)
    parallelism = get_cluster_parallelism(rows.sparkSession)
    hot_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
    )
    num_salts = least(ceil(col("count") / rows_per_salt), lit(parallelism))
    hot_keys = broadcast(
        hot_keys.limit(parallelism).select(*keys, num_salts.alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))
    row_hash = xxhash64(
        spark_partition_id(), *(rows.columns if salt_by is None else salt_by)
    )
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "salt", pmod(row_hash, num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated_lookup.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def broadcast_if_single_network(summary: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Prepare a table with a bounded number of rows *per network* for joining to a large table.

    A single network's summary is safe to broadcast. The number of networks is unbounded, so a multi-network summary
    is materialized and Spark chooses the join strategy from its actual size.
    """
    return materialize(summary, "lookup") if scope else broadcast(summary)


def attach_summary(
    rows: DataFrame, summary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has at most one row per network, to every row of that network."""
    if scope:
        return join_skewed_single_pass(rows, materialize(summary, "summary"), scope)
    # Inline the single row as literals. Collecting strings is lossless and avoids Python's time zone conversion.
    summary_row = summary.select(
        *(col(name).cast("string") for name in summary.columns)
    ).first()
    return rows.withColumns(
        {
            field.name: lit(summary_row[field.name] if summary_row else None).cast(
                field.dataType
            )
            for field in summary.schema
        }
    )


def fan_out_join(
    rows: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    matches_per_shard: int = MATCHES_PER_SHARD,
) -> DataFrame:
    """Run an inner join on keys that may have a high fan-out in ``matches``, such as a hub zone and its edges.

    Adaptive query execution sizes tasks by their input and cannot anticipate row explosion. A hot key's matches are
    therefore salted into shards, and its rows are replicated to each shard. Other keys use a regular join.
    """
    keys = list(keys)
    shard_counts = matches.groupBy(*keys).agg(
        ceil(count("*") / matches_per_shard).alias("shards")
    )
    hot_keys = shard_counts.filter(col("shards") > 1)
    if hot_keys.isEmpty():
        return rows.join(matches, keys)

    hot_keys = materialize(hot_keys, "hot-keys")
    salt = pmod(xxhash64(*matches.columns), col("shards"))
    hot_matches = matches.join(hot_keys, keys).select(
        *matches.columns, salt.alias("shard")
    )
    shard_ids = explode(sequence(lit(0), col("shards") - 1))
    hot_rows = rows.join(hot_keys, keys).select(*rows.columns, shard_ids.alias("shard"))
    hot_pairs = (
        spread(hot_rows, *keys, "shard")
        .join(hot_matches, [*keys, "shard"])
        .drop("shard")
    )
    return rows.join(matches.join(hot_keys, keys, "anti"), keys).unionByName(hot_pairs)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows ahead of a fan-out, with an explicit partition count that Spark will not coalesce."""
    return rows.repartition(get_cluster_parallelism(rows.sparkSession), *keys)


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input files are too few and too small to use every core."""
    spark = rows.sparkSession
    paths = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        0 < len(paths) < cores
        and sum(files.size(spark, path) for path in paths) < cores * BYTES_PER_CORE
    )
    return rows.repartition(cores) if needs_repartition else rows
