"""Test that skew-aware joins match a plain join and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tests.comparing import assert_same_rows, sorted_rows
from tests.networks import at, create_df
from voltfare.operators import joins


def is_broadcast(df):
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_fan_out_join_spreads_high_degree_node_across_partitions(spark):
    df = create_df(
        spark,
        "node bigint, hour int",
        [(node, hour) for node in (1, 2, 3) for hour in range(4)],
    )
    edges_df = create_df(
        spark,
        "node bigint, target bigint",
        [(1, n) for n in range(400)] + [(2, 5), (9, 5)],
    )
    joined_df = joins.fan_out_join(df, edges_df, ["node"], matches_per_shard=10)
    assert_same_rows(joined_df, df.join(edges_df, "node"))
    partition_sizes = [
        count
        for _, count in sorted_rows(
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("max_rows", [0, 10], ids=["salted", "broadcast"])
def test_skewed_lookup_matches_left_join(spark, set_conf, max_rows):
    set_conf(joins.BROADCAST_SETTING, max_rows)
    df = create_df(
        spark,
        "grid bigint, tick bigint",
        [(1, tick) for tick in range(100)] + [(2, 1), (7, 1)],
    )
    lookup_df = create_df(
        spark, "grid bigint, name string", [(1, "hub"), (2, "other"), (3, "unused")]
    )
    assert_same_rows(
        joins.join_skewed_single_pass(df, lookup_df, ["grid"]),
        df.join(lookup_df, "grid", "left"),
    )
    assert_same_rows(
        joins.join_skewed(df, lookup_df, ["grid"], "left"),
        df.join(lookup_df, "grid", "left"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_spreads_hot_keys_across_partitions(spark, set_conf, how):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_df(
        spark,
        "grid bigint, tick bigint",
        [(grid, tick) for grid in (1, 7) for tick in range(200)] + [(2, 1)],
    )
    lookup_df = create_df(
        spark, "grid bigint, name string", [(1, "hub"), (2, "other"), (3, "unused")]
    )
    joined_df = joins.salted_join(df, lookup_df, ["grid"], how, rows_per_salt=10)
    assert_same_rows(joined_df, df.join(lookup_df, "grid", how))
    assert (
        max(
            count
            for _, count in sorted_rows(
                joined_df.groupBy(spark_partition_id().alias("task")).count()
            )
        )
        < 150
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(640, numPartitions=32).select(least("id", lit(1)).alias("grid"))
    joined_df = joins.salted_join(
        df,
        create_df(spark, "grid bigint, name string", [(1, "hub")]),
        ["grid"],
        rows_per_salt=10,
    )
    partition_sizes = [
        count
        for _, count in sorted_rows(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(partition_sizes) == 639 and max(partition_sizes) < 400


def test_broadcasts_only_small_lookups(spark, set_conf):
    set_conf(joins.BROADCAST_SETTING, "5")
    assert is_broadcast(joins.broadcast_if_small(spark.range(5)))
    assert not is_broadcast(joins.broadcast_if_small(spark.range(6)))
    assert not is_broadcast(joins.broadcast_if_small(spark.range(5), weight=col("id")))


@pytest.mark.parametrize("most_rows", [5, 6])
def test_size_hint_selects_join_strategy_without_changing_result(
    spark, set_conf, most_rows
):
    set_conf(joins.BROADCAST_SETTING, "5")
    joined_df = joins.join_skewed_with_size(
        spark.range(3, 9), spark.range(5), ["id"], most_rows
    )
    assert (
        is_broadcast(joined_df)
        if most_rows == 5
        else "salt" in joined_df._jdf.queryExecution().analyzed().toString()
    )
    assert sorted(row.id for row in joined_df.collect()) == [3, 4]


def test_attach_summary_preserves_exact_values(spark):
    values = (0.1 + 0.2, 2**63 - 1, at(26), None)
    summary_df = create_df(
        spark, "a double, b bigint, c timestamp_ntz, d double", [values]
    )
    assert sorted_rows(joins.attach_summary(spark.range(1), summary_df)) == [
        (0, *values)
    ]
    assert sorted_rows(joins.attach_summary(spark.range(1), summary_df.limit(0))) == [
        (0, None, None, None, None)
    ]
