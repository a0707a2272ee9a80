"""Test that incremental merges give the same result regardless of batching, replays or interruptions."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import sorted_rows
from tests.networks import at, create_df
from voltfare.sources import files, store
from voltfare.sources.store import MergedTable

COUNTERS_SCHEMA = "name string, total bigint, day date"
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


class Counters(MergedTable):
    def combine(self, df):
        return df.groupBy("name", "day").agg(F.sum("total").alias("total"))


def add(table, spark, batch_ids, *rows):
    return table.merge(create_df(spark, COUNTERS_SCHEMA, rows), batch_ids)


@pytest.fixture
def counters(spark, tmp_path):
    table = Counters(spark, str(tmp_path), COUNTERS_SCHEMA, col("day"))
    assert table.read().isEmpty()
    add(table, spark, ["one"], ("a", 1, FIRST), ("a", 1, SECOND))
    return table


def test_merge_is_append_only_and_idempotent(spark, counters, tmp_path):
    files_before = set(tmp_path.rglob("*.parquet"))
    snapshot_df = counters.read()
    for batch_id in ("two", "two", "one"):
        assert add(counters, spark, [batch_id], ("a", 2, SECOND), ("b", 5, SECOND)) == [
            SECOND
        ]
    assert sorted_rows(counters.read()) == [
        ("a", 1, FIRST),
        ("a", 3, SECOND),
        ("b", 5, SECOND),
    ]
    assert sorted_rows(snapshot_df) == [("a", 1, FIRST), ("a", 1, SECOND)]
    assert files_before < set(tmp_path.rglob("*.parquet"))
    with pytest.raises(ValueError, match="three"):
        add(counters, spark, ["two", "three"], ("a", 1, FIRST))


def test_compacts_small_segments_without_rewriting_large_segment(
    spark, counters, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_SEGMENTS", 2)
    monkeypatch.setattr(store, "READER_GRACE_SECONDS", 0)
    add(counters, spark, ["large"], *((f"n{i}", 1, FIRST) for i in range(100)))
    files_before = set(tmp_path.rglob("*.parquet"))
    for i in range(7):
        add(counters, spark, [f"small-{i}"], ("a", 1, FIRST))
    assert sorted_rows(
        counters.read([FIRST], create_df(spark, "name string", [("a",)]))
    ) == [("a", 8, FIRST)]
    assert (
        files_before < set(tmp_path.rglob("*.parquet"))
        and len(set(tmp_path.rglob("*.parquet")) - files_before) <= 2
    )


@pytest.mark.parametrize("step", ["touch", "publish_text"])
def test_interrupted_merge_can_be_retried(spark, counters, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, step, Mock(side_effect=InterruptedError))
        add(counters, spark, ["two", "three"], ("a", 2, SECOND))
    assert sorted_rows(counters.read()) == [("a", 1, FIRST), ("a", 1, SECOND)]
    add(counters, spark, ["two", "three"], ("a", 2, SECOND))
    assert sorted_rows(counters.read()) == [("a", 1, FIRST), ("a", 3, SECOND)]
