"""Tests for joining results back to documents when the join key is heavily skewed."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tests.llm.corpora import documents, records, count_by_columns
from voltfare.llm import rows

OTHER_ROWS = [(2, "other", "en", "web"), (None, None, None, None)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_spreads_skewed_key_across_partitions(
    spark, without_broadcasts, set_conf, monkeypatch, how
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "8")
    monkeypatch.setattr(rows, "ROWS_PER_SALT", 10)
    docs_df = documents(
        spark, [(1, "again", "en", "web")] * 320 + OTHER_ROWS
    ).repartition(16)
    docs_df = docs_df.withColumn("salt", create_map(lit("kind"), lit("sea")))
    scores_df = documents(spark, [(1, "again", "en", "web")]).select(
        rows.document_key(), lit(0.5).alias("score")
    )

    result = records(
        rows.join_to_documents(docs_df, scores_df, how).withColumn(
            "task", spark_partition_id()
        ),
        "score",
    )

    expected = {
        "left": {(1, 0.5): 320, (2, None): 1, (None, None): 1},
        "inner": {(1, 0.5): 320},
        "semi": {(1, "score"): 320},
        "anti": {(2, "score"): 1, (None, "score"): 1},
    }
    assert count_by_columns(result, "doc_id", "score") == Counter(expected[how])
    assert all(row["salt"] == [("kind", "sea")] for row in result)
    assert max(count_by_columns(result, "task").values()) < 240
