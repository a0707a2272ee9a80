"""Tests that every corpus pipeline stage is applied, including on edge-case and empty tables."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    records,
    count_by_columns,
)
from tests.networks import create_arrow_table
from voltfare.sources.scratch import materialize

ITEM = generate_text(5000, 30)


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        create_arrow_table("item_id bigint, text string", [(1, ITEM)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, generate_text(1000 + n, 200), "en", ("books", "web")[n % 2])
        for n in range(40)
    ] + edge_case_rows()
    rows += [
        (50, "too short", "en", "web"),
        (51, apply_random_edits(rows[0][1], 1, 2), "en", "web"),
        (52, rows[1][1], None, None),
    ]
    rows += [(53, f"{generate_text(53, 200)} {ITEM}", "en", "web")]
    data_dir = write_corpus(spark, tmp_path, rows)

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        result = records(docs_df, *("size", "shard", "slot") * (name == "sharding"))
        ids_by_stage[name] = Counter(row["doc_id"] for row in result)

    assert ids_by_stage["quality_rules"] == Counter(
        [*range(40), 51, 52, 53, -5, -6, -6, -7, -7, None]
    )
    assert ids_by_stage["quality_rules"] - ids_by_stage["near_duplicates"] == Counter(
        [51, 52, -6]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [53]
    )
    assert {ids_by_stage["source_mix"][n] for n in range(40)} == {3} and set(
        ids_by_stage["source_mix"]
    ) <= set(ids_by_stage["decontamination"])
    assert ids_by_stage["sharding"] == ids_by_stage["source_mix"] and len(
        count_by_columns(result, "shard", "slot")
    ) == len(result)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert records(result_df) == [] and {"doc_id", "text", "shard", "slot"} <= set(
        result_df.columns
    )
