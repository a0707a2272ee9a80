"""Pipeline that turns a raw corpus into training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``benchmark`` tables. All stages except the last preserve their input
columns, regardless of column names, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from voltfare.llm import decontamination, jaccard, mixing, quality, sharding, text
from voltfare.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from voltfare.sources.scratch import drop_materialized, temporary_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates, and drop duplicate rows."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with their duplicates. Null and empty texts never match."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 5, 2, 1, repeating each up to three times with its original id.

    Null is treated as a separate source and ordered last. Documents with no words are dropped. Documents of equal
    length are sampled in a seeded order, and duplicate rows are sampled individually.
    """
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to 16 shards of nearly equal byte size, adding ``size``, ``shard`` and ``slot`` columns.

    Copies of a document are co-located and documents with the same longest line are linked, so a shard held out for
    validation shares little text with the others. Null text has the same size as empty text and no links. Ties are
    broken by seeded hashes, so the result is deterministic.
    """
    line_keys = transform(
        text.lines(col("text")), lambda line: struct(octet_length(line), xxhash64(line))
    )
    return sharding.assign_shards(
        docs, sharding.link_by_key(docs, array_max(line_keys))
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = raw_docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables(spark) as materialize:
            stage_input, docs = docs, materialize(stage(spark, docs, sf_dir), name)
        if stage_input is not raw_docs:
            drop_materialized(stage_input)
    return docs
