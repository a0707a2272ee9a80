"""Tests for benchmark decontamination, checked against a brute-force comparison of all item-document pairs."""

from collections import Counter
from functools import cache

import pytest
import regex
from pyspark.sql import Row
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    records,
    count_by_columns,
)
from tests.networks import create_df
from voltfare.llm import decontamination, queries
from voltfare.llm.decontamination import ContainmentRule, decontaminate, find_leaks
from voltfare.llm.names import script_name

ITEMS_SCHEMA = "item_id bigint, text string"
COMMON_PHRASE = "Which of the following is true of"
ITEMS = [
    (n, f"{COMMON_PHRASE} {generate_text(n, num_words)}")
    for n, num_words in enumerate([2, 5, 8, 12, 13, 20, 28, 29, 60, 140, 300])
]
ITEMS += [
    (20, generate_text(20, 5)),
    (21, "word"),
    (22, None),
    (23, ""),
    (24, ITEMS[4][1]),
    ITEMS[5],
    (None, generate_text(25, 30)),
]
# Synthetic test data: items of one to four words, and questions in scripts written without spaces.
SHORT_ITEMS = [
    "Photosynthesis",
    "Define entropy.",
    "What is 7?",
    "Who wrote Moby Dick?",
]
SHORT_ITEMS += [
    "下列哪一项是水的化学式，请选出正确答案？",
    "日本の首都はどこですか",
    "ใครเขียน",
]
ITEMS += list(enumerate(SHORT_ITEMS, start=30))
ROWS = [
    (
        100 * n + num_edits,
        f"{generate_text(n + 100, 900 * (num_edits % 2))} {apply_random_edits(text, num_edits, num_edits).upper()}!",
        "en",
        "web",
    )
    for n, (_, text) in enumerate(ITEMS)
    for num_edits in range(9)
    if text and len(text.split()) > num_edits
]
ROWS += [
    *edge_case_rows(),
    ROWS[0],
    (None, ITEMS[3][1], None, None),
    (-7, ITEMS[2][1].replace(" ", ",\n"), "en", "web"),
]
ROWS += [
    (
        9_000 + n,
        f"{generate_text(n, 400)} 前文{text}后文 {generate_text(n, 400)}",
        "en",
        "web",
    )
    for n, text in enumerate(SHORT_ITEMS)
]
ROWS += [
    (9_100, "Dick? Who wrote Moby", "en", "web"),
    (9_101, "define entropy", "en", "web"),
]


@cache
def words_of(text):
    unspaced_scripts = ("CJK", "HIRAGANA", "THAI")
    padded_chars = (
        f" {char} " if script_name(char) in unspaced_scripts else char
        for char in (text or "").lower()
    )
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(padded_chars))


@cache
def shingles(text, width):
    words = words_of(text)
    return set(zip(*(words[offset:] for offset in range(width))))


def expected_leaks(text, min_percent=80):
    widths = {
        item_id: max((n for n in range(6) if shingles(item_text, n)), default=0)
        for item_id, item_text in ITEMS
    }
    shingles_by_item = {
        item_id: shingles(item_text, widths[item_id]) for item_id, item_text in ITEMS
    }
    counts = {
        item_id: (
            len(shingles(text, widths[item_id]) & item_shingles),
            len(item_shingles),
        )
        for item_id, item_shingles in shingles_by_item.items()
    }
    return {
        item_id: overlap / size
        for item_id, (overlap, size) in counts.items()
        if 100 * overlap >= min_percent * size > 0
    }


@pytest.mark.parametrize("percent", [50, 80])
def test_finds_all_contained_items(spark, without_broadcasts, percent):
    leaks_df = find_leaks(
        documents(spark, ROWS),
        create_df(spark, ITEMS_SCHEMA, ITEMS),
        ContainmentRule(min_percent=percent),
    )
    expected = Counter(
        (row[0], *leak)
        for row in set(ROWS)
        for leak in expected_leaks(row[1], percent).items()
    )
    assert (
        Counter(
            map(
                tuple, leaks_df.select("row.doc_id", "item_id", "containment").collect()
            )
        )
        == expected
    )
    assert any(containment < 0.85 for _, _, containment in expected)
    short_item_leaks = (
        leaks_df.filter("row.doc_id - 9000 = item_id - 30").orderBy("item_id").collect()
    )
    assert [leak.item_words for leak in short_item_leaks] == [1, 2, 3, 4, 18, 11, 8]


def test_document_containing_entire_benchmark_is_verified_without_skew(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_shared_shingles = decontamination._shared_shingles
    partition_sizes = []

    def record_partition_sizes(*args):
        shared_df = original_shared_shingles(*args)
        partition_sizes.extend(
            row[1] for row in shared_df.groupBy(spark_partition_id()).count().collect()
        )
        return shared_df

    monkeypatch.setattr(decontamination, "_shared_shingles", record_partition_sizes)
    items = [(n, generate_text(n, 30)) for n in range(2_000)]
    docs = documents(spark, [(1, " ".join(text for _, text in items), "en", "web")])
    assert find_leaks(docs, create_df(spark, ITEMS_SCHEMA, items)).filter(
        "containment = 1"
    ).count() == len(items)
    assert (
        sum(partition_sizes) == 26 * len(items)
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_sketch_tokenizes_text_once(spark, sample_folder):
    partitions = [Row(width=width, min_words=9, ceiling=0) for width in (2, 5)]
    shingles_df = decontamination._document_shingles(
        queries.read_corpus_table(spark, sample_folder), partitions
    )
    plan = (
        shingles_df.filter("hash <= ceiling")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("regexp_extract_all") == 1


def test_drops_only_contaminated_documents(spark):
    clean_rows = records(
        decontaminate(documents(spark, ROWS), create_df(spark, ITEMS_SCHEMA, ITEMS))
    )
    assert count_by_columns(clean_rows, "doc_id", "text") == Counter(
        row[:2] for row in ROWS if not expected_leaks(row[1])
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        records(
            decontaminate(documents(spark, []), create_df(spark, ITEMS_SCHEMA, ITEMS))
        )
        == []
    )
    assert len(
        records(
            decontaminate(documents(spark, ROWS), create_df(spark, ITEMS_SCHEMA, []))
        )
    ) == len(ROWS)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(queries.BENCHMARK_LEAKS_SQL, sample_folder)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_leaks(spark, sample_folder), expected)
