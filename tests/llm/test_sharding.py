"""Tests for balanced sharding: even shard sizes, contiguous slots and a small edge cut."""

import zlib
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    edge_case_rows,
    generate_text,
    records,
    count_by_columns,
)
from tests.networks import create_df
from voltfare.llm import queries
from voltfare.llm.balance import (
    ShardBalancer,
    NodeGroup,
    compute_move_quotas,
    moved_bytes,
    compute_fill_level,
)
from voltfare.llm.sharding import ShardingConfig, assign_shards, link_by_key

RESULT_COLUMNS = ("size", "shard", "slot")
LINKS_SCHEMA = "doc_id bigint, other_id bigint"
SHARD_SIZE_ARRAYS = arrays(np.int64, 3, elements=st.integers(0, 20))


def loads(rows):
    """Assert that row sizes are correct and slots are contiguous, then return each shard's size in bytes."""
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in rows)
    counts = Counter(row["shard"] for row in rows)
    assert count_by_columns(rows, "shard", "slot") == Counter(
        (shard, slot) for shard in counts for slot in range(counts[shard])
    )
    return np.array(
        [
            sum(row["size"] for row in rows if row["shard"] == shard)
            for shard in sorted(counts)
        ]
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    """A ring links the communities into one connected component, so documents start scattered and must be moved."""
    rng = Random(1)
    rows = [(n, generate_text(n, rng.randint(5, 15)), "en", "web") for n in range(800)]
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(800) for _ in range(4)
    ]
    links += [(n, (n + 10) % 800) for n in range(0, 800, 10)]
    links_df = create_df(
        spark, LINKS_SCHEMA, [*links, (1, None), (None, None), (5, 99_999)]
    )
    result = records(
        assign_shards(documents(spark, rows), links_df, ShardingConfig(shards=4)),
        *RESULT_COLUMNS,
    )

    sizes = loads(result)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in result}
    assert (
        len(result) == 800
        and len(sizes) == 4
        and np.abs(sizes / sizes.mean() - 1).max() <= 0.02
    )
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.2 * len(links)


@pytest.mark.parametrize(("texts", "copies"), [(160, 40), (3_000, 2)])
def test_duplicate_only_corpus_preserves_groups_and_balance(spark, texts, copies):
    rows = [
        (n, generate_text(n % texts, 8 + n % texts % 23), "en", "web")
        for n in range(texts * copies)
    ]
    docs_df = documents(spark, rows)
    result = records(
        assign_shards(docs_df, link_by_key(docs_df, col("text"))), *RESULT_COLUMNS
    )
    sizes = loads(result)
    assert len(sizes) == 16 and np.abs(sizes / sizes.mean() - 1).max() <= 0.02
    assert len(count_by_columns(result, "text", "shard")) <= 1.02 * texts


def test_small_graph_edge_cut_matches_brute_force_optimum(spark):
    links = [*combinations(range(7), 2), *combinations(range(7, 14), 2), (0, 7), (1, 8)]
    docs_df = documents(spark, [(n, "same", "en", "web") for n in range(14)])
    config = ShardingConfig(shards=2, slack=0.3)
    shard_by_doc = dict(
        assign_shards(docs_df, create_df(spark, LINKS_SCHEMA, links), config)
        .select("doc_id", "shard")
        .collect()
    )

    def count_cut_edges(labels):
        return sum(labels[src] != labels[dst] for src, dst in links)

    feasible = [
        labels
        for labels in product((0, 1), repeat=14)
        if abs(sum(labels) / 7 - 1) <= config.slack
    ]
    assert tuple(shard_by_doc[n] for n in range(14)) in feasible and count_cut_edges(
        shard_by_doc
    ) == min(map(count_cut_edges, feasible))


@pytest.mark.parametrize(
    ("groups", "whole"), [(160, 160), (159, 156), (161, 160), (5, 0)]
)
def test_equal_sized_groups_are_split_only_as_needed_for_balance(groups, whole):
    balancer = ShardBalancer(share=100 * groups / 16, slack=0.02)
    packing = balancer.pack(
        [NodeGroup(100, root) for root in range(groups)], np.zeros(16), 100 * groups
    )
    sizes = np.maximum(packing.loads, compute_fill_level(packing.loads, 100 * groups))
    assert (
        len(packing.groups) == whole
        and np.abs(sizes / balancer.share - 1).max() <= 0.02
    )


def test_oversized_group_is_split_and_edge_case_rows_are_assigned(spark):
    rows = [
        (n, generate_text(0 if n < 300 else n // 2, 600), "en", "web")
        for n in range(900)
    ] + edge_case_rows()
    docs_df = documents(spark, rows)
    result = records(
        assign_shards(
            docs_df, link_by_key(docs_df, col("text")), ShardingConfig(shards=6)
        ),
        *RESULT_COLUMNS,
    )
    sizes = loads(result)
    assert count_by_columns(result, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    assert len(sizes) == 6 and np.abs(sizes / sizes.mean() - 1).max() <= 0.02
    assert (
        max(
            Counter(
                row["shard"] for row in result if row["text"] == rows[0][1]
            ).values()
        )
        > 50
    )


def test_skewed_id_is_split_and_small_id_group_is_colocated(spark, without_broadcasts):
    rows = [(n, generate_text(n, 10), "en", "web") for n in range(2, 1_200)]
    rows += [(0, generate_text(0, 10), "en", "web")] * 1_000 + [
        (None, generate_text(1, 10), None, None)
    ] * 800
    rows += [(1, generate_text(-n, 10), "en", "web") for n in range(20)]
    empty_links_df = create_df(spark, LINKS_SCHEMA, [])
    result = records(
        assign_shards(documents(spark, rows), empty_links_df, ShardingConfig(shards=6)),
        *RESULT_COLUMNS,
    )
    sizes = loads(result)
    assert count_by_columns(result, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    assert len(sizes) == 6 and np.abs(sizes / sizes.mean() - 1).max() <= 0.02
    assert len({row["shard"] for row in result if row["doc_id"] == 1}) == 1


@given(
    arrays(np.int64, (3, 3, 4), elements=st.integers(0, 9)),
    SHARD_SIZE_ARRAYS,
    SHARD_SIZE_ARRAYS,
)
def test_move_quotas_keep_shards_within_size_bounds(demand, max_growth, max_shrinkage):
    moved = moved_bytes(demand, *compute_move_quotas(demand, max_growth, max_shrinkage))
    growth = moved.sum(axis=1) - moved.sum(axis=0)
    assert (growth <= max_growth).all() and (-growth <= max_shrinkage).all()


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert records(assign_shards(docs_df, link_by_key(docs_df, col("text")))) == []


def test_query_colocates_duplicate_texts_in_balanced_shards(spark, sample_folder):
    texts = run_duckdb_query("SELECT doc_id, text FROM documents", sample_folder)
    result = (
        queries.balanced_shards(spark, sample_folder)
        .toArrow()
        .join(texts, "doc_id")
        .to_pylist()
    )
    sizes = loads(result)
    assert (
        len(result) == len(texts)
        and len(sizes) == 16
        and np.ptp(sizes) <= 0.02 * sizes.mean()
    )
    assert (
        len(count_by_columns(result, "text", "shard"))
        == len(count_by_columns(result, "text"))
        < len(result)
    )
    assert all(row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in result)
    assert set(count_by_columns(result, "law", "grown_shard")) == {("bytes", None)}
