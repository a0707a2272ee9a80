"""Tests for the LSH forest, checked against a brute-force comparison of all document pairs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    apply_random_edits,
    generate_text,
    records,
    count_by_columns,
)
from tests.llm.near_copies import brute_force_groups, near_duplicate_rows
from voltfare.llm import crowds, forest, queries
from voltfare.llm.forest import LSHForestConfig
from voltfare.llm.shingles import SimilarityConfig


def collect_groups(docs, *configs):
    groups_df = forest.near_copy_groups(docs, *configs).select(
        "row.doc_id", "n_shingles", "component_id"
    )
    return Counter(map(tuple, groups_df.collect()))


def expected_groups(rows, width=5):
    return Counter(
        (doc_id, n_shingles, component_id)
        for doc_id, n_shingles, _, component_id in brute_force_groups(rows, width=width)
    )


def test_groups_match_brute_force_with_small_regions_and_blocks(
    spark, without_broadcasts
):
    sparse_cluster_rows = [
        (2_000 + n, apply_random_edits(generate_text(7, 120), n, 4), "en", "web")
        for n in range(60)
    ]
    rows = near_duplicate_rows() + sparse_cluster_rows
    config = LSHForestConfig(region_sets=4, neighbors=1, block_sets=8)
    assert collect_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=4), config
    ) == expected_groups(rows, width=4)


def test_keeps_one_document_per_group(spark):
    rows = near_duplicate_rows()
    deduplicated_rows = records(forest.drop_near_copies(documents(spark, rows)))
    expected = {
        row[:2]
        for row, (doc_id, _, _, component_id) in zip(rows, brute_force_groups(rows))
        if doc_id == component_id
    }
    assert count_by_columns(deduplicated_rows, "doc_id", "text") == Counter(expected)


def test_neighbors_connect_large_cluster_and_shared_passage_avoids_pairwise_comparison(
    spark, monkeypatch
):
    unresolved_counts = []

    def record_member_count(members, group, roots, *_):
        unresolved_counts.append(members.count())
        return roots

    monkeypatch.setattr(crowds, "connect", record_member_count)
    texts = [f"{generate_text(1, 100)} page{n}" for n in range(900)]
    texts += [f"{generate_text(2, 70)} {generate_text(n + 10, 30)}" for n in range(900)]
    docs = documents(spark, [(n, text, "en", "web") for n, text in enumerate(texts)])
    actual = collect_groups(docs, SimilarityConfig(), LSHForestConfig(region_sets=32))
    assert {doc_id: component_id for doc_id, _, component_id in actual} == {
        n: n * (n >= 900) for n in range(1_800)
    }
    assert unresolved_counts[0] < 200


def test_depth_adapts_to_density_and_neighbors_share_longest_prefix(spark):
    paths = ["aaa", "aab", "aab", "aac", "aba", "abb", "baa", "bcc", "caa"]
    rows = [((1, n), path.encode("utf-16-be")) for n, path in enumerate(paths)]
    sets_df = spark.createDataFrame(
        rows, "set struct<size: int, digest: bigint>, signature binary"
    )
    config = LSHForestConfig(
        trees=1, min_depth=1, max_depth=3, region_sets=3, neighbors=1
    )
    regions_df = forest.assign_regions(
        forest.find_colliding_leaves(sets_df, config), config
    )
    assert dict(regions_df.select("set.digest", "depth").collect()) == {
        0: 3,
        1: 3,
        2: 3,
        3: 3,
        4: 2,
        5: 2,
        6: 1,
        7: 1,
    }
    pairs_df = forest.find_nearest_neighbors(regions_df, config).select(
        col("other.digest").alias("low"), "set.digest"
    )
    assert sorted(pairs_df.collect()) == [(1, 2), (4, 5), (6, 7)]


def test_prefix_collision_rate_at_threshold_matches_expected_probability():
    rng = np.random.default_rng(1)
    config = LSHForestConfig()
    collisions = []
    for size in rng.choice([10, 50, 500], 2_000):
        union = rng.integers(-(2**63), 2**63, size)
        left, right = (
            config.signature(hashes)
            for hashes in (union[size // 10 :], union[: -size // 10])
        )
        matches = (
            np.frombuffer(left, np.uint16) == np.frombuffer(right, np.uint16)
        ).reshape(config.trees, -1)
        collisions.append(matches[:, : config.min_depth].all(axis=1))
    assert np.mean(collisions) == pytest.approx(0.8**config.min_depth, abs=0.01)
    assert np.any(collisions, axis=1).all() and config.miss_probability(0.8) < 1e-5


def test_empty_input(spark):
    assert records(forest.drop_near_copies(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in run_duckdb_query("FROM documents", sample_folder).to_pylist()
    ]
    groups_df = queries.minhash_groups(spark, sample_folder)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        (*row, row[0] == row[2]) for row in expected_groups(rows, 4)
    )
