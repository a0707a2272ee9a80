"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all document pairs."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    apply_random_edits,
    generate_text,
    records,
    count_by_columns,
)
from tests.llm.near_copies import brute_force_groups, near_duplicate_rows
from tests.networks import create_df
from voltfare.llm import crowds, jaccard, queries, tiles
from voltfare.llm.shingles import SimilarityConfig

HASHES = st.sets(st.integers(-(2**63), 2**63 - 1), max_size=64)


@pytest.mark.parametrize(("percent", "common"), [(80, 100), (50, 100_000)])
def test_links_and_components_match_brute_force(
    spark, without_broadcasts, monkeypatch, percent, common
):
    monkeypatch.setattr(jaccard, "MAX_COMMON_SHINGLES", common)
    rows = near_duplicate_rows()
    groups_df = jaccard.similarity_groups(
        documents(spark, rows), SimilarityConfig(min_percent=percent), block_sets=6
    )
    actual = groups_df.select(
        "row.doc_id", "n_shingles", "n_links", "component_id"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_groups(rows, percent))


@pytest.mark.parametrize(("percent", "block_sets"), [(80, 2), (50, 4)])
def test_groups_match_brute_force_without_link_counts(
    spark, without_broadcasts, percent, block_sets
):
    rows = near_duplicate_rows()
    similarity = SimilarityConfig(min_percent=percent)
    groups_df = jaccard.similarity_groups(
        documents(spark, rows), similarity, block_sets, count_links=False
    )
    actual = groups_df.select("row.doc_id", "component_id").collect()
    assert "n_links" not in groups_df.columns
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], row[3]) for row in brute_force_groups(rows, percent)
    )


@pytest.fixture
def placed(monkeypatch):
    """Count the rows assigned to tiles, keyed by corpus size."""
    original_compare = jaccard._compare
    counts = Counter()

    def count_and_compare(sets_df, texts_df, similarity, tiled_df):
        counts[texts_df.count()] += tiled_df.count()
        return original_compare(sets_df, texts_df, similarity, tiled_df)

    monkeypatch.setattr(jaccard, "_compare", count_and_compare)
    return counts


def test_large_cluster_link_counts_are_exact_without_tiling_all_pairs(spark, placed):
    base_text = generate_text(1, 100)
    texts = [f"{base_text} page{n % 900}" for n in range(1_000)] + [
        apply_random_edits(base_text, n, 1 + n % 4) for n in range(6)
    ]
    rows = [(n, text, "en", "web") for n, text in enumerate(texts)]
    groups_df = jaccard.similarity_groups(documents(spark, rows), block_sets=10)
    actual = groups_df.select(
        "row.doc_id", "n_shingles", "n_links", "component_id"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_groups(rows))
    # Comparing all block pairs would replicate each of the 900 sets to 90 tiles in every family.
    assert placed[len(rows)] < 10 * 900


def test_near_duplicate_grouping_scales_linearly(spark, placed):
    for num_docs in (300, 1_200):
        docs = documents(
            spark,
            [
                (n, f"{generate_text(1, 100)} page{n}", "en", "web")
                for n in range(num_docs)
            ],
        )
        groups_df = jaccard.similarity_groups(docs, block_sets=20, count_links=False)
        assert groups_df.filter("component_id = 0").count() == num_docs
    assert placed[1_200] < 5 * placed[300]


def test_sparse_cluster_is_connected_in_two_passes(spark, placed):
    rows = [
        (n, apply_random_edits(generate_text(1, 200), n, 3), "en", "web")
        for n in range(900)
    ]
    groups_df = jaccard.similarity_groups(
        documents(spark, rows), block_sets=30, count_links=False
    )
    assert dict(groups_df.select("row.doc_id", "component_id").collect()) == {
        row[0]: row[3] for row in brute_force_groups(rows)
    }
    # Allow three tiles per set for adjacent blocks, plus one pass for unconnected sets. All block pairs would need 30.
    assert placed[len(rows)] < (3 + 2 * crowds.FIRST_BUDGET) * len(rows)


def test_large_families_are_merged_only_if_they_mostly_overlap(spark):
    families = {1: range(20), 2: range(5, 22), 3: range(18, 30), 4: range(3)}
    rows = [
        (family, member) for family, members in families.items() for member in members
    ]
    merged_df = jaccard._merge_large_families(
        create_df(spark, "family bigint, set bigint", rows), block_sets=5
    )
    assert sorted_rows(merged_df) == sorted(
        {(1 if family == 2 else family, member) for family, member in rows}
    )


def test_footer_shingles_are_detected_as_common_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n + 1, 150)} {generate_text(0, 60)}", "en", "web")
            for n in range(120)
        ],
    )
    common_shingles = [
        jaccard._common_shingles(docs.repartition(num_partitions), SimilarityConfig())
        for num_partitions in (1, 60)
    ]
    assert np.array_equal(*common_shingles)
    assert set(SimilarityConfig().shingles(generate_text(0, 60).encode())) <= set(
        common_shingles[0][0]
    )


def test_keeps_one_document_per_group(spark):
    rows = near_duplicate_rows()
    deduplicated_rows = records(jaccard.drop_near_duplicates(documents(spark, rows)))
    expected = {
        row[:2]
        for row, (doc_id, _, _, component_id) in zip(rows, brute_force_groups(rows))
        if doc_id == component_id
    }
    assert count_by_columns(deduplicated_rows, "doc_id", "text") == Counter(expected)


@given(HASHES, HASHES)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(left, right):
    bitmaps = [
        np.frombuffer(tiles.parity_bitmap(np.array(list(hashes), np.int64)), np.uint64)
        for hashes in (left, right)
    ]
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)


def test_empty_input(spark):
    assert records(jaccard.drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in run_duckdb_query("FROM documents", sample_folder).to_pylist()
    ]
    groups_df = queries.near_duplicate_groups(spark, sample_folder)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        (*row[:2], row[3]) for row in brute_force_groups(rows)
    )
