"""Compare boosting histograms and scoring with a reference tree traversal, using synthetic rows and trees."""

import pickle
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pytest

from voltfare.operators import histograms
from voltfare.operators.histograms import LAST_BIN, Tree

BINS, FEATURES, ROWS = 4, 5, 3001
MATRIX = np.random.default_rng(0).integers(0, BINS, (FEATURES, ROWS), np.uint8)
RESIDUALS = np.random.default_rng(1).integers(-99, 99, (2, ROWS)).astype(float)


def random_tree(seed, depth, label=0, finished=False):
    rng = np.random.default_rng(seed)
    split_bins = [*range(BINS - 1), LAST_BIN]
    levels = [
        [
            [int(rng.integers(FEATURES)), int(rng.choice(split_bins))]
            for _ in range(2**level)
        ]
        for level in range(depth)
    ]
    return Tree(
        label,
        levels,
        (rng.integers(-99, 99, 2**depth) / 8).tolist() if finished else [],
    )


def traverse_tree(tree):
    nodes = np.zeros(ROWS, int)
    for level in map(np.array, tree.levels):
        nodes = 2 * nodes + (MATRIX[level[nodes, 0], np.arange(ROWS)] > level[nodes, 1])
    return nodes


@pytest.mark.parametrize("depths", [[0], [8, 0], [5, 4, 3, 2, 1, 0], [9, 8, 7, 6]])
@pytest.mark.parametrize("most_cohorts", [3, 1024])
def test_batched_histograms_match_per_tree_histograms(
    monkeypatch, depths, most_cohorts
):
    monkeypatch.setattr(histograms, "MAX_COHORTS", most_cohorts)
    growing_trees = [
        random_tree([depth, label], depth, label)
        for depth in depths
        for label in (0, 1)
    ]
    finished_tree = random_tree(7, 3, label=1, finished=True)
    halves = (slice(0, 1500), slice(1500, None))
    partitions = [
        (histograms.bundle_features(MATRIX[:, half], [[1, 3, 4]]), RESIDUALS[:, half])
        for half in halves
    ]

    residuals = [
        RESIDUALS[0],
        RESIDUALS[1] - np.take(finished_tree.leaves, traverse_tree(finished_tree)),
    ]
    expected = []
    for tree in growing_trees:
        expected.append(np.zeros((FEATURES, 2 ** len(tree.levels), BINS), complex))
        for histogram, feature_bins in zip(expected[-1], MATRIX):
            np.add.at(
                histogram,
                (traverse_tree(tree), feature_bins),
                residuals[tree.label] + 1j,
            )
    totals = histograms.merge_histograms(
        list(histograms.totals(partitions, [finished_tree], growing_trees, BINS))
    )
    np.testing.assert_array_equal(totals, np.concatenate(expected, axis=1))


def test_rows_are_accumulated_once_per_feature_regardless_of_tree_count(monkeypatch):
    growing_trees = [random_tree(depth, depth) for depth in (4, 3, 2, 1, 0)]
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    next(
        histograms.totals(
            [(histograms.bundle_features(MATRIX, []), RESIDUALS[:1])],
            [],
            growing_trees,
            BINS,
        )
    )
    assert (
        sum(len(call.args[1]) for call in add_spy.at.call_args_list) == FEATURES * ROWS
    )


@pytest.mark.parametrize(("count", "depth"), [(1, 1), (20, 6), (9, 8), (9, 9)])
def test_scorer_batches_trees_and_sums_leaf_values(monkeypatch, count, depth):
    trees = [random_tree(seed, depth, finished=True) for seed in range(count)]
    expected = sum(np.take(tree.leaves, traverse_tree(tree)) for tree in trees)
    monkeypatch.setattr(np, "unpackbits", unpackbits_spy := Mock(wraps=np.unpackbits))
    np.testing.assert_array_equal(histograms.make_scorer(trees)(MATRIX), expected)
    assert unpackbits_spy.call_count <= depth * (1 + count // 4)


def test_histograms_serialize_compactly_and_merge_without_count_overflow():
    (packed,) = histograms.totals(
        [(histograms.bundle_features(MATRIX, []), RESIDUALS[:1])],
        [],
        [random_tree(3, 8)],
        64,
    )
    dense = histograms.merge_histograms([packed])
    assert (
        len(pickle.dumps(packed)) < 12 * np.count_nonzero(dense) + dense.size / 8 + 1000
    )
    for _ in range(30):
        packed = histograms.merged(packed, packed)
    np.testing.assert_array_equal(histograms.merge_histograms([packed]), 2**30 * dense)


def test_router_peak_memory_is_bounded_by_one_tree_path():
    tree = random_tree(5, 8)
    matrix = np.tile(MATRIX, 50)
    route = histograms.make_router(matrix)
    tracemalloc.start()
    try:
        nodes = route(tree)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(nodes, np.tile(traverse_tree(tree), 50))
    assert peak_bytes < 10 * len(nodes)
