"""Executor-side routines for boosted trees: route blocks of rows through trees and aggregate them by node and bin.

Histogram cells are complex numbers, so one addition updates both the residual sum (real) and the row count (imag).
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The highest possible bin index. A split at this threshold sends all rows to the left child.
LAST_BIN = 2**16 - 1
PACKED_BIN_DTYPE = "<u2"
MIN_ROWS_PER_COMBINATION = 8
# Trees are aggregated in smaller groups when their possible or observed node combinations exceed these limits.
MAX_POSSIBLE_COHORTS = 2**15
MAX_COHORTS = 1024
SCORING_BATCH_TREES = 8


class Tree(NamedTuple):
    """A tree stored as per-level (feature, threshold) splits and leaf values. Bins <= the threshold go left."""

    label: int
    levels: list[list[list[int]]]
    leaves: list[float]


def bin_matrix(vectors: pa.Array, bins: int) -> np.ndarray:
    """Convert bin indices, stored as arrays or packed binary, to a matrix of shape (features, rows)."""
    if isinstance(vectors, pa.BinaryArray | pa.LargeBinaryArray):
        indices = np.frombuffer(
            pa.concat_arrays([vectors]).buffers()[2], PACKED_BIN_DTYPE
        ).reshape(len(vectors), -1)
    else:
        indices = (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        )
    matrix = indices.astype(np.min_scalar_type(bins - 1))
    if matrix.max() >= bins or not np.array_equal(matrix, indices):
        raise ValueError(f"features must be bin numbers from 0 to {bins - 1}")
    return np.ascontiguousarray(matrix.T)


def blocks(
    batches: Iterable[pa.RecordBatch], bins: int, rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bin matrix, labels) blocks of about ``rows`` rows from batches with columns (features, *labels)."""
    matrices, labels, buffered_rows = [], [], 0
    for batch in filter(len, batches):
        matrices.append(bin_matrix(batch[0], bins))
        labels.append(
            np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
            )
        )
        if (buffered_rows := buffered_rows + len(batch)) >= rows:
            yield np.hstack(matrices), np.hstack(labels)
            matrices, labels, buffered_rows = [], [], 0
    if buffered_rows:
        yield np.hstack(matrices), np.hstack(labels)


def bundle_features(
    matrix: np.ndarray, feature_groups: Sequence[Sequence[int]]
) -> list[tuple]:
    """Dictionary-encode the matrix as ``(features, combinations, codes)`` bundles.

    A group with few distinct value combinations becomes one bundle, costing one addition per row instead of one per
    feature. Every other feature stays separate and uses its bins as codes. Bundling does not change the totals.
    """
    bundles, unbundled = [], set(range(len(matrix)))
    for group in map(list, feature_groups):
        rows = np.ascontiguousarray(matrix[group].T)
        _, unique_indices, codes = np.unique(
            rows.view(f"V{rows[0].nbytes}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        if len(unique_indices) * MIN_ROWS_PER_COMBINATION <= len(rows):
            bundles.append(
                (
                    group,
                    rows[unique_indices].T.copy(),
                    codes.astype(np.min_scalar_type(len(unique_indices))),
                )
            )
            unbundled -= set(group)
    return bundles + [
        ([feature], None, matrix[feature]) for feature in sorted(unbundled)
    ]


def unbundle_features(bundles: Sequence[tuple]) -> dict[int, np.ndarray]:
    """Decode bundles into the bin indices of each feature."""
    feature_bins = {}
    for features, combinations, codes in bundles:
        feature_bins.update(
            zip(
                features,
                [codes] if combinations is None else combinations.take(codes, axis=1),
            )
        )
    return feature_bins


def make_router(feature_bins: Sequence[np.ndarray]) -> Callable[[Tree], np.ndarray]:
    """Build a function that returns each row's node index below a tree's last level, numbered from the left.

    Row sets are stored as bitmasks, and splits shared by several trees are evaluated once. Traversal is depth-first,
    so the few active masks stay in the CPU cache.
    """
    row_count = len(feature_bins[0])
    root_mask = np.packbits(np.ones(row_count, bool))
    buffer = np.empty(row_count, bool)

    @cache
    def get_right_mask(feature: int, threshold: int) -> np.ndarray:
        return np.packbits(np.greater(feature_bins[feature], threshold, out=buffer))

    def route(tree: Tree) -> np.ndarray:
        right_masks = [np.zeros_like(root_mask) for _ in tree.levels]
        stack = [(0, 0, root_mask)] if tree.levels else []
        while stack:
            level, node, node_mask = stack.pop()
            right_mask = node_mask & get_right_mask(*tree.levels[level][node])
            right_masks[level] |= right_mask
            if level + 1 < len(tree.levels):
                stack += (level + 1, 2 * node, node_mask ^ right_mask), (
                    level + 1,
                    2 * node + 1,
                    right_mask,
                )
        nodes = np.zeros(row_count, np.min_scalar_type(2 ** len(tree.levels) - 1))
        for level_mask in right_masks:
            nodes += nodes
            nodes += np.unpackbits(level_mask, count=row_count)
        return nodes

    return route


def make_scorer(trees: Sequence[Tree]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that sums the leaf values of finished, equal-depth trees for each row of a bin matrix.

    Rows are routed as in ``make_router``, but several trees at a time to reduce call overhead on small inputs.
    """
    all_splits = [split for tree in trees for level in tree.levels for split in level]
    splits, split_ids = np.unique(all_splits, axis=0, return_inverse=True)
    split_ids, leaves = split_ids.reshape(len(trees), -1), np.array(
        [tree.leaves for tree in trees]
    )

    def score(matrix: np.ndarray) -> np.ndarray:
        row_count = matrix.shape[1]
        split_masks = np.array(
            [
                np.packbits(matrix[feature] > threshold)
                for feature, threshold in splits.tolist()
            ]
        )
        scores = np.zeros(row_count)
        for start in range(0, len(split_ids), SCORING_BATCH_TREES):
            batch = split_ids[start : start + SCORING_BATCH_TREES]
            nodes = np.zeros(
                (len(batch), row_count), np.min_scalar_type(batch.shape[1])
            )
            node_masks = np.full((len(batch), 1, split_masks.shape[1]), 0xFF, np.uint8)
            while (node_count := node_masks.shape[1]) < leaves.shape[1]:
                right_masks = (
                    node_masks
                    & split_masks[batch[:, node_count - 1 : 2 * node_count - 1]]
                )
                node_masks = np.stack(
                    [node_masks ^ right_masks, right_masks], axis=2
                ).reshape(len(batch), 2 * node_count, -1)
                nodes += nodes + np.unpackbits(
                    np.bitwise_or.reduce(right_masks, axis=1), axis=1, count=row_count
                )
            for leaf_values, leaf_indices in zip(leaves[start:], nodes):
                scores += leaf_values.take(leaf_indices)
        return scores

    return score


def residuals_after(
    route: Callable[[Tree], np.ndarray], residuals: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    """Return each label's residuals after subtracting the predictions of ``trees``."""
    residuals = residuals.copy()
    nodes = np.empty(residuals.shape[1], np.intp)
    predictions = np.empty(residuals.shape[1])
    for tree in trees:
        nodes[:] = route(tree)
        # Node indices are always in range, and clipping is faster than bounds checking.
        residuals[tree.label] -= np.array(tree.leaves, float).take(
            nodes, out=predictions, mode="clip"
        )
    return residuals


def totals(
    parts: Iterable[tuple], finished: Sequence[Tree], growing: Sequence[Tree], bins: int
) -> Iterator[tuple]:
    """Yield one (feature, node, bin) histogram for a partition's blocks, over the growing trees' open nodes in order.

    The result is in the sparse format that ``merge_histograms`` takes. ``finished`` trees have not yet been subtracted
    from the residuals. Rows that share a node in every growing tree of a label form a cohort. Each row is added once,
    to its cohort, regardless of the number of growing trees, and node totals are summed from the cohorts.
    """
    node_labels = np.repeat(
        [tree.label for tree in growing], list(map(_open_node_count, growing))
    )
    histogram = None
    for bundles, residuals in parts:
        feature_bins = unbundle_features(bundles)
        route = make_router(feature_bins)
        if histogram is None:
            histogram = np.zeros((len(feature_bins), len(node_labels), bins), complex)
        for label, label_residuals in enumerate(
            residuals_after(route, residuals, finished)
        ):
            assignments = [
                (route(tree), _open_node_count(tree))
                for tree in growing
                if tree.label == label
            ]
            group_histograms = [
                _node_totals(
                    bundles, feature_bins, *cohorts, label_residuals + 1j, bins
                )
                for cohorts in _cohorts(assignments)
            ]
            histogram[:, node_labels == label] += np.concatenate(
                group_histograms, axis=1
            )
    if histogram is not None:
        yield _to_sparse(histogram)


def merged(one: tuple, other: tuple) -> tuple:
    """Sum two sparse histograms from ``totals`` into one sparse histogram."""
    return _to_sparse(merge_histograms([one, other]))


def merge_histograms(parts: Sequence[tuple]) -> np.ndarray:
    """Sum sparse histograms from ``totals`` into a dense histogram."""
    shape = parts[0][0]
    all_sums, all_counts = np.zeros((2, math.prod(shape)))
    for _, non_empty_mask, sums, counts in parts:
        cell_indices = np.flatnonzero(np.unpackbits(non_empty_mask).view(bool))
        np.add.at(all_sums, cell_indices, sums.astype(float))
        np.add.at(all_counts, cell_indices, counts.astype(float))
    return np.stack([all_sums, all_counts], axis=1).view(complex).reshape(shape)


def _to_sparse(histogram: np.ndarray) -> tuple:
    """Encode a histogram as its shape, a bitmask of non-empty cells, and those cells' sums and row counts."""
    non_empty_mask = histogram.imag > 0
    values = histogram.take(np.flatnonzero(non_empty_mask))
    counts = values.imag.astype(np.min_scalar_type(int(values.imag.max(initial=0))))
    return histogram.shape, np.packbits(non_empty_mask), values.real.copy(), counts


def _open_node_count(tree: Tree) -> int:
    return 2 ** len(tree.levels)


def _cohorts(
    assignments: Sequence[tuple[np.ndarray, int]],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute per-row cohort ids and a node-by-cohort membership matrix from each tree's (row nodes, node count).

    Trees that produce too many cohorts are split recursively into groups, with one result pair per group.
    """
    shape = [count for _, count in assignments]
    if (key_count := math.prod(shape)) <= MAX_POSSIBLE_COHORTS or len(assignments) == 1:
        keys = np.zeros(len(assignments[0][0]), np.min_scalar_type(key_count))
        for nodes, count in assignments:
            keys = keys * count + nodes
        keys = keys.astype(np.intp)
        seen = np.zeros(key_count, bool)
        seen[keys] = True
        if seen.sum() <= MAX_COHORTS or len(assignments) == 1:
            cohort_nodes = np.unravel_index(np.flatnonzero(seen), shape)
            membership = np.vstack(
                [
                    nodes == np.arange(count)[:, None]
                    for nodes, count in zip(cohort_nodes, shape)
                ]
            )
            return [
                (
                    (seen.cumsum() - seen)
                    .astype(np.min_scalar_type(key_count))
                    .take(keys),
                    membership.astype(float),
                )
            ]
    return _cohorts(assignments[: len(assignments) // 2]) + _cohorts(
        assignments[len(assignments) // 2 :]
    )


def _node_totals(
    bundles: Sequence[tuple],
    feature_bins: dict[int, np.ndarray],
    cohort_ids: np.ndarray,
    membership: np.ndarray,
    row_stats: np.ndarray,
    bins: int,
) -> np.ndarray:
    node_count, cohort_count = membership.shape
    histogram = np.zeros((len(feature_bins), node_count, bins), complex)
    cell_indices = np.empty(len(cohort_ids), np.intp)

    @cache
    def get_cohort_offsets(width: int) -> np.ndarray:
        return cohort_ids.astype(np.min_scalar_type(cohort_count * width)) * width

    def aggregate_by_node(codes: np.ndarray, width: int) -> np.ndarray:
        cohort_totals = np.zeros((cohort_count, width), complex)
        cell_indices[:] = get_cohort_offsets(width) + codes
        np.add.at(cohort_totals.reshape(-1), cell_indices, row_stats)
        return (membership @ cohort_totals.view(float)).view(complex)

    for features, combinations, codes in bundles:
        # When a bundle has more cells than there are rows, aggregating each feature separately is cheaper.
        if combinations is None or cohort_count * combinations.shape[1] > len(
            cohort_ids
        ):
            histogram[features] = [
                aggregate_by_node(feature_bins[feature], bins) for feature in features
            ]
            continue
        joint_histogram = aggregate_by_node(codes, combinations.shape[1])
        node, code = np.nonzero(joint_histogram.imag)
        sums = joint_histogram[node, code]
        for feature, flat_indices in zip(
            features, node * bins + combinations.take(code, axis=1)
        ):
            np.add.at(histogram[feature].reshape(-1), flat_indices, sums)
    return histogram
