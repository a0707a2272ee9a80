"""Task-local steps of the Jaccard similarity join: bitmap signatures of shingle sets, and comparisons within a tile.

A tile is a bounded table with the columns ``set`` (``size, digest``), ``bitmap``, ``home`` and ``side``. Two of its
sets are compared if at least one belongs to the tile's size band (``home``) and, in a two-sided tile, they are on
opposite sides. If the tile has a ``clique`` column, pairs with the same value are known to match and are skipped.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltfare.llm.crowds import SINGLE_SIDE, local_roots
from voltfare.llm.per_text import run_starts, spans
from voltfare.llm.shingles import SimilarityConfig, digest


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a signature of one to two bits per shingle, in which every shingle flips the bit that it hashes to.

    Shared shingles flip the same bits in both bitmaps, so each differing bit implies a shingle that only one set has.
    The Hamming distance therefore gives an upper bound on the overlap.
    """
    num_bits = 1 << max(6, (len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def centre(voters: pa.Table) -> pa.Table:
    """Return ``crowd, clique, centre`` with the majority shingles of ``voters``. Equal centres share a clique id."""
    majority = _majority_shingles(
        [shingles.values.to_numpy() for shingles in voters["shingles"]]
    )
    return pa.table(
        {
            "crowd": voters["crowd"][:1],
            "clique": [digest(majority)],
            "centre": [majority],
        }
    )


def prefilter_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Keep the rows that have at least one candidate match in the tile after bitmap filtering."""
    pairs = candidate_pairs(tile, similarity)
    return tile.filter(pairs.any(axis=0) | pairs.any(axis=1))


def link_similar_sets(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return ``set, root, links`` for each set with a match in the tile; a connected component shares one root.

    Also requires each set's ``shingles``, its number of ``copies``, and the ``earlier`` candidate groups it belongs to.
    Pairs that share an earlier group were compared there and are skipped, so every link is counted exactly once.
    """
    pairs = candidate_pairs(tile, similarity)
    members_by_group = defaultdict(list)
    for i, groups in enumerate(tile["earlier"].to_pylist()):
        for group in groups:
            members_by_group[group].append(i)
    for members in (
        members for members in members_by_group.values() if len(members) > 1
    ):
        pairs[np.ix_(members, members)] = False
    if pairs.any():
        _verify_pairs(
            pairs,
            [shingles.values.to_numpy() for shingles in tile["shingles"]],
            similarity,
        )

    adjacency = pairs | pairs.T
    link_counts = adjacency @ tile["copies"].to_numpy()
    roots = tile["set"].take(local_roots(adjacency))
    return pa.table({"set": tile["set"], "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return an upper triangular mask of the pairs that belong to the tile and pass the size and bitmap filters."""
    sizes = pc.struct_field(tile["set"], "size").to_numpy().astype(np.int64)
    in_band = tile["home"].to_numpy()
    side = tile["side"].to_numpy()
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    width = min(map(len, bitmaps))
    # XOR-fold to a common width: XORing a bitmap's two halves gives the set's bitmap at half the width.
    folded = np.stack(
        [np.bitwise_xor.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    )

    pairs = np.zeros((len(tile), len(tile)), bool)
    for i in range(len(tile) - 1):
        rest = slice(i + 1, None)
        hamming = np.bitwise_count(folded[rest] ^ folded[i]).sum(axis=1, dtype=np.int64)
        may_match = similarity.holds(
            sizes[rest] + sizes[i], np.maximum(hamming, np.abs(sizes[rest] - sizes[i]))
        )
        pairs[i, rest] = (
            may_match
            & (in_band[rest] | in_band[i])
            & ((side[rest] != side[i]) | (side[i] == SINGLE_SIDE))
        )
    if "clique" in tile.column_names and tile["clique"].null_count < len(tile):
        members = np.flatnonzero(tile["clique"].is_valid())
        cliques = tile["clique"].drop_null().to_numpy()
        pairs[np.ix_(members, members)] &= cliques[:, None] != cliques
    return pairs


def _majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets, in ascending order."""
    all_shingles = np.sort(np.concatenate(sets))
    starts = run_starts(all_shingles)
    return all_shingles[
        starts[2 * np.diff(starts, append=len(all_shingles)) > len(sets)]
    ]


def _verify_pairs(
    pairs: np.ndarray, sets: list[np.ndarray], similarity: SimilarityConfig
) -> None:
    """Clear the pairs below the similarity threshold in place, by intersecting sorted arrays.

    Each set is first reduced to its symmetric difference with the tile's majority shingles. This preserves the
    symmetric difference between any two sets, and keeps the arrays of near-duplicates short.
    """
    majority = _majority_shingles(sets)
    deltas = [np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets]
    sizes = np.array(list(map(len, sets)))
    lengths = np.array(list(map(len, deltas)))
    flat_deltas = np.concatenate(deltas)
    offsets = np.cumsum(lengths) - lengths
    for i in np.flatnonzero(pairs.any(axis=1)):
        delta = deltas[i]
        candidates = np.flatnonzero(pairs[i])
        probes = flat_deltas[spans(offsets[candidates], lengths[candidates])]
        hits = (
            delta.take(np.searchsorted(delta, probes), mode="clip") == probes
            if len(delta)
            else []
        )
        overlap = np.bincount(
            np.repeat(np.arange(len(candidates)), lengths[candidates])[hits],
            minlength=len(candidates),
        )
        pairs[i, candidates] = similarity.holds(
            sizes[i] + sizes[candidates], len(delta) + lengths[candidates] - 2 * overlap
        )
