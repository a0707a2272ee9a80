"""The steps that run as NumPy inside tasks, each on a bounded share of the rows."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get this module's code with their closure, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, steps: int, seed: Sequence[int]
) -> np.ndarray:
    """Up to k centres for a sample of distinct points, given as complex numbers: drawn by k-means++, then settled."""
    random = np.random.default_rng(seed)
    chosen = []
    gaps = np.ones(len(points))
    for _ in range(min(k, len(points))):
        odds = weights * np.clip(gaps, 1e-100, 1e100) ** 2
        odds[chosen] = 0
        chosen.append(random.choice(len(points), p=odds / odds.sum()))
        gaps = np.abs(points[:, None] - points[chosen]).min(axis=1)
    centres = points[chosen]
    for _ in range(steps if len(points) > k else 0):
        shares = np.eye(k)[np.abs(points[:, None] - centres).argmin(axis=1)].T * weights
        mass = shares.sum(axis=1)
        centres, before = (
            np.divide(
                (shares * points).sum(axis=1), mass, out=centres.copy(), where=mass > 0
            ),
            centres,
        )
        if np.array_equal(centres, before):
            break
    return centres


def point_blocks(
    rows: Iterable[Sequence], size: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Rows of a network and some numbers as blocks of one network each, with a line for each of the numbers."""
    for network, own in groupby(rows, lambda row: row[0]):
        while block := [row[1:] for row in islice(own, size)]:
            yield network, np.array(block, float).T.copy()


def centre_totals(
    blocks: Iterable[tuple], centres: Mapping[tuple, Mapping[int, np.ndarray]]
) -> Iterable[tuple]:
    """For each network and start, the sums of the amounts of the points that are nearest to each centre."""
    totals = {}
    for network, (lon, la, *amounts) in blocks:
        for start, own in centres.get(network, {}).items():
            nearest = (
                (lon - own.real[:, None]) ** 2 + (la - own.imag[:, None]) ** 2
            ).argmin(axis=0)
            sums = np.array(
                [np.bincount(nearest, amount, len(own)) for amount in amounts]
            )
            totals[network, start] = totals.get((network, start), 0) + sums
    return totals.items()


def sweep_cells(
    batches: Iterable[pa.RecordBatch], layer: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Settle the gaps of one sorted partition, a wave at a time; see ``cascade`` for the meaning of the rows."""
    if not (batches := list(batches)):
        return
    terms = pa.Table.from_batches(batches)
    keys = [terms[name].to_numpy() for name in layer]
    layers = np.cumsum([0, *np.any([key[1:] != key[:-1] for key in keys], axis=0)])
    grids, ranks = np.unique(
        [terms["grid"], terms["upstream"].fill_null(0)], return_inverse=True
    )
    own, wanted = layers * len(grids) + ranks.reshape(2, -1)
    cells, first_rows, cell_of = np.unique(own, return_index=True, return_inverse=True)

    waits = np.array(terms["upstream"].is_valid())
    total, values, pending = (
        np.bincount(cell_of, amount)
        for amount in (terms["total"], terms["values"], waits)
    )
    source = np.searchsorted(cells, wanted)
    links = np.flatnonzero(waits & (cells.take(source, mode="clip") == wanted))
    links = links[np.argsort(source[links], kind="stable")]
    bounds = np.searchsorted(source[links], np.arange(len(cells) + 1))
    ready = np.flatnonzero(pending == 0)
    while len(ready):
        counts = bounds[ready + 1] - bounds[ready]
        passed = links[
            np.repeat(bounds[ready + 1] - counts.cumsum(), counts)
            + np.arange(counts.sum())
        ]
        giver, taker = source[passed], cell_of[passed]
        np.add.at(total, taker, total[giver] / np.maximum(values[giver], 1))
        np.add.at(values, taker, values[giver] > 0)
        np.subtract.at(pending, taker, 1)
        waits[passed] = False
        ready = np.unique(taker[pending[taker] == 0])

    names = {name: terms[name].take(first_rows) for name in (*layer, "grid")}
    sums = {
        "upstream": pa.nulls(len(cells), pa.int64()),
        "total": total,
        "values": values.astype(np.int64),
    }
    yield from pa.table({**names, **sums, "settled": pending == 0}).to_batches()
    yield from terms.append_column("settled", pa.array(~waits)).filter(
        waits
    ).to_batches()
