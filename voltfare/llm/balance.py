"""Shard load balancing. Operates on a bounded number of aggregates per shard, never on the documents themselves."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class NodeGroup(NamedTuple):
    """A group of connected nodes: its size in bytes, its root node ID, and the size and ID of each large node."""

    size: int
    root: int
    bulky: tuple[tuple[int, int], ...] = ()

    @property
    def divisible(self) -> bool:
        """Whether the group has more than one node and can be split."""
        return all(size < self.size for size, _ in self.bulky)


class ShardAssignment(NamedTuple):
    """Shard assignments for whole ``groups`` (by root) and individual ``nodes``, and the resulting bytes per shard."""

    groups: dict[int, int]
    nodes: dict[int, int]
    loads: np.ndarray


@dataclass(frozen=True)
class ShardBalancer:
    """Balances shards to ``share`` bytes, within relative tolerance ``slack``.

    ``to_come`` is the number of unassigned bytes that can later be placed on any shard.
    """

    share: float
    slack: float
    to_come: int = 0

    def pack(
        self, groups: Sequence[NodeGroup], loads: np.ndarray, total_bytes: int
    ) -> ShardAssignment:
        """Assign groups, largest first, to the least-loaded shard, starting from ``loads``.

        The groups count towards ``total_bytes``, and the remainder can go to any shard. A group is split if it would
        exceed its shard's capacity. The smallest groups are also split as needed to avoid underfilled shards.
        """

        def projected_min_load(assignment: ShardAssignment) -> float:
            return compute_fill_level(
                assignment.loads, loads.sum() + total_bytes + self.to_come
            )

        splittable = sorted(group for group in groups if group.divisible)
        lower_bound = (1 - self.slack) * projected_min_load(
            self._greedy(groups, set(splittable), loads)
        )
        split_count = 0
        while (
            projected_min_load(
                assignment := self._greedy(groups, set(splittable[:split_count]), loads)
            )
            < lower_bound
        ):
            split_count += 1 + split_count // 4
        return assignment

    def quotas(
        self, demand: np.ndarray, loads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each shard's inbound and outbound move queue cutoffs, given ``demand[to, from, step]`` in bytes.

        Shards may drop below their lower bound as long as the unassigned bytes can cover their combined deficit.
        """
        headroom = np.maximum((1 + self.slack) * self.share - loads, 0)
        lower_bound = (1 - self.slack) * self.share
        deficit = np.maximum(lower_bound - loads, 0).sum()
        cutoffs = compute_move_quotas(demand, headroom, spare=loads)
        moved = moved_bytes(demand, *cutoffs)
        if np.maximum(
            lower_bound - loads - moved.sum(axis=1) + moved.sum(axis=0), 0
        ).sum() <= max(self.to_come, deficit):
            return cutoffs
        return compute_move_quotas(
            demand,
            headroom,
            np.maximum(loads - lower_bound, 0)
            + max(self.to_come - deficit, 0) / len(loads),
        )

    def _greedy(
        self,
        groups: Sequence[NodeGroup],
        groups_to_split: set[NodeGroup],
        loads: np.ndarray,
    ) -> ShardAssignment:
        assignment = ShardAssignment({}, {}, loads.copy())
        heap = sorted((-group.size, True, group.root, group) for group in groups)
        while heap:
            negative_size, is_group, item_id, group = heapq.heappop(heap)
            shard = int(assignment.loads.argmin())
            exceeds_capacity = (
                assignment.loads[shard] - negative_size > (1 + self.slack) * self.share
            )
            if is_group and (exceeds_capacity or group in groups_to_split):
                for size, node in group.bulky:
                    heapq.heappush(heap, (-size, False, node, group))
            else:
                (assignment.groups if is_group else assignment.nodes)[item_id] = shard
                assignment.loads[shard] -= negative_size
        return assignment


def compute_fill_level(loads: np.ndarray, total_bytes: float) -> float:
    """Return the water-filling level: the size the least-loaded shards reach when all loads sum to ``total_bytes``."""
    return (
        (total_bytes - loads.sum() + np.sort(loads).cumsum())
        / np.arange(1, len(loads) + 1)
    ).min()


def compute_move_quotas(
    demand: np.ndarray, headroom: np.ndarray, spare: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute quotas that cap each shard's net gain at ``headroom`` bytes and its net loss at ``spare`` bytes.

    Start by allowing all moves, then tighten the quotas of shards that exceed a limit until none does. This still
    allows swaps between full shards.
    """
    cumulative_demand = np.pad(demand.cumsum(axis=2), ((0, 0), (0, 0), (1, 0)))
    inbound_quota = outbound_quota = np.full(len(headroom), demand.shape[2])
    while True:
        moved = moved_bytes(demand, inbound_quota, outbound_quota)
        cumulative_moved = np.minimum(cumulative_demand, moved[:, :, None])
        max_inbound = (
            cumulative_moved.sum(axis=1) <= (headroom + moved.sum(axis=0))[:, None]
        ).sum(axis=1) - 1
        max_outbound = (
            cumulative_moved.sum(axis=0) <= (spare + moved.sum(axis=1))[:, None]
        ).sum(axis=1) - 1
        if (max_inbound >= inbound_quota).all() and (
            max_outbound >= outbound_quota
        ).all():
            return inbound_quota, outbound_quota
        inbound_quota = np.minimum(inbound_quota, max_inbound)
        outbound_quota = np.minimum(outbound_quota, max_outbound)


def moved_bytes(
    demand: np.ndarray, inbound_quota: np.ndarray, outbound_quota: np.ndarray
) -> np.ndarray:
    """Return the bytes moved between each pair of shards under the given quotas, indexed by ``[to, from]``."""
    return (
        demand
        * (
            np.arange(demand.shape[2])
            < np.minimum.outer(inbound_quota, outbound_quota)[:, :, None]
        )
    ).sum(axis=2)
