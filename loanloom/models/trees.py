"""Array-backed decision trees over binned features, for scoring a batch of loans within a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

LEAF = -1
# Up to this many edges, a linear search is faster than a binary search.
LINEAR_SEARCH_MAX_EDGES = 64


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`, which must be in bounds. `wrap` is NumPy's fastest `take` mode."""
    return values.take(indices, mode="wrap")


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute edges for at most `max_bins` roughly equal-frequency bins, as midpoints between adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cumulative_counts = counts.cumsum()
    edge_indices = []
    num_binned = 0
    midranks = cumulative_counts - counts / 2
    # Each bin targets an equal share of the remaining rows, so a frequent value consumes only one bin.
    for remaining_bins in range(max_bins, 1, -1):
        min_index = edge_indices[-1] + 1 if edge_indices else 0
        nearest = (
            np.searchsorted(
                midranks, num_binned + (len(values) - num_binned) / remaining_bins
            )
            - 1
        )
        edge_indices.append(
            min(max(nearest, min_index), len(distinct) - remaining_bins)
        )
        num_binned = cumulative_counts[edge_indices[-1]]
    return midpoints[edge_indices]


@dataclass(frozen=True, eq=False)
class Bins:
    """Per-feature bins. A value equal to one of the `edges` falls in the lower bin; each category has its own bin."""

    edges: Sequence[Sequence[float] | None]
    widths: Sequence[int]

    @classmethod
    def fit(
        cls, vectors: pa.Array, arities: Sequence[int | None], max_bins: int
    ) -> Self:
        columns = vectors.flatten().to_numpy().reshape(-1, len(arities)).T
        edges = [
            None if arity else _compute_bin_edges(column, max_bins).tolist()
            for arity, column in zip(arities, columns)
        ]
        return cls(
            edges,
            [
                arity or len(feature_edges) + 1
                for arity, feature_edges in zip(arities, edges)
            ],
        )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.widths) - 1)

    def only(self, slots: Sequence[int]) -> Self:
        return Bins(
            [self.edges[slot] for slot in slots], [self.widths[slot] for slot in slots]
        )

    def of(self, vectors: pa.Array) -> np.ndarray:
        """Return one row of bin indices per non-null vector, stored in column-major order."""
        features = vectors.flatten().to_numpy().reshape(-1, len(self.widths)).T
        binned = np.empty(features.shape, self.dtype)
        for slot, (edges, values) in enumerate(zip(self.edges, features)):
            if edges is None:
                binned[slot] = values
            elif len(edges) <= LINEAR_SEARCH_MAX_EDGES:
                binned[slot] = len(edges) - (
                    values.copy() <= np.array(edges)[:, None]
                ).sum(axis=0, dtype=np.uint8)
            else:
                binned[slot] = np.searchsorted(edges, values)
        return binned.T


def gini_decrease(
    left: np.ndarray, right: np.ndarray, class_weights: Sequence[float] = (1, 1)
) -> np.ndarray:
    """Compute a split's weighted Gini impurity decrease. Axis 0 of each side is the class: repaid, then default."""
    repaid_weight, default_weight = class_weights
    left_weight, right_weight = (
        repaid_weight * side[0] + default_weight * side[1] for side in (left, right)
    )
    contrast = (left[1] * right[0] - left[0] * right[1]) * (
        repaid_weight * default_weight
    )
    denominator = left_weight * right_weight * (left_weight + right_weight)
    return np.divide(
        2 * contrast**2,
        denominator,
        out=np.zeros(denominator.shape),
        where=denominator > 0,
    )


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored in breadth-first order: the n-th split (1-based) has child nodes 2n - 1 and 2n.

    For each node, `weights` holds the weights of its repaid and defaulted loans, and `slots` its split feature or `LEAF`.
    `spans` is its number of entries in `sides`: one per bin of that feature, true if the bin goes right.
    """

    levels: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    spans: np.ndarray
    sides: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.levels[-1])

    @cached_property
    def values(self) -> np.ndarray:
        """The weighted default rate of each node."""
        return self.weights[:, 1] / self.weights.sum(axis=1)

    @cached_property
    def left(self) -> np.ndarray:
        """The left child index of each node; the right child is at the next index. A leaf points to itself."""
        is_split = self.slots != LEAF
        return np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split)))

    @cached_property
    def _routes(self) -> tuple[np.ndarray, ...]:
        is_split = self.slots != LEAF
        side_offsets = np.where(
            is_split, self.spans.cumsum() - self.spans, len(self.sides)
        )
        # Leaves reuse the root's feature and route every bin left, which loops back to the same leaf.
        slots = np.where(is_split, self.slots, self.slots[0]).astype(np.intp)
        return slots, side_offsets, np.pad(self.sides, (0, self.spans[0]))

    def descend(
        self,
        binned: np.ndarray,
        loan_indices: np.ndarray,
        nodes: np.ndarray,
        start_level: int,
    ) -> np.ndarray:
        """Return the leaf for each of `loan_indices` (columns of `binned`), starting from `nodes` at `start_level`."""
        slots, side_offsets, sides = self._routes
        for _ in range(start_level, self.depth):
            side_indices = take_unchecked(side_offsets, nodes) + take_unchecked(
                binned, take_unchecked(slots * binned.shape[1], nodes) + loan_indices
            )
            nodes = take_unchecked(self.left, nodes) + take_unchecked(
                sides, side_indices
            )
        return nodes

    def pruned(self, max_depth: int) -> Self:
        """Return the tree truncated to `max_depth`, collapsing splits whose leaves all share a majority class."""
        is_split = self.slots != LEAF
        left = 2 * is_split.cumsum() - 1
        majority = self.weights.argmax(axis=1)
        keep_split = np.zeros_like(is_split)
        for level in reversed(range(min(max_depth, self.depth))):
            nodes = np.flatnonzero(is_split & (self.levels == level))
            left_child = left[nodes]
            right_child = left[nodes] + 1
            keep_split[nodes] = (
                keep_split[left_child]
                | keep_split[right_child]
                | (majority[left_child] != majority[right_child])
            )
        keep_node = np.append(True, keep_split[is_split].repeat(2))
        slots = np.where(keep_split, self.slots, LEAF)[keep_node]
        spans = (self.spans * keep_split)[keep_node]
        return Tree(
            self.levels[keep_node],
            self.weights[keep_node],
            slots,
            spans,
            self.sides[keep_split.repeat(self.spans)],
        )

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of the total Gini impurity decrease, or all zeros if the tree has no splits."""
        decreases = gini_decrease(self.weights[1::2].T, self.weights[2::2].T)
        return np.bincount(self.slots[self.slots != LEAF], decreases, num_features) / (
            decreases.sum() or 1
        )
