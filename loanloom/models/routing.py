"""Route a batch of loans through the top levels of multiple trees using bitmasks.

The trees of a forest share a few hundred distinct split conditions. Each is evaluated once per batch into a bitmask
with one bit per loan, and node membership is computed by combining the masks. This is far cheaper than a lookup per
loan and level until a level has too many nodes; the remaining levels are traversed per loan.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from loanloom.models.trees import LEAF, Tree, take_unchecked

# A loan's path through this many levels fits in one byte.
TOP_LEVELS = 8
# A categorical split costs a lookup per loan, so bitmask routing stops at a level with more than this many.
CATEGORY_SPLITS = 4


class _SplitCondition(NamedTuple):
    """The bins of a feature that go right: those >= `cut`, or those flagged in `sides` for a categorical split."""

    slot: int
    sides: bytes
    cut: int


def _make_split_condition(slot: int, sides: bytes) -> _SplitCondition:
    threshold = sides.find(1)
    return (
        _SplitCondition(slot, b"", threshold)
        if threshold == sides.count(0)
        else _SplitCondition(slot, sides, 0)
    )


def _compile_top_levels(
    tree: Tree,
) -> tuple[list[list[_SplitCondition | None]], np.ndarray]:
    """Return the split conditions of each top level and the exit nodes below the last, both indexed by path code.

    Bit n of a path code is set if the path goes right at level n. A leaf has no condition and retains its loans.
    """
    slots = tree.slots.tolist()
    sides = tree.sides.tobytes()
    offsets = [0, *tree.spans.cumsum().tolist()]
    nodes, levels = np.zeros(1, np.intp), []
    for _ in range(min(tree.depth, TOP_LEVELS)):
        conditions = [
            (
                None
                if slots[node] == LEAF
                else _make_split_condition(
                    slots[node], sides[offsets[node] : offsets[node + 1]]
                )
            )
            for node in nodes.tolist()
        ]
        if (
            sum(1 for condition in conditions if condition and condition.sides)
            > CATEGORY_SPLITS
        ):
            break
        levels.append(conditions)
        nodes = np.concatenate(
            [tree.left[nodes], tree.left[nodes] + (tree.slots[nodes] != LEAF)]
        )
    return levels, nodes


class TreeRouter:
    """Routes loans through `trees`. A loan with code `path` in tree n exits the top levels at node `exits[n][path]`.

    A batch is passed as `binned`, with one row per feature and one column per loan.
    """

    def __init__(self, trees: Sequence[Tree]):
        compiled = [_compile_top_levels(tree) for tree in trees]
        conditions = sorted(
            {
                cond
                for levels, _ in compiled
                for level in levels
                for cond in level
                if cond
            }
        )
        condition_ids = {cond: index for index, cond in enumerate([None, *conditions])}
        self.trees = trees
        self.exits = [nodes for _, nodes in compiled]
        self._asked = [
            [np.array([condition_ids[cond] for cond in level]) for level in levels]
            for levels, _ in compiled
        ]
        self._questions = [
            (slot, np.frombuffer(sides, bool), [cond.cut for cond in group])
            for (slot, sides), group in groupby(conditions, lambda cond: cond[:2])
        ]

    def _answers(self, binned: np.ndarray) -> np.ndarray:
        """Evaluate each split condition into a bitmask of the loans that go right. Row 0 is reserved for leaves."""
        masks = [np.packbits(np.zeros((1, binned.shape[1]), bool), axis=1)]
        for slot, sides, thresholds in self._questions:
            values = binned[slot : slot + 1]
            goes_right = (
                take_unchecked(sides, values)
                if len(sides)
                else values >= np.array(thresholds, binned.dtype)[:, None]
            )
            masks.append(np.packbits(goes_right, axis=1))
        return np.concatenate(masks)

    def turns(self, binned: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield one byte per loan encoding its path through the top levels."""
        condition_masks = self._answers(binned)
        node_masks = np.empty((2**TOP_LEVELS, condition_masks.shape[1]), np.uint8)
        bit_weights = np.uint8(2 ** np.arange(TOP_LEVELS))[:, None]
        for levels in self._asked:
            node_masks[0] = 255
            level_masks = np.empty((len(levels), condition_masks.shape[1]), np.uint8)
            for condition_ids, level_mask in zip(levels, level_masks):
                left = node_masks[: len(condition_ids)]
                right = node_masks[len(condition_ids) : 2 * len(condition_ids)]
                condition_masks.take(condition_ids, axis=0, out=right, mode="wrap")
                right &= left
                if condition_ids is not levels[-1]:
                    left ^= right
                np.bitwise_or.reduce(right, out=level_mask)
            path_bits = np.unpackbits(level_masks, axis=1, count=binned.shape[1])
            path_bits *= bit_weights[: len(levels)]
            yield np.bitwise_or.reduce(path_bits)

    def leaves(self, binned: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf index of every loan."""
        binned, loan_indices = np.ascontiguousarray(binned), np.arange(binned.shape[1])
        for tree, exit_nodes, paths in zip(self.trees, self.exits, self.turns(binned)):
            yield tree.descend(
                binned,
                loan_indices,
                take_unchecked(exit_nodes, paths),
                int(tree.levels[exit_nodes].max()),
            )
