"""Grow all trees of a forest together, with one Spark aggregation per level.

The loans are binned once and stored in blocks, at about a byte per feature. For each level, tasks build label
histograms by node, feature and bin; these are shuffled by node group and summed, and only the best split of each
node is collected. No state is kept per loan and tree: bootstrap weights are derived from a hash, and node
assignments from the existing splits. Counts are integers, so the trees do not depend on the partitioning.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from loanloom.models.routing import TreeRouter
from loanloom.models.trees import LEAF, Bins, Tree, gini_decrease, take_unchecked

# Large enough to amortize NumPy's per-call overhead, and small enough to fit in the CPU cache.
BATCHES_PER_BLOCK = 4
# Up to this many nodes, masking whole feature arrays is faster than per-loan lookups.
FEW_NODES = 4
# Two features are counted in one pass with a joint histogram if it needs at most this many counters.
PAIRED_COUNTS = 2**15
_SPLIT_SCHEMA = "parcel int, slots binary, children binary, sides binary"
# Poisson(1) bootstrap weights, indexed by the upper 16 bits of a loan's hash.
_DRAWS = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)
_DRAWN_FROM = int(np.count_nonzero(_DRAWS == 0)) << 16


@dataclass(frozen=True, eq=False)
class _NodeGroup:
    """Splittable `nodes` of one tree that are aggregated together, each with its candidate split features."""

    tree: int
    nodes: np.ndarray
    candidates: np.ndarray
    width: int

    @property
    def paired(self) -> bool:
        return len(self.nodes) * 2 * self.width**2 <= PAIRED_COUNTS

    @property
    def span(self) -> int:
        """Number of counters per node and label in one histogram."""
        return self.width**2 if self.paired else self.width

    @property
    def shape(self) -> tuple[int, int]:
        """Number of histograms and counters per histogram. Loans outside the group go to a trailing dummy node."""
        num_nodes, num_candidates = self.candidates.shape
        return math.ceil(num_candidates / 2) if self.paired else num_candidates, (
            num_nodes + 1
        ) * 2 * self.span


def binned_blocks(examples: DataFrame, bins: Bins) -> DataFrame:
    """Bin rows with a hash `key`, a binary `label` and a `features` array, and pack them into blocks.

    Each block stores its count of `repaid` loans, which are sorted before defaults, and feature-major `bins`.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            (
                rows["key"].to_numpy(),
                rows["label"].to_numpy(),
                bins.of(rows["features"]).T,
            )
            for rows in batches
        )
        for chunk in batched(arrays, BATCHES_PER_BLOCK):
            keys, labels, binned = map(np.hstack, zip(*chunk))
            order = (labels == 1).argsort(kind="stable")
            block = {
                "keys": keys[order].astype(np.uint32).tobytes(),
                "repaid": np.count_nonzero(labels == 0),
                "bins": binned.take(order, axis=1).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])

    return examples.select("key", "label", "features").mapInArrow(
        pack_blocks, "keys binary, repaid bigint, bins binary"
    )


def _make_rng(seed: int, *place: int) -> np.random.Generator:
    return np.random.default_rng(np.random.SeedSequence(seed % 2**64, spawn_key=place))


def _group_splittable_nodes(
    trees: Sequence[Tree],
    level: int,
    bins: Bins,
    slots: Sequence[int],
    seed: int,
    megabytes: int,
) -> Iterator[_NodeGroup]:
    """Group a level's impure nodes. Each samples sqrt(n) of the n features in `slots`; a single tree uses all."""
    num_features = len(slots)
    widths = np.array(bins.widths)
    num_candidates = (
        math.ceil(math.sqrt(num_features)) if len(trees) > 1 else num_features
    )
    max_group_size = max(
        1, megabytes * 2**20 // (num_candidates * int(widths.max()) * 16)
    )
    for tree_id, tree in enumerate(trees):
        nodes = np.flatnonzero((tree.levels == level) & tree.weights.all(axis=1))
        order = (
            _make_rng(seed, tree_id, level).random((len(nodes), num_features)).argsort()
        )
        candidates = np.int16(slots)[np.sort(order[:, :num_candidates])]
        for start in range(0, len(nodes), max_group_size):
            chunk = slice(start, start + max_group_size)
            yield _NodeGroup(
                tree_id,
                nodes[chunk],
                candidates[chunk],
                int(widths[candidates[chunk]].max()),
            )


class _SplitHistogram:
    """Per-task histograms for the node group `parcel`. Without a `hash_multiplier`, bootstrapping is disabled."""

    def __init__(
        self,
        parcel: _NodeGroup,
        tree: Tree,
        exit_nodes: np.ndarray,
        hash_multiplier: int | None,
    ):
        self.parcel = parcel
        self.tree = tree
        self.exits = exit_nodes
        self.mixer = hash_multiplier
        self.top = int(tree.levels[exit_nodes].max())
        self.counts = np.zeros(parcel.shape, np.uint32)
        num_nodes, num_candidates = parcel.candidates.shape
        positions = np.full(len(tree.slots), num_nodes)
        candidates = np.zeros((num_candidates, len(tree.slots)), np.intp)
        positions[parcel.nodes], candidates[:, parcel.nodes] = (
            range(num_nodes),
            parcel.candidates.T,
        )
        # If the top levels cover the whole tree, a loan's path code identifies its node.
        lookup_nodes = exit_nodes if self.top == tree.depth else slice(None)
        self.candidates = np.ascontiguousarray(candidates[:, lookup_nodes])
        self.cells = (positions[lookup_nodes] * 2 * parcel.span).astype(
            np.min_scalar_type(parcel.shape[1])
        )

    def _masked(
        self, binned: np.ndarray, path_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the histogram offset of each loan's node, and the loan's bin for each of that node's candidates."""
        offsets = np.zeros(len(path_codes), self.cells.dtype)
        values = np.zeros((len(self.candidates), len(path_codes)), binned.dtype)
        for path_code, (offset, feature_ids) in enumerate(
            zip(self.cells, self.candidates.T)
        ):
            mask = (path_codes == path_code).view(np.uint8)
            node_bins = binned[feature_ids]
            node_bins *= mask
            values |= node_bins
            offsets += mask * offset
        return offsets, values

    def _looked_up(
        self, binned: np.ndarray, path_codes: np.ndarray, loans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_masked`, but for the row indices in `loans` and at a cost independent of the number of nodes."""
        nodes = take_unchecked(path_codes, loans).astype(np.intp)
        if self.top < self.tree.depth:
            nodes = self.tree.descend(
                binned, loans, take_unchecked(self.exits, nodes), self.top
            )
        values = np.empty((len(self.candidates), len(loans)), binned.dtype)
        flat_indices = np.empty_like(loans)
        for feature_offsets, bin_indices in zip(
            self.candidates * binned.shape[1], values
        ):
            feature_offsets.take(nodes, out=flat_indices, mode="wrap")
            flat_indices += loans
            binned.take(flat_indices, out=bin_indices, mode="wrap")
        return take_unchecked(self.cells, nodes), values

    def add(
        self, keys: np.ndarray, repaid: int, binned: np.ndarray, path_codes: np.ndarray
    ) -> None:
        """Add a block of loans to the histograms, given their `path_codes` through the top levels of the tree."""
        hashes = (
            keys * np.uint32(self.mixer)
            if self.mixer
            else np.full_like(keys, _DRAWN_FROM)
        )
        if self.top == self.tree.depth and len(self.exits) <= FEW_NODES:
            offsets, values = self._masked(binned, path_codes)
        else:
            loans = np.flatnonzero(hashes >= _DRAWN_FROM)
            hashes = take_unchecked(hashes, loans)
            repaid = loans.searchsorted(repaid)
            offsets, values = self._looked_up(binned, path_codes, loans)
        sample_weights = take_unchecked(_DRAWS, hashes >> 16).astype(np.uint32)
        offsets[repaid:] += self.parcel.span
        if self.parcel.paired:
            joint_bins = values[::2] * np.uint16(self.parcel.width)
            joint_bins[: len(values) // 2] += values[1::2]
            values = joint_bins
        for histogram, bin_indices in zip(self.counts, values):
            np.add.at(
                histogram, (offsets + bin_indices).astype(np.intp), sample_weights
            )

    def result(self) -> np.ndarray:
        """Return the counts of sampled loans by candidate, node, label and bin."""
        (num_nodes, num_candidates), num_bins = (
            self.parcel.candidates.shape,
            self.parcel.width,
        )
        counts = self.counts[:, : num_nodes * 2 * self.parcel.span]
        if not self.parcel.paired:
            return counts
        joint_counts = counts.reshape(len(counts), -1, num_bins, num_bins)
        marginal_counts = np.stack(
            [joint_counts.sum(axis, np.uint32) for axis in (3, 2)], axis=1
        )
        return marginal_counts.reshape(2 * len(counts), -1)[:num_candidates]


def _batch_node_groups(groups: Sequence[_NodeGroup], megabytes: int) -> Iterator[range]:
    """Yield ranges of group IDs whose histograms fit in `megabytes` together. An oversized group gets its own batch."""
    start, batch_bytes = 0, 0
    for group_id, group in enumerate(groups):
        group_bytes = 4 * math.prod(group.shape)
        if batch_bytes and batch_bytes + group_bytes > megabytes * 2**20:
            yield range(start, group_id)
            start, batch_bytes = group_id, 0
        batch_bytes += group_bytes
    yield range(start, len(groups))


def _choose_splits(
    counts: np.ndarray, parcel: _NodeGroup, bins: Bins, class_weights: Sequence[float]
) -> dict[str, np.ndarray]:
    """Choose each node's best split from counts by label, node, candidate and bin.

    Categories are sorted by default count, with empty ones last, and then split like numeric bins.
    """
    nodes = np.arange(len(parcel.nodes))
    num_bins = parcel.width
    ranks = np.broadcast_to(np.arange(num_bins), counts.shape[1:]).copy()
    is_categorical = np.array([edges is None for edges in bins.edges])[
        parcel.candidates
    ]
    cat_counts = counts[:, is_categorical]
    order = np.where(cat_counts.any(axis=0), cat_counts[1], np.inf).argsort(
        kind="stable"
    )
    counts[:, is_categorical], ranks[is_categorical] = (
        np.take_along_axis(cat_counts, order[None], -1),
        order.argsort(),
    )
    left = counts.cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = gini_decrease(left, right, class_weights).reshape(len(nodes), -1)
    best, threshold = np.divmod(gains.argmax(axis=1), num_bins)
    feature_ids = np.where(
        gains.max(axis=1) > 0, parcel.candidates[nodes, best], LEAF
    ).astype(np.int16)
    spans = np.where(feature_ids == LEAF, 0, np.take(bins.widths, feature_ids))
    return {
        "slots": feature_ids,
        "children": np.stack(
            [side[:, nodes, best, threshold].T for side in (left, right)], axis=1
        )
        * class_weights,
        "sides": (ranks[nodes, best] > threshold[:, None])[
            np.arange(num_bins) < spans[:, None]
        ],
    }


def _find_best_splits(
    blocks: DataFrame,
    trees: Sequence[Tree],
    groups: Sequence[_NodeGroup],
    bins: Bins,
    seed: int,
    class_weights: Sequence[float],
    megabytes: int,
) -> DataFrame:
    """Aggregate histograms over all loans and return one row per node group with its best splits."""
    multipliers = (
        [2 * int(_make_rng(seed, i).integers(2**31)) + 1 for i in range(len(trees))]
        if len(trees) > 1
        else [None]
    )
    passes = [
        (ids, TreeRouter([trees[groups[i].tree] for i in ids]))
        for ids in _batch_node_groups(groups, megabytes)
    ]

    def unpack_block(
        block: dict[str, bytes | int],
    ) -> tuple[np.ndarray, int, np.ndarray]:
        binned = np.frombuffer(block["bins"], bins.dtype).reshape(len(bins.widths), -1)
        return np.frombuffer(block["keys"], np.uint32), block["repaid"], binned

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_blocks = [
            unpack_block(block) for batch in batches for block in batch.to_pylist()
        ]
        for group_ids, router in passes if partition_blocks else []:
            histograms = [
                _SplitHistogram(
                    groups[group_id],
                    tree,
                    exit_nodes,
                    multipliers[groups[group_id].tree],
                )
                for group_id, tree, exit_nodes in zip(
                    group_ids, router.trees, router.exits
                )
            ]
            # Process each block for all trees while it is still in the CPU cache.
            for keys, repaid, binned in partition_blocks:
                for histogram, path_codes in zip(histograms, router.turns(binned)):
                    histogram.add(keys, repaid, binned, path_codes)
            for group_id, histogram in zip(group_ids, histograms):
                compressed = pa.compress(
                    histogram.result().tobytes(), "zstd", asbytes=True
                )
                yield pa.record_batch(
                    {"parcel": pa.array([group_id], pa.int32()), "counts": [compressed]}
                )

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group = groups[key[0].as_py()]
        total = np.zeros(group.candidates.size * 2 * group.width)
        for batch in batches:
            for compressed in batch["counts"]:
                total += np.frombuffer(
                    pa.decompress(compressed.as_buffer(), 4 * total.size, "zstd"),
                    np.uint32,
                )
        counts = (
            total.reshape(-1, len(group.nodes), 2, group.width)
            .transpose(2, 1, 0, 3)
            .copy()
        )
        splits = {
            name: [array.tobytes()]
            for name, array in _choose_splits(
                counts, group, bins, class_weights
            ).items()
        }
        yield pa.record_batch({"parcel": pa.array(key, pa.int32()), **splits})

    return (
        blocks.mapInArrow(build_histograms, "parcel int, counts binary")
        .groupBy("parcel")
        .applyInArrow(select_splits, _SPLIT_SCHEMA)
    )


def _apply_splits(
    tree: Tree, nodes: np.ndarray, split_rows: Sequence[Row], bins: Bins
) -> Tree:
    """Return the tree with `split_rows` applied to `nodes` and their children appended as new leaves."""
    feature_ids = np.frombuffer(b"".join(row.slots for row in split_rows), np.int16)
    children = np.frombuffer(b"".join(row.children for row in split_rows)).reshape(
        -1, 2, 2
    )
    is_split = feature_ids != LEAF
    padding = (0, 2 * int(is_split.sum()))
    weights = np.concatenate([tree.weights, children[is_split].reshape(-1, 2)])
    slots = np.pad(tree.slots, padding, constant_values=LEAF)
    spans = np.pad(tree.spans, padding)
    weights[nodes], slots[nodes], spans[nodes] = (
        children.sum(axis=1),
        feature_ids,
        np.take(bins.widths, feature_ids) * is_split,
    )
    sides = np.append(
        tree.sides, np.frombuffer(b"".join(row.sides for row in split_rows), bool)
    )
    return Tree(
        np.pad(tree.levels, padding, constant_values=tree.depth + 1),
        weights,
        slots,
        spans,
        sides,
    )


def grow_trees(
    blocks: DataFrame,
    bins: Bins,
    size: int,
    depth: int,
    slots: Sequence[int],
    seed: int,
    class_weights: Sequence[float],
    megabytes: int,
) -> list[Tree]:
    """Train `size` trees on bootstrap samples of the materialized `binned_blocks`; a single tree uses each loan once.

    The trees use the feature indices in `slots`, reindexed in that order. Each task holds its partition's blocks
    and about `megabytes` of histograms at a time. Trees with an empty bootstrap sample cannot predict and are dropped.
    """
    root = Tree(
        np.zeros(1, np.int8),
        np.ones((1, 2)),
        np.int16([LEAF]),
        np.zeros(1, np.int32),
        np.zeros(0, bool),
    )
    trees = [root] * size
    # The first level also computes the root weights, so it must run even at depth 0.
    for level in range(max(depth, 1)):
        groups = list(
            _group_splittable_nodes(trees, level, bins, slots, seed, megabytes)
        )
        if not groups:
            break
        split_rows = sorted(
            _find_best_splits(
                blocks, trees, groups, bins, seed, class_weights, megabytes
            ).collect()
        )
        for tree_id, tree_rows in groupby(
            split_rows, lambda row: groups[row.parcel].tree
        ):
            rows = list(tree_rows)
            nodes = np.concatenate([groups[row.parcel].nodes for row in rows])
            trees[tree_id] = _apply_splits(trees[tree_id], nodes, rows, bins)
    index_map = np.full(len(bins.widths) + 1, LEAF, np.int16)
    index_map[list(slots)] = range(len(slots))
    return [
        replace(tree, slots=index_map[tree.slots]).pruned(depth)
        for tree in trees
        if tree.weights[0].any()
    ]
