"""Check random forest optimizations against naive traversal and counting, using synthetic loans."""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom.models import explanation, forest, growing, routing
from loanloom.models.trees import LEAF, Bins, Tree
from tests.rows import make_df, make_loan

FEATURES = ("f0", "f1", "f2", "f3", "f4")
NUM_BINS = 6
BINS = Bins([[0.5, 1.5, 2.5, 3.5, 4.5]] * len(FEATURES), [NUM_BINS] * len(FEATURES))
LOANS = np.random.default_rng(1).integers(
    NUM_BINS, size=(501, len(FEATURES)), dtype=np.uint8
)


def _make_random_tree(depth, categorical=False):
    """Build a random tree in which some branches end before the maximum depth."""
    rng = np.random.default_rng(depth)
    levels, slots, sides = [0], [], []
    for level in levels:
        should_split = level < depth and (level < 2 or rng.random() < 0.85)
        slots.append(rng.integers(len(FEATURES)) if should_split else LEAF)
        if should_split:
            goes_right = np.arange(NUM_BINS) >= rng.integers(1, NUM_BINS)
            sides.extend(rng.permutation(goes_right) if categorical else goes_right)
            levels.extend([level + 1] * 2)
    slots = np.int16(slots)
    weights = rng.random((len(levels), 2))
    return Tree(
        np.int8(levels),
        weights,
        slots,
        np.int32(NUM_BINS * (slots != LEAF)),
        np.array(sides, bool),
    )


TREES = [
    _make_random_tree(depth, categorical)
    for depth in (0, 1, 2, 3, 8, 11)
    for categorical in (False, True)
]


def _path(tree, bins):
    path = [0]
    while tree.slots[node := path[-1]] != LEAF:
        goes_right = tree.sides[tree.spans[:node].sum() + bins[tree.slots[node]]]
        path.append(2 * np.count_nonzero(tree.slots[:node] != LEAF) + 1 + goes_right)
    return path


@pytest.mark.parametrize("size", [0, 1, len(LOANS)])
def test_routing_matches_naive_traversal(size):
    actual = [
        leaves.tolist() for leaves in routing.TreeRouter(TREES).leaves(LOANS[:size].T)
    ]
    assert actual == [
        [_path(tree, bins)[-1] for bins in LOANS[:size]] for tree in TREES
    ]


def test_split_conditions_are_deduplicated_across_trees():
    split_results = routing.TreeRouter([_make_random_tree(8)] * 50)._answers(LOANS.T)
    assert len(split_results) <= 1 + len(FEATURES) * (NUM_BINS - 1)


@pytest.mark.parametrize("paired_counts", [0, growing.PAIRED_COUNTS])
@pytest.mark.parametrize("mixer", [None, 2_654_435_761])
def test_split_histogram_matches_row_by_row_counts(monkeypatch, mixer, paired_counts):
    monkeypatch.setattr(growing, "PAIRED_COUNTS", paired_counts)
    keys = np.random.default_rng(2).integers(2**32, size=len(LOANS), dtype=np.uint32)
    num_repaid = 400
    for tree in TREES:
        group = next(
            growing._group_splittable_nodes(
                [tree] * 2, tree.depth, BINS, range(len(FEATURES)), 0, 32
            )
        )
        expected = np.zeros((group.candidates.shape[1], len(group.nodes), 2, NUM_BINS))
        for row_idx, (key, bins) in enumerate(zip(keys.tolist(), LOANS)):
            weight = growing._DRAWS[key * mixer % 2**32 >> 16] if mixer else 1
            for node_idx in np.flatnonzero(group.nodes == _path(tree, bins)[-1]):
                expected[
                    range(len(expected)),
                    node_idx,
                    int(row_idx >= num_repaid),
                    bins[group.candidates[node_idx]],
                ] += weight
        router = routing.TreeRouter([tree])
        histogram = growing._SplitHistogram(group, tree, router.exits[0], mixer)
        histogram.add(keys, num_repaid, LOANS.T, next(router.turns(LOANS.T)))
        assert histogram.result().ravel().tolist() == expected.ravel().tolist()


def test_node_groups_are_batched_by_histogram_memory_limit():
    groups = [
        growing._NodeGroup(0, np.arange(num_nodes), np.zeros((num_nodes, 4)), 32)
        for num_nodes in (511, 511, 511, 4000, 511)
    ]
    assert [list(batch) for batch in growing._batch_node_groups(groups, 1)] == [
        [0, 1],
        [2],
        [3],
        [4],
    ]


def _make_model():
    return forest.Forest(
        forest.FeatureEncoder(forest.ForestSpec(FEATURES, len(TREES), 11), {}, None),
        BINS,
        TREES,
    )


def test_effects_are_computed_once_per_tree_and_match_decision_paths(monkeypatch):
    calls, original_effects = [], explanation._effects
    monkeypatch.setattr(
        explanation,
        "_effects",
        lambda tree, width: calls.append(tree) or original_effects(tree, width),
    )
    expected = np.zeros(LOANS.shape)
    for tree in TREES:
        for row_effects, bins in zip(expected, LOANS):
            for node, child in pairwise(_path(tree, bins)):
                row_effects[tree.slots[node]] += (
                    tree.values[child] - tree.values[node]
                ) / len(TREES)
    explainer = explanation._Explainer(_make_model())
    actual = [
        explainer.effects(pa.array(batch.tolist())).to_pylist()
        for batch in np.split(LOANS.astype(float), 3)
    ]
    assert np.vstack(actual) == pytest.approx(expected, abs=1e-14) and calls == TREES


def test_scoring_avoids_per_row_lookups_in_top_levels(spark, monkeypatch):
    udfs = []
    remaining_depths = []
    original_descend = Tree.descend

    def descend_spy(tree, binned, loans, nodes, level):
        remaining_depths.append(tree.depth - level)
        return original_descend(tree, binned, loans, nodes, level)

    monkeypatch.setattr(Tree, "descend", descend_spy)
    monkeypatch.setattr(
        F, "arrow_udf", lambda _: lambda func: udfs.append(func) or F.size
    )
    trees = [_make_random_tree(5), _make_random_tree(10)]
    replace(_make_model(), trees=trees).vote(F.lit(True))
    scores = udfs[0](pa.array([None, *LOANS.astype(float).tolist()])).to_pylist()
    assert scores == [
        None,
        *(
            sum(tree.values[_path(tree, bins)[-1]] for tree in trees) / 2
            for bins in LOANS
        ),
    ]
    assert remaining_depths == [0, 2]


def test_features_are_encoded_without_udf(spark):
    loans = make_df(
        spark, "loans", [make_loan(1, f0=1.5, f1=None, f2=0.0, f3=-2.0, f4=np.inf)]
    )
    encoded = _make_model().encoder.transform(loans.repartition(2))
    np.testing.assert_equal(encoded.first().features, [1.5, np.nan, 0.0, -2.0, np.inf])
    assert "UDF" not in encoded._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("size", [0, 1, 64, 65, 300])
def test_boundary_value_falls_in_lower_bin_for_any_edge_count(size):
    edges = np.arange(float(size)).tolist()
    values = [-np.inf, *np.arange(-1, size + 1, 0.5), np.inf, np.nan]
    binned = Bins([edges], [size + 1]).of(pa.array([[value] for value in values]))
    assert binned.ravel().tolist() == np.searchsorted(edges, values).tolist()


def test_repartition_evenly_balances_small_input_partitions(spark):
    rows = (
        forest._repartition_evenly(spark.range(280, numPartitions=8), 56)
        .select("id", F.spark_partition_id())
        .collect()
    )
    block_ids, partition_ids = zip(*rows)
    assert sorted(block_ids) == list(range(280)) and set(
        np.bincount(partition_ids, minlength=56)
    ) <= {4, 5, 6}


@pytest.mark.parametrize("missing", ["drop", "mean"])
def test_bin_fitting_hashes_each_loan_once(spark, monkeypatch, missing):
    loans = spark.range(50).selectExpr(
        "id AS loan_id", "int(id % 2) AS is_default", "double(id % 3) AS f0"
    )
    plans, original_to_arrow = [], type(loans).toArrow

    def to_arrow_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_to_arrow(df)

    monkeypatch.setattr(type(loans), "toArrow", to_arrow_spy)
    with forest.binned_loans(
        loans, forest.ForestSpec(("f0",), trees=2, depth=1, missing=missing)
    ) as binned:
        assert binned.bins.edges == [[0.5, 1.5]]
    assert [plan.count("xxhash64") for plan in plans] == [1]
