"""Decompose a saved forest's scores into per-feature contributions.

A node's value is the default rate of its training sample. Along the decision path from root to leaf,
the change in value at each split is attributed to the split feature. Averaged over the trees, the root
value and the contributions of all features sum to the score.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.forest import Forest
from loanloom.models.routing import TreeRouter
from loanloom.models.trees import LEAF, Tree


def _effects(tree: Tree, features: int) -> np.ndarray:
    """Compute each feature's cumulative contribution along the path from the root to every node."""
    contributions = np.zeros((len(tree.slots), features))
    split_nodes = np.flatnonzero(tree.slots != LEAF)
    for level in range(tree.depth):
        children = np.flatnonzero(tree.levels == level + 1)
        parents = split_nodes[(children - 1) // 2]
        contributions[children] = contributions[parents]
        contributions[children, tree.slots[parents]] += (
            tree.values[children] - tree.values[parents]
        )
    return contributions


class _Explainer:
    """Looks up feature contributions by leaf. A leaf determines its path, so each task sums every path only once."""

    def __init__(self, forest: Forest):
        self.bins = forest.bins
        self.router = TreeRouter(forest.trees)
        self.width = len(forest.spec.features)

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        return [_effects(tree, self.width) for tree in self.router.trees]

    def effects(self, vectors: pa.Array) -> pa.Array:
        """Return the feature contributions for each vector, averaged over the trees."""
        totals = np.zeros((len(vectors), self.width))
        for table, leaves in zip(
            self._tables, self.router.leaves(self.bins.of(vectors).T)
        ):
            totals += table.take(leaves, axis=0)
        means = pa.FixedSizeListArray.from_arrays(
            totals.ravel() / len(self._tables), self.width
        )
        return means.cast(pa.list_(pa.float64()))


def explain_scores(loans: DataFrame, model_path: str) -> DataFrame:
    """Return the usable loans with `score`, `base_score`, `main_reason` and a `<feature>_effect` for each feature.

    `main_reason` is the feature with the largest positive contribution (the first on a tie), or null if there is none.
    """
    forest = Forest.load(loans.sparkSession, model_path)
    features = forest.spec.features
    if forest.spec.categories or forest.spec.missing != "drop":
        raise ValueError("only forests on complete numeric features can be explained")
    explainer = _Explainer(forest)
    base_score = (
        np.mean([tree.values[0] for tree in forest.trees]) if forest.trees else None
    )

    @F.arrow_udf("array<double>")
    def compute_contributions(batch: pa.Array) -> pa.Array:
        return explainer.effects(batch)

    scored_df = forest.score(loans.filter(forest.spec.can_use()))
    contributions = F.col("_effects")
    max_contribution = F.array_max("_effects")
    top_feature = F.element_at(
        F.lit(list(features)),
        F.array_position(contributions, max_contribution).cast("int"),
    )
    return scored_df.withColumn(
        "_effects", compute_contributions(F.array(*features).cast("array<double>"))
    ).select(
        *scored_df.columns,
        F.lit(base_score).cast("double").alias("base_score"),
        F.when(max_contribution > 0, top_feature).alias("main_reason"),
        *(contributions[i].alias(f"{name}_effect") for i, name in enumerate(features)),
    )
