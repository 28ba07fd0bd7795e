"""Random forest classifier for loan default, with its feature preprocessing."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, replace
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numbers import all_finite, finite_or
from loanloom.functions.scores import DEFAULT_CUTOFF
from loanloom.models.growing import binned_blocks, grow_trees
from loanloom.models.routing import TreeRouter
from loanloom.models.trees import Bins, Tree, take_unchecked
from loanloom.operators.categories import CategoryIndex, index_column_name
from loanloom.operators.features import SEED, compute_feature_means
from loanloom.operators.keys import deduplicate_loans
from loanloom.schema import ALL_FEATURES, CORE_FEATURES, LABEL, TEXT_FEATURES
from loanloom.sources import storage
from loanloom.sources.tables import literal_table

# Approximate sample size for the quantile bin edges, raised to 100 per bin if needed. Trees train on all loans.
LOANS_FOR_EDGES = 10_000
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_TREE_SCHEMA = (
    "tree int, levels array<tinyint>, weights array<double>, slots array<smallint>, spans array<int>, "
    "sides array<boolean>"
)


@dataclass(frozen=True)
class ForestSpec:
    """Training configuration. The same loans and the same spec produce the same forest on any cluster.

    `missing` controls how missing numeric features are handled: `drop` excludes the loan from training
    and scoring, `mean` imputes the training mean. `balanced` gives both classes equal total weight.
    A score above `cutoff` predicts default.

    The last three fields tune execution and do not affect the model. The binned loans are written to at least
    `partitions` files, plus one for every `loans_per_partition` loans. Each task holds about
    `histogram_megabytes` of histograms in memory at a time.
    """

    features: tuple[str, ...]
    trees: int
    depth: int
    bins: int = 32
    missing: Literal["drop", "mean"] = "drop"
    balanced: bool = False
    cutoff: float = DEFAULT_CUTOFF
    seed: int = SEED
    partitions: int = 8
    loans_per_partition: int = 250_000
    histogram_megabytes: int = 32

    def __post_init__(self) -> None:
        if self.missing not in ("drop", "mean"):
            raise ValueError(f"missing must be 'drop' or 'mean', not {self.missing!r}")
        if self.trees < 1 or not 0 <= self.depth <= 30 or not 0 <= self.cutoff <= 1:
            raise ValueError(
                "a forest needs at least one tree, a depth from 0 to 30 and a cutoff from 0 to 1"
            )
        if self.bins < 2:
            raise ValueError("a forest needs at least two bins")

    @property
    def categories(self) -> list[str]:
        return [name for name in self.features if name in TEXT_FEATURES]

    @property
    def numbers(self) -> list[str]:
        return [name for name in self.features if name not in TEXT_FEATURES]

    def can_use(self) -> Column:
        """Return a predicate for loans that are usable for training and scoring."""
        return all_finite(*self.numbers) if self.missing == "drop" else F.lit(True)


NUMERIC_FOREST = ForestSpec(CORE_FEATURES, trees=100, depth=10)
FULL_FOREST = ForestSpec(ALL_FEATURES, trees=50, depth=5, bins=700)
# A smaller preset for experiments that train and compare many forests.
TRIAL_FOREST = ForestSpec(CORE_FEATURES, trees=50, depth=5)
PRESETS = {"numeric": NUMERIC_FOREST, "full": FULL_FOREST, "trial": TRIAL_FOREST}
NO_LOANS = "there are no loans to learn from"


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds the `features` array using imputation means and a category index fitted on the training loans."""

    spec: ForestSpec
    means: dict[str, float]
    index: CategoryIndex | None

    @classmethod
    def fit(cls, train_df: DataFrame, spec: ForestSpec) -> Self:
        means = {}
        if spec.missing == "mean" and spec.numbers:
            # An entirely missing feature becomes a constant, so no tree splits on it.
            means = (
                compute_feature_means(train_df, spec.numbers)
                .fillna(0.0)
                .first()
                .asDict()
            )
        return cls(
            spec,
            means,
            CategoryIndex.fit(train_df, spec.categories) if spec.categories else None,
        )

    def arities(self) -> dict[str, int]:
        return {name: self.index.size(name) for name in self.spec.categories}

    def transform(self, loans: DataFrame) -> DataFrame:
        """Add the `features` array, with categories encoded as indices. Input columns are unchanged."""
        exprs = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
            for name in self.spec.numbers
        }
        exprs |= {name: finite_or(name, mean) for name, mean in self.means.items()}
        exprs |= {
            name: F.col(index_column_name(name)).cast("double")
            for name in self.spec.categories
        }
        encoded_df = (
            self.index.encode(loans, self.spec.categories) if self.index else loans
        )
        return encoded_df.select(
            *loans.columns,
            F.array(*(exprs[name] for name in self.spec.features)).alias("features"),
        )


@dataclass(frozen=True)
class Forest:
    """A trained forest with its fitted preprocessing. `saved_id` identifies the saved model it was loaded from."""

    encoder: FeatureEncoder
    bins: Bins | None
    trees: Sequence[Tree]
    saved_id: str | None = None

    @property
    def spec(self) -> ForestSpec:
        return self.encoder.spec

    @classmethod
    def train(
        cls, loans: DataFrame, spec: ForestSpec, allow_empty: bool = False
    ) -> Self:
        """Train on all usable rows to predict `is_default`. The input is scanned several times; see `modelling_table`.

        Raises ValueError if no row is usable. With `allow_empty`, failure is deferred until a loan is scored.
        """
        with binned_loans(loans, spec) as binned:
            if binned.bins is None and not allow_empty:
                raise ValueError(NO_LOANS)
            return binned.train(spec)

    def reduced(self, trees: int, depth: int) -> Self:
        """Return the first `trees` trees pruned to `depth`, which is equivalent to training with those parameters.

        A single tree is trained without bootstrapping or feature subsampling, so it cannot be derived from a forest.
        """
        if not 1 < trees <= self.spec.trees or depth > self.spec.depth:
            raise ValueError(
                "a reduced forest has at least two trees and lies within the trained one"
            )
        encoder = replace(
            self.encoder, spec=replace(self.spec, trees=trees, depth=depth)
        )
        return Forest(
            encoder, self.bins, [tree.pruned(depth) for tree in self.trees[:trees]]
        )

    def vote(self, should_score: Column) -> Column:
        """Return the trees' mean default probability for the encoded `features`, or null unless `should_score`."""
        if not self.trees:
            return F.when(should_score, F.raise_error(F.lit(NO_LOANS)).cast("double"))
        bins = self.bins
        trees = self.trees
        router = TreeRouter(self.trees)

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            scores = np.zeros(len(vectors))
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            tree_leaves = zip(trees, router.leaves(bins.of(vectors).T))
            scores[is_valid] = sum(
                take_unchecked(tree.values, leaves) for tree, leaves in tree_leaves
            ) / len(trees)
            return pa.array(scores, mask=~is_valid)

        return predict_probability(F.when(should_score, F.col("features")))

    def score(
        self, loans: DataFrame, name: str = "score", condition: Column | None = None
    ) -> DataFrame:
        """Add the probability of default, which is null for unusable loans and those that do not meet `condition`."""
        should_score = (
            self.spec.can_use()
            if condition is None
            else condition & self.spec.can_use()
        )
        encoded_df = self.encoder.transform(loans) if self.trees else loans
        return encoded_df.select(*loans.columns, self.vote(should_score).alias(name))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the decrease in Gini impurity, highest first, with ties in feature order."""
        if not self.trees:
            return dict.fromkeys(self.spec.features, 0.0)
        totals = sum(tree.importances(len(self.spec.features)) for tree in self.trees)
        feature_importances = zip(
            self.spec.features, (totals / (totals.sum() or 1)).tolist(), strict=True
        )
        return dict(sorted(feature_importances, key=lambda item: -item[1]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the trees, spec and fitted preprocessing as one new directory with a unique model ID."""
        with storage.publishing(spark, path) as model_dir:
            rows = [
                (tree_id, *(array.ravel() for array in astuple(tree)))
                for tree_id, tree in enumerate(self.trees)
            ]
            literal_table(spark, rows, _TREE_SCHEMA).write.parquet(f"{model_dir}/trees")
            if self.encoder.index:
                self.encoder.index.save(f"{model_dir}/categories")
            metadata = {
                "id": uuid.uuid4().hex,
                "means": self.encoder.means,
                "bins": self.bins and asdict(self.bins),
            }
            storage.write_json(
                spark,
                f"{model_dir}/forest.json",
                metadata | {"spec": asdict(self.spec)},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = storage.read_json(spark, f"{path}/forest.json")
        spec = load_spec(spark, path)
        if "bins" not in metadata:
            raise ValueError(
                f"the forest in {path} was saved in an earlier format and must be trained again"
            )
        index = (
            CategoryIndex.load(spark, f"{path}/categories") if spec.categories else None
        )
        bins = metadata["bins"] and Bins(**metadata["bins"])
        return cls(
            FeatureEncoder(spec, metadata["means"], index),
            bins,
            list(_load_trees(spark, path)),
            metadata["id"],
        )


@dataclass(frozen=True)
class BinnedLoans:
    """Binned training data. `bins` and `blocks` are None if there are no usable loans."""

    encoder: FeatureEncoder
    class_sizes: tuple[int, int]
    bins: Bins | None = None
    blocks: DataFrame | None = None

    def train(self, spec: ForestSpec) -> Forest:
        """Train a forest. `spec` must match the encoder's preprocessing but may use a subset of its features."""
        means = {
            name: mean
            for name, mean in self.encoder.means.items()
            if name in spec.features
        }
        encoder = replace(self.encoder, spec=spec, means=means)
        if self.bins is None:
            return Forest(encoder, None, [])
        weights = [
            sum(self.class_sizes) / 2 / (size or 1) if spec.balanced else 1.0
            for size in self.class_sizes
        ]
        feature_ids = [self.encoder.spec.features.index(name) for name in spec.features]
        trees = grow_trees(
            self.blocks,
            self.bins,
            spec.trees,
            spec.depth,
            feature_ids,
            spec.seed,
            weights,
            spec.histogram_megabytes,
        )
        return Forest(encoder, self.bins.only(feature_ids), trees)


@contextmanager
def binned_loans(loans: DataFrame, spec: ForestSpec) -> Iterator[BinnedLoans]:
    """Encode and bin all usable rows, and materialize them for the duration of the context."""
    train_df = loans.filter(spec.can_use())
    row_hash = F.xxhash64(F.lit(spec.seed).cast("bigint"), "loan_id", *spec.features)
    keyed_df = train_df.select(row_hash.alias("key"), LABEL, *spec.features)
    counts_df = keyed_df.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1), F.approx_count_distinct("key")
    )
    loan_count, default_count, distinct_count = counts_df.first()
    encoder = FeatureEncoder.fit(train_df, spec)
    if not loan_count:
        yield BinnedLoans(encoder, (0, 0))
        return
    is_sampled = F.shiftrightunsigned(row_hash, 11) / 2.0**53 * distinct_count < max(
        LOANS_FOR_EDGES, 100 * spec.bins
    )
    sample_df = train_df.filter(is_sampled).select("loan_id", LABEL, *spec.features)
    vectors = (
        encoder.transform(sample_df.distinct())
        .select("features")
        .toArrow()["features"]
        .combine_chunks()
    )
    bins = Bins.fit(
        vectors, [encoder.arities().get(name) for name in spec.features], spec.bins
    )
    invalid_label_error = F.raise_error(
        F.lit(f"{LABEL} must be 0 or 1 in every loan to learn from")
    )
    label = F.when(F.col(LABEL).isin(0, 1), F.col(LABEL)).otherwise(invalid_label_error)
    blocks = binned_blocks(encoder.transform(keyed_df).withColumn("label", label), bins)
    # Every tree level waits for its slowest task, so give each core the same number of files.
    num_cores = loans.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        (spec.partitions + loan_count // spec.loans_per_partition) / num_cores
    )
    with storage.temporary_table(
        _repartition_evenly(blocks, num_partitions)
    ) as materialized_df:
        yield BinnedLoans(
            encoder, (loan_count - default_count, default_count), bins, materialized_df
        )


def _repartition_evenly(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition blocks round-robin, spacing the tasks' start offsets by multiples of the golden ratio.

    `repartition` starts at a random offset, which causes skew when a task has fewer blocks than there are partitions.
    """
    source_id = F.spark_partition_id()
    row_idx = F.monotonically_increasing_id() - F.shiftleft(
        source_id.cast("bigint"), 33
    )
    target_id = (
        F.floor(source_id * _GOLDEN_RATIO * num_partitions) + row_idx
    ) % num_partitions
    return (
        blocks.withColumn("file", target_id.cast("int"))
        .repartitionById(num_partitions, "file")
        .drop("file")
    )


def _load_trees(spark: SparkSession, path: str) -> Iterator[Tree]:
    table = (
        spark.read.schema(_TREE_SCHEMA)
        .parquet(f"{path}/trees")
        .toArrow()
        .sort_by("tree")
        .drop_columns("tree")
    )
    for row in zip(*table.columns):
        levels, weights, *splits = (
            cell.values.to_numpy(zero_copy_only=False) for cell in row
        )
        yield Tree(levels, weights.reshape(-1, 2), *splits)


def load_spec(spark: SparkSession, path: str) -> ForestSpec:
    """Load the spec of a saved forest without loading its trees."""
    spec_dict = storage.read_json(spark, f"{path}/forest.json")["spec"]
    return ForestSpec(**spec_dict | {"features": tuple(spec_dict["features"])})


@contextmanager
def modelling_table(loans: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Materialize deduplicated loans with their label and the given columns for the duration of the context."""
    with storage.temporary_table(deduplicate_loans(loans, LABEL, *columns)) as table:
        yield table
