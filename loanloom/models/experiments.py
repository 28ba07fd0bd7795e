"""Random forest comparison experiments. Each takes a `modelling_table` and evaluates only on held-out loans."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from itertools import product
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.scores import predicts_default
from loanloom.models.forest import Forest, ForestSpec, binned_loans
from loanloom.operators.features import TEST, TRAIN, assign_fold, assign_split
from loanloom.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    evaluate,
    with_confusion_ratios,
)
from loanloom.schema import LABEL
from loanloom.sources.storage import temporary_table
from loanloom.sources.tables import evaluated, literal_table

# While one fit chooses the splits of its next level, the tasks of another keep the executors busy.
CONCURRENT_FITS = 3
RINGS_PER_TASK = 4

Task = TypeVar("Task")
Outcome = TypeVar("Outcome")


def _train(loans: DataFrame, spec: ForestSpec) -> Forest:
    return Forest.train(loans, spec, allow_empty=True)


def _run_concurrently(
    spark: SparkSession, func: Callable[[Task], Outcome], tasks: Iterable[Task]
) -> list[Outcome]:
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), task) for task in tasks
        ]
        return [future.result() for future in futures]


def score_test_split(loans: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Add one score column per named forest for the test `split` of a materialized table.

    Training rows skip encoding and inference and are returned with null scores.
    """
    test_df = loans.filter(F.col("split") == TEST)
    for name, forest in forests.items():
        test_df = forest.score(test_df, name)
    return test_df.unionByName(
        loans.filter(F.col("split") == TRAIN), allowMissingColumns=True
    )


def score_held_out(df: DataFrame, specs: Mapping[str, ForestSpec]) -> DataFrame:
    """Add the `split` column, train one forest per spec, and add its test scores under the given name."""
    loans = df.withColumn("split", assign_split())
    train_df = loans.filter(F.col("split") == TRAIN)
    forests = _run_concurrently(
        df.sparkSession, lambda spec: _train(train_df, spec), specs.values()
    )
    return score_test_split(loans, dict(zip(specs, forests)))


def evaluate_side_by_side(scores: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute metrics for each score column, keyed by `model`, over the loans scored by every model."""
    return evaluate(
        scores.dropna(subset=list(score_cols)).unpivot(
            [LABEL], list(score_cols), "model", "score"
        ),
        ["model"],
    )


def _score_param_grid(
    train_df: DataFrame,
    validation_df: DataFrame,
    spec: ForestSpec,
    sizes: Sequence[int],
    depths: Sequence[int],
) -> DataFrame:
    """Return the `score` of each validation loan for every combination of `trees` and `max_depth`.

    Trees are grown independently and top-down, so smaller forests are derived by truncating the largest one.
    """
    param_grid = list(product(sorted(set(sizes)), sorted(set(depths))))
    with binned_loans(train_df, spec) as binned:
        largest_forest = binned.train(
            replace(spec, trees=max(sizes), depth=max(depths))
        )
        forests = [
            (
                largest_forest.reduced(size, depth)
                if size > 1
                else binned.train(replace(spec, trees=1, depth=depth))
            )
            for size, depth in param_grid
        ]
    score_structs = [
        F.struct(
            F.lit(size).alias("trees"),
            F.lit(depth).alias("max_depth"),
            forest.vote(F.lit(True)).alias("score"),
        )
        for (size, depth), forest in zip(param_grid, forests)
    ]
    scored_df = largest_forest.encoder.transform(validation_df).select(
        LABEL, F.array(*score_structs).alias("scores")
    )
    return scored_df.select(LABEL, F.inline_outer("scores"))


def cross_validate(
    df: DataFrame,
    spec: ForestSpec,
    sizes: Sequence[int],
    depths: Sequence[int],
    cutoff_percents: Sequence[int],
    num_folds: int = 3,
) -> DataFrame:
    """Compute out-of-fold confusion counts and F1 for every size, depth and cutoff; `chosen` marks the best.

    Cutoffs are applied to the same scores, so they need no retraining. Ties go to the shallower, then smaller, forest.
    """
    loans = df.filter(spec.can_use()).withColumn("fold", assign_fold(num_folds))
    param_cols = ("trees", "max_depth", "cutoff_percent")

    def evaluate_fold(fold: int) -> DataFrame:
        is_validation = F.col("fold") == fold
        scores = _score_param_grid(
            loans.filter(~is_validation),
            loans.filter(is_validation),
            spec,
            sizes,
            depths,
        )
        return evaluated(
            scores.withColumn("cutoff_percent", F.explode(F.lit(list(cutoff_percents))))
            .groupBy(*param_cols)
            .agg(
                *confusion_counts(
                    predicts_default(cutoff=F.col("cutoff_percent") / 100)
                )
            )
        )

    fold_counts = _run_concurrently(df.sparkSession, evaluate_fold, range(num_folds))
    # Add zero counts so that every parameter combination has a row even if the input is empty.
    zero_rows = [
        (*params, 0, 0, 0, 0) for params in product(sizes, depths, cutoff_percents)
    ]
    fold_counts.append(literal_table(df.sparkSession, zero_rows, fold_counts[0].schema))
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COLUMNS)
    rank = F.row_number().over(
        Window.orderBy(F.desc("f1_score"), "max_depth", "trees", "cutoff_percent")
    )
    return (
        reduce(DataFrame.unionByName, fold_counts)
        .groupBy(*param_cols)
        .agg(*(F.sum(name).alias(name) for name in CONFUSION_COLUMNS))
        .transform(with_confusion_ratios)
        .withColumns(
            {"loans": tp + fp + fn + tn, "defaults": tp + fn, "chosen": rank == 1}
        )
        .select(
            *param_cols, "loans", "defaults", *CONFUSION_COLUMNS, "f1_score", "chosen"
        )
    )


def _materialize_auc(scores: DataFrame, group_col: str) -> DataFrame:
    """Materialize the `auc` of each group, so that scoring runs once and the result outlives the modelling table."""
    with temporary_table(scores.select(group_col, LABEL, "score")) as materialized_df:
        return evaluated(
            evaluate(materialized_df, [group_col]).select(group_col, "auc")
        )


def eliminate_features(
    df: DataFrame, spec: ForestSpec, steps: int, drop_per_step: int
) -> DataFrame:
    """Run recursive feature elimination on a fixed train/test split, recording the test AUC at each step."""
    if (steps - 1) * drop_per_step >= len(spec.features):
        raise ValueError("the last step would have no features left")
    loans = df.filter(spec.can_use())
    train_df, test_df = (
        loans.filter(assign_split() == split) for split in (TRAIN, TEST)
    )
    loan_count, rows, scores = loans.count(), [], []
    with binned_loans(train_df, spec) as binned:
        for step in range(1, steps + 1):
            forest = binned.train(spec)
            ranked_features = list(forest.importances())
            rows.append(
                (step, len(ranked_features), loan_count, ",".join(ranked_features))
            )
            scores.append(forest.score(test_df).withColumn("round_no", F.lit(step)))
            selected_features = ranked_features[: len(ranked_features) - drop_per_step]
            spec = replace(
                spec,
                features=tuple(
                    name for name in spec.features if name in selected_features
                ),
            )
    rounds_df = literal_table(
        df.sparkSession,
        rows,
        "round_no int, feature_count int, loans bigint, features string",
    )
    return rounds_df.join(
        _materialize_auc(reduce(DataFrame.unionByName, scores), "round_no"),
        "round_no",
        "left",
    )


def _with_each_feature_shuffled(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    """Expand each loan into a baseline row (null `feature`) and one row per `feature` with that feature permuted.

    Loans are hashed into a few buckets per partition, and values are shifted cyclically by one row within each bucket.
    """
    # Fix the partition count, or Spark would size the partitions by the rows before the explode.
    num_partitions = int(loans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("ring").orderBy(F.xxhash64("loan_id"), "loan_id")
    last_values = F.last("own").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    feature_idx = F.col("place")
    permuted = F.transform(
        "own",
        lambda value, i: F.when(i == feature_idx, F.get("borrowed", i)).otherwise(
            value
        ),
    )
    return (
        loans.select("loan_id", LABEL, F.array(*features).alias("own"))
        .withColumn(
            "ring", F.pmod(F.hash("loan_id"), F.lit(num_partitions * RINGS_PER_TASK))
        )
        .repartition(num_partitions, "ring")
        .withColumn("borrowed", F.coalesce(F.lag("own").over(window), last_values))
        .select("*", F.posexplode(F.lit([*features, None])).alias("place", "feature"))
        .withColumn("mixed", permuted)
        .select(
            LABEL,
            "feature",
            *(F.get("mixed", i).alias(name) for i, name in enumerate(features))
        )
    )


def compute_permutation_importances(df: DataFrame, spec: ForestSpec) -> DataFrame:
    """Compute the test `auc` with each numeric feature permuted, and its `auc_loss` relative to the baseline.

    Unlike Gini importance, this is measured on held-out loans and does not favour high-cardinality features.
    """
    if spec.categories:
        raise ValueError("only numeric features can be shuffled")
    train_df, test_df = (
        df.filter(spec.can_use() & (assign_split() == split)) for split in (TRAIN, TEST)
    )
    scores = _train(train_df, spec).score(
        _with_each_feature_shuffled(test_df, spec.features)
    )
    auc_df = _materialize_auc(scores, "feature")
    baseline_auc = auc_df.filter(F.col("feature").isNull()).select("auc").scalar()
    return auc_df.dropna(subset="feature").withColumn(
        "auc_loss", baseline_auc - F.col("auc")
    )
