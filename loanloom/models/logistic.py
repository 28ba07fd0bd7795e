"""Ridge logistic regression on standardised features, used as an interpretable baseline for the forest.

With a few dozen features, Newton's method converges in under ten passes over the loans without
caching. MLlib's L-BFGS needs about fifty passes and still stops short of the minimum.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.features import assemble_features
from loanloom.schema import LABEL

# L2 penalty: the objective is the mean log loss plus this factor times the sum of the squared weights.
PENALTY = 0.0005
# Convergence is quadratic, so a step this small leaves an error close to double precision.
STEP_TOLERANCE = 1e-7
LOSS_TOLERANCE = 1e-12
MAX_PASSES = 100


def _log_loss(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian. Expects the label column, then one column per weight.

    Each task aggregates its partition and emits a single set of partial sums.
    """
    num_weights = len(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + num_weights + num_weights * num_weights)
        for batch in batches:
            label = batch.column(0).to_numpy()
            x = np.array([column.to_numpy() for column in batch.columns[1:]])
            margin = weights @ x
            softplus = np.logaddexp(0, margin)
            probability = np.exp(margin - softplus)
            loss = (softplus - label * margin).sum()
            hessian = (x * (probability * (1 - probability))) @ x.T
            sums += np.concatenate(
                [[len(label), loss], x @ (probability - label), hessian.ravel()]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    totals = (
        examples.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .collect()
    )
    row_count, *sums = (total for _, total in sorted(totals))
    means = np.array(sums) / row_count
    return (
        means[0],
        means[1 : 1 + num_weights],
        means[1 + num_weights :].reshape(num_weights, num_weights),
    )


def _minimise(
    examples: DataFrame, initial_weights: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, int, bool]:
    """Run Newton's method with step halving. Return the best weights, the pass count and whether it converged."""
    best_weights = initial_weights
    best_loss = math.inf
    step = np.zeros_like(initial_weights)
    for passes in range(1, MAX_PASSES + 1):
        trial_weights = best_weights - step
        loss, gradient, hessian = _log_loss(examples, trial_weights)
        loss += penalties @ trial_weights**2
        if loss > best_loss + LOSS_TOLERANCE:
            step /= 2
            continue
        best_weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + np.diag(2 * penalties), gradient + 2 * penalties * best_weights
        )
        if np.abs(step).max() < STEP_TOLERANCE:
            return best_weights - step, passes, True
    return best_weights, MAX_PASSES, False


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression. `weights` apply to standardised features; a constant feature has weight 0.

    If the training data has only one class, the intercept is infinite and every score equals that label.
    """

    means: dict[str, float]
    deviations: dict[str, float]
    weights: dict[str, float]
    intercept: float
    passes: int = 0
    converged: bool = True

    @classmethod
    def fit(
        cls, loans: DataFrame, features: Sequence[str], penalty: float = PENALTY
    ) -> Self:
        """Fit on a materialized table of loans with no missing features. The intercept is not penalised."""
        if loans.isEmpty():
            raise ValueError("there are no loans to learn from")
        moments = Summarizer.metrics("mean", "std").summary(F.col("features"))
        (means, stddevs), default_rate = (
            assemble_features(loans, features).agg(moments, F.avg(LABEL)).first()
        )
        model = cls(
            means=dict(zip(features, means.toArray().tolist())),
            deviations=dict(zip(features, stddevs.toArray().tolist())),
            weights=dict.fromkeys(features, 0.0),
            intercept=math.inf if default_rate == 1 else -math.inf,
        )
        if default_rate in (0, 1):
            return model

        examples = loans.select(
            LABEL,
            F.lit(1.0).alias("one"),
            *(model._standard(f).alias(f) for f in features)
        )
        initial_weights = np.array(
            [math.log(default_rate / (1 - default_rate))] + [0.0] * len(features)
        )
        solution, passes, converged = _minimise(
            examples, initial_weights, np.array([0.0] + [penalty] * len(features))
        )
        intercept = solution[0].item()
        weights = dict(zip(features, solution[1:].tolist()))
        return replace(
            model,
            weights=weights,
            intercept=intercept,
            passes=passes,
            converged=converged,
        )

    def _standard(self, name: str) -> Column:
        stddev = self.deviations[name]
        return (F.col(name) - self.means[name]) / stddev if stddev else F.lit(0.0)

    def score(self, loans: DataFrame) -> DataFrame:
        """Add the probability of default as `score`."""
        margin = sum(
            (self._standard(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return loans.withColumn("score", 1 / (1 + F.exp(-margin)))
