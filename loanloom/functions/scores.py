"""Default probabilities and the predictions and decisions derived from them."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import as_column

DEFAULT_CUTOFF = 0.5


def default_probability(probabilities: Column | str = "probability") -> Column:
    """Return the probability of default from a class probability array, or null if it is outside [0, 1]."""
    score = F.get(probabilities, 1)
    return F.when(score.between(0, 1), score)


def vector_element(vector: Column | str, position: int) -> Column:
    """Return the element of an MLlib vector at a zero-based position."""
    return F.get(vector_to_array(as_column(vector)), position)


def predicts_default(
    score: Column | str = "score", cutoff: Column | float = DEFAULT_CUTOFF
) -> Column:
    """Check whether the score exceeds the cutoff. A score equal to the cutoff predicts repayment."""
    return as_column(score) > cutoff


def decision(score: Column | str = "score", cutoff: float = DEFAULT_CUTOFF) -> Column:
    """Return `decline` for a predicted default, `review` for a null score, and `approve` otherwise."""
    score = as_column(score)
    return (
        F.when(score.isNull(), "review")
        .when(predicts_default(score, cutoff), "decline")
        .otherwise("approve")
    )
