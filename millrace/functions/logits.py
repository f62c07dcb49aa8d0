"""Column expressions for logit arrays, which hold one value per class or a single value for regression."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    size,
    struct,
    when,
)


def argmax(logits: Column) -> Column:
    """Return the zero-based index of the largest logit, choosing the first on ties."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute softmax cross-entropy in nats. Numerically stable for logits of any magnitude."""
    # Store the maximum in the accumulator so it is computed once rather than once per logit.
    initial = struct(array_max(logits).alias("peak"), lit(0.0).alias("mass"))
    return aggregate(
        logits,
        initial,
        lambda acc, logit: acc.withField("mass", acc.mass + exp(logit - acc.peak)),
        lambda acc: acc.peak - get(logits, label.cast("int")) + log(acc.mass),
    )


def example_loss(logits: Column, label: Column) -> Column:
    """Compute cross-entropy, or squared error when there is a single output."""
    error = get(logits, 0) - label
    return when(size(logits) == 1, error * error).otherwise(
        cross_entropy(logits, label)
    )
