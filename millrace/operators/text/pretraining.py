"""Encoder pre-training and evaluation with the masked-token and next-sentence losses (Devlin et al., 2019)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    try_divide,
    when,
)

from millrace.functions import logits
from millrace.functions.network import Network, Sequences, cross_entropy
from millrace.operators.text.inference import ENCODER_INPUTS, PRETRAINING, apply_head
from millrace.operators.text.training import Objective, Schedule, train_epoch
from millrace.sources.checkpoints import Checkpoint, SharedModels

IGNORE_INDEX = -1


def masked_token_labels() -> Column:
    """Return ``token_labels`` for labelled pre-training sequences, and an array of ``IGNORE_INDEX`` otherwise."""
    all_ignored = array_repeat(lit(IGNORE_INDEX), size("input_ids"))
    return coalesce(
        when(col("head") == "pretrain", col("token_labels")), all_ignored
    ).alias("token_labels")


def masked_examples(sequences: DataFrame) -> DataFrame:
    """Select the pre-training sequences, filling missing labels with ``IGNORE_INDEX``."""
    label = coalesce("label", lit(IGNORE_INDEX)).alias("label")
    pretrain_df = sequences.where(col("head") == "pretrain")
    return pretrain_df.select(
        col("sequence_id").alias("line_id"),
        *ENCODER_INPUTS,
        masked_token_labels(),
        label,
    )


def compute_example_losses(
    examples: DataFrame, models: Checkpoint | SharedModels, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``pooled``, the masked-token count and summed loss, and next-sentence loss per example."""
    return apply_head(examples, models, PRETRAINING, [*keep_cols, "label"]).select(
        *keep_cols,
        "pooled",
        size("token_losses").alias("n_hidden"),
        aggregate("token_losses", lit(0.0), lambda total, loss: total + loss).alias(
            "hidden_loss"
        ),
        logits.cross_entropy(col("logits"), col("label")).alias("sentence_loss"),
    )


def compute_loss_metrics(examples: DataFrame, encoder: Checkpoint) -> Row:
    """Return ``n_masked``, ``n_pairs``, ``masked_loss``, ``sentence_loss`` and ``total_loss``.

    A loss is null if there are no labels to compute it from.
    """
    with SharedModels(examples.sparkSession, {"encoder": encoder}) as shared_models:
        totals = compute_example_losses(
            examples.withColumn("model", lit("encoder")), shared_models
        ).agg(
            coalesce(F.sum("n_hidden"), lit(0)).alias("n_masked"),
            count("sentence_loss").alias("n_pairs"),
            try_divide(F.sum("hidden_loss"), F.sum("n_hidden")).alias("masked_loss"),
            avg("sentence_loss").alias("sentence_loss"),
        )
        return totals.withColumn(
            "total_loss", col("masked_loss") + col("sentence_loss")
        ).first()


def pretrain(
    examples: DataFrame, encoder: Checkpoint, schedule: Schedule
) -> Iterator[Checkpoint]:
    """Train on all :func:`masked_examples`, yielding the encoder after each epoch (unchanged if none has labels)."""
    masked_count = size(array_remove("token_labels", IGNORE_INDEX))
    counts = examples.agg(
        count("*"), F.sum(masked_count), count_if(col("label") != IGNORE_INDEX)
    )
    n_examples, n_masked, n_pairs = counts.first()
    # Weight the terms so that the mean over examples equals mean masked-token loss plus mean next-sentence loss.
    loss = partial(
        pretraining_loss,
        token_weight=n_examples / (n_masked or 1),
        pair_weight=n_examples / (n_pairs or 1),
    )
    objective = Objective(loss, ("token_labels", "label"), needs=PRETRAINING.needs)
    train_df = examples.withColumn("model", lit("encoder"))
    models = {"encoder": encoder}
    for epoch_no in range(schedule.epochs):
        if n_masked or n_pairs:
            models, _ = train_epoch(
                train_df, {"encoder": n_examples}, models, objective, schedule, epoch_no
            )
        yield models["encoder"]


def pretraining_loss(
    network: Network, group: Sequences, token_weight: float, pair_weight: float
) -> float:
    """Compute and backpropagate the weighted sum of a group's masked-token and next-sentence losses.

    The word embeddings are tied to the vocabulary head, so they receive gradients from both uses.
    """
    tokens, encoder_backward = network.tokens(group)
    masked = group["token_labels"] != IGNORE_INDEX
    has_pair_label = group["label"] != IGNORE_INDEX
    loss, d_tokens = 0.0, np.zeros_like(tokens)
    for positions, head, labels, weight in (
        (
            masked,
            network.vocabulary_logits,
            group["token_labels"][masked],
            token_weight,
        ),
        (
            (has_pair_label, 0),
            partial(network.pool, head="next_sentence"),
            group["label"][has_pair_label],
            pair_weight,
        ),
    ):
        outputs, head_backward = head(tokens[positions])
        losses, gradient = cross_entropy(outputs, labels)
        d_tokens[positions] += head_backward(weight * gradient)
        loss += weight * losses.sum()
    encoder_backward(d_tokens)
    return loss
