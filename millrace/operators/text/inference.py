"""Scoring packed sequences with the encoder and its heads, as a map that needs no shuffle.

Only what a head asks for leaves the task. In particular the vocabulary-wide logits are reduced on the spot.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from millrace.frames import literal_table
from millrace.functions.arrays import group_rows, to_lists, to_matrix
from millrace.functions.network import (
    Network,
    Sequences,
    cross_entropy,
    group_by_length,
    real_positions,
)
from millrace.sources.checkpoints import Checkpoint, SharedModels

ENCODER_INPUTS = ("input_ids", "segment_ids", "input_mask")

_LENGTH_STEP = 8


@dataclass(frozen=True)
class Head:
    """What to compute from the encoder.

    Attributes:
        compute: from a network and a group of sequences to one Arrow array per output column.
        schema: the output columns.
        inputs: the columns that it reads besides ``ENCODER_INPUTS``. A group has a single ``task``.
        needs: the positions that it must see, which include all real ones.
    """

    compute: Callable[[Network, Sequences], Sequence[pa.Array]]
    schema: str
    inputs: tuple[str, ...] = ()
    needs: Callable[[Sequences], np.ndarray] = real_positions


def as_sequences(table: pa.Table, columns: Sequence[str]) -> Sequences:
    """Arrow columns as NumPy arrays."""
    return {
        name: (
            to_matrix(table[name])
            if pa.types.is_list(table[name].type)
            else table[name].to_numpy()
        )
        for name in columns
    }


def apply_head(
    examples: DataFrame,
    models: Checkpoint | SharedModels,
    head: Head,
    kept: Sequence[str],
) -> DataFrame:
    """The ``kept`` columns and the head's outputs for every example, in double precision.

    With shared models, an example's ``model`` column names the one that scores it, and the caller frees them once the
    result is stored. A lone checkpoint stays broadcast for as long as the result is referenced.
    """
    shared = models
    if isinstance(models, Checkpoint):
        shared = SharedModels(examples.sparkSession, {"only": models})
        examples = examples.withColumn("model", lit("only"))
    inputs, kept = [*ENCODER_INPUTS, *head.inputs], list(kept)
    routes = ["model", "task"] if "task" in inputs else ["model"]
    schema = StructType(
        [*examples.select(*kept).schema, *StructType.fromDDL(head.schema)]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (model, *_), table in group_rows(batch, routes):
                network = shared.network(model, np.float64)
                sequences = as_sequences(table, inputs)
                groups = list(
                    group_by_length(sequences, head.needs(sequences), _LENGTH_STEP)
                )
                outputs = map(
                    pa.concat_arrays,
                    zip(*[head.compute(network, group) for _, group in groups]),
                )
                carried = table.select(kept).take(
                    np.concatenate([rows for rows, _ in groups])
                )
                yield from pa.table(
                    [*carried.columns, *outputs], names=schema.names
                ).to_batches()

    return examples.select(*dict.fromkeys([*kept, "model", *inputs])).mapInArrow(
        score, schema.toNullable()
    )


def assign_models(examples: DataFrame, tasks_by_model: Mapping[str, str]) -> DataFrame:
    """Repeat each example for every model of its task, named in ``model``."""
    models = literal_table(
        examples.sparkSession, tasks_by_model.items(), "model string, task string"
    )
    return examples.join(broadcast(models), "task")


def embeddings(all_layers: bool = False) -> Head:
    """The head for the pooled vector and each real token's vector, from the last layer or one per layer."""
    per_token = "array<array<float>>" if all_layers else "array<float>"
    schema = f"n_tokens int, pooled array<double>, token_vectors array<{per_token}>"
    return Head(partial(_embed, all_layers=all_layers), schema)


def _all_positions(sequences: Sequences) -> np.ndarray:
    return np.ones_like(sequences["input_mask"])


def _real_or_masked_positions(sequences: Sequences) -> np.ndarray:
    return real_positions(sequences) | (sequences["token_labels"] != -1)


def _select_token_vectors(
    network: Network, group: Sequences, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The token vectors at the chosen positions, and how many each sequence has."""
    return network.tokens(group)[0][chosen], chosen.sum(axis=1)


def _position_indices(chosen: np.ndarray) -> np.ndarray:
    return np.nonzero(chosen)[1].astype(np.int32)


def _compute_pooled(network: Network, group: Sequences) -> list[pa.Array]:
    return [to_lists(network.pooled(group)[0])]


def _embed(network: Network, group: Sequences, all_layers: bool) -> list[pa.Array]:
    layers = list(network.layer_outputs(group))
    real = real_positions(group)
    pooled = np.tanh(network.dense("pooler")(layers[-1][:, :1])[0][:, 0])
    vectors = np.stack(layers, axis=2) if all_layers else layers[-1]
    counts = real.sum(axis=1, dtype=np.int32)
    return [
        to_lists(counts),
        to_lists(pooled),
        to_lists(vectors[real].astype(np.float32), counts),
    ]


def _classify(network: Network, group: Sequences) -> list[pa.Array]:
    return [to_lists(network.pooled(group, f"classifier.{group['task'][0]}")[0])]


def _score_choice(network: Network, group: Sequences) -> list[pa.Array]:
    return [to_lists(network.pooled(group, "choice")[0][:, 0])]


def _tag_tokens(network: Network, group: Sequences) -> list[pa.Array]:
    real = real_positions(group)
    tokens, counts = _select_token_vectors(network, group, real)
    columns = (
        _position_indices(real),
        group["input_ids"][real],
        network.dense("tagger")(tokens)[0],
    )
    return [to_lists(values, counts) for values in columns]


def _score_span(network: Network, group: Sequences) -> list[pa.Array]:
    logits = network.dense("span")(network.tokens(group)[0])[0]
    return [to_lists(logits[..., 0]), to_lists(logits[..., 1])]


def _predict_tokens(network: Network, group: Sequences) -> list[pa.Array]:
    real = real_positions(group)
    tokens, counts = _select_token_vectors(network, group, real)
    logits = network.vocabulary_logits(tokens)[0]
    best = logits.argmax(axis=1).astype(np.int32)
    return [
        to_lists(values, counts)
        for values in (
            _position_indices(real),
            best,
            logits[np.arange(len(best)), best],
        )
    ]


def _substitute_tokens(network: Network, group: Sequences) -> list[pa.Array]:
    content = group["aug_mask"] == 1
    ids = group["input_ids"].copy()
    ids[content] = network.best_tokens(
        _select_token_vectors(network, group, content)[0]
    )
    return [
        to_lists(ids),
        to_lists((ids != group["input_ids"]).sum(axis=1, dtype=np.int32)),
    ]


def _compute_pretraining_outputs(network: Network, group: Sequences) -> list[pa.Array]:
    tokens = network.tokens(group)[0]
    hidden = group["token_labels"] != -1
    losses, _ = cross_entropy(
        network.vocabulary_logits(tokens[hidden])[0], group["token_labels"][hidden]
    )
    pooled, _ = network.pool(tokens[:, 0])
    return [
        to_lists(losses, hidden.sum(axis=1)),
        to_lists(pooled),
        to_lists(network.dense("next_sentence")(pooled)[0]),
    ]


POOLED = Head(_compute_pooled, "pooled array<double>")
CLASSIFIER = Head(_classify, "logits array<double>", ("task",))
CHOICE = Head(_score_choice, "score double")
TAGGER = Head(
    _tag_tokens, "pos array<int>, token_no array<int>, logits array<array<double>>"
)
SPAN = Head(
    _score_span,
    "start_logits array<double>, end_logits array<double>",
    needs=_all_positions,
)
BEST_TOKENS = Head(
    _predict_tokens, "pos array<int>, predicted_no array<int>, logit array<double>"
)
SUBSTITUTES = Head(
    _substitute_tokens,
    "substitutes array<int>, n_changed int",
    ("aug_mask", "condition"),
)
PRETRAINING = Head(
    _compute_pretraining_outputs,
    "token_losses array<double>, pooled array<double>, logits array<double>",
    ("token_labels",),
    _real_or_masked_positions,
)
