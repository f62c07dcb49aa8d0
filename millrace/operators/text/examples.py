"""Tokenise text, pack parsed examples into model inputs and assign them to mini-batches."""

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    size,
    when,
)

from millrace.frames import collect_bounded
from millrace.functions import sequences
from millrace.functions.arrays import to_lists
from millrace.functions.hashing import draw, uniform
from millrace.functions.sequences import SEQUENCE_LENGTH, SPECIAL_TOKENS
from millrace.functions.wordpiece import Tokenizer
from millrace.operators.ordering import row_numbers
from millrace.settings import TEXT_SEED

MAX_VOCABULARY = 1_000_000

TokenFunction = Callable[[Column | str], Column]


def tokenizer(wordpieces: DataFrame, lower_case: bool = True) -> TokenFunction:
    """Build an Arrow UDF that maps a text column to untruncated token ids. Null text yields an empty array.

    ``lower_case`` also strips accents. This is the only preprocessing step that runs in Python, because Spark
    does not support Unicode decomposition.
    """
    vocab_rows = collect_bounded(
        wordpieces.select("token", "token_no"), "word pieces", MAX_VOCABULARY
    )
    vocab = dict(vocab_rows)
    if any(
        vocab.get(token) != expected_id
        for expected_id, token in enumerate(SPECIAL_TOKENS)
    ):
        raise ValueError(f"the vocabulary must begin with {SPECIAL_TOKENS}")
    broadcast_vocab = wordpieces.sparkSession.sparkContext.broadcast(vocab)
    task_cache = {}

    @arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        cached_tokenizer = task_cache.setdefault(
            "tokenizer", Tokenizer(broadcast_vocab.value, lower_case)
        )
        tokens, offsets = array("i"), [0]
        for text in texts.to_pylist():
            tokens.extend(cached_tokenizer.token_ids(text or ""))
            offsets.append(len(tokens))
        return to_lists(np.asarray(tokens, dtype=np.int32), np.diff(offsets))

    return token_ids


def truncate_examples(
    examples: DataFrame, tokenize: TokenFunction, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``tokens_a`` and ``tokens_b``, and their versions truncated to fit the model as ``kept_a`` and ``kept_b``."""
    if max_length < 3:
        raise ValueError("a sequence needs room for its three special tokens")
    is_pair = col("text_b") != ""
    tokenized = examples.withColumns(
        {"tokens_a": tokenize("text_a"), "tokens_b": when(is_pair, tokenize("text_b"))}
    )
    truncated_a, truncated_b = sequences.truncate_pair(
        col("tokens_a"), col("tokens_b"), max_length
    )
    return tokenized.withColumns({"kept_a": truncated_a, "kept_b": truncated_b})


def pack_examples(
    examples: DataFrame,
    tokenize: TokenFunction,
    max_length: int = SEQUENCE_LENGTH,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace the text columns of parsed examples with ``input_ids``, ``segment_ids`` and ``input_mask``.

    If ``partition_cols`` is given, rebalance and sort for a write partitioned by those columns. This is done before
    padding, which compresses so well that Spark would give one task far more rows than it can sort in memory.
    """
    model_inputs = sequences.build_model_inputs(
        col("kept_a"), col("kept_b"), max_length
    )
    truncated = truncate_examples(examples, tokenize, max_length)
    if partition_cols:
        truncated = truncated.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols
        )
    packed = truncated.withColumns(model_inputs)
    return packed.select(
        "line_id",
        "task",
        "split_name",
        "guid",
        *model_inputs,
        "label_id",
        "label_value",
    )


def numeric_label() -> Column:
    """Return a packed example's class index or regression target as ``label``."""
    return coalesce(col("label_id").cast("double"), "label_value").alias("label")


def with_augmentation_mask(
    packed: DataFrame, skip_fraction: float = 0.0, seed: int = TEXT_SEED
) -> DataFrame:
    """Add ``aug_mask``, which marks replaceable tokens. A random ``skip_fraction`` of examples gets a zero mask."""
    should_augment = uniform(seed, "clear mask", "line_id") >= skip_fraction
    content_mask = sequences.content_mask(col("input_ids"), col("input_mask"))
    zero_mask = array_repeat(lit(0), size("input_ids"))
    return packed.withColumn(
        "aug_mask", when(should_augment, content_mask).otherwise(zero_mask)
    )


def assign_sequential_batches(
    examples: DataFrame, batch_size: int, n_rows: int | None = None
) -> DataFrame:
    """Number examples in file order within each task and split, and add their ``step_no`` and ``batch_size``."""
    numbered = row_numbers(
        examples, ["task", "split_name"], ["line_id"], "seq_no", n_rows
    )
    step_no = floor(col("seq_no") / batch_size)
    actual_size = least(lit(batch_size), col("seq_no_total") - step_no * batch_size)
    return numbered.select(
        *examples.columns,
        "seq_no",
        step_no.alias("step_no"),
        actual_size.cast("int").alias("batch_size"),
    )


def assign_shuffled_shards(
    examples: DataFrame,
    n_rows: int,
    epochs: int,
    n_shards: int,
    batch_size: int,
    seed: int = TEXT_SEED,
) -> DataFrame:
    """Return one row per example and epoch, shuffled within its task, sharded round-robin and batched into steps."""
    # Sort only the keys, then join the packed arrays back.
    repeated = examples.select(
        "line_id", "task", explode(lit(list(range(epochs)))).alias("epoch_no")
    )
    hashed = repeated.withColumn("_draw", draw(seed, "shuffle", "epoch_no", "line_id"))
    numbered = row_numbers(
        hashed, ["task", "epoch_no"], ["_draw", "line_id"], "seq_no", n_rows * epochs
    )
    assignments = numbered.select(
        "line_id",
        "epoch_no",
        "seq_no",
        (col("seq_no") % n_shards).cast("int").alias("shard"),
        floor(col("seq_no") / (n_shards * batch_size)).alias("step_no"),
    )
    # Force a sort-merge join: padded arrays compress so well that Spark would underestimate and broadcast them.
    return examples.hint("merge").join(assignments, "line_id")
