"""Jobs that convert task files and corpora into validated, tokenised, packed and batched examples."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    floor,
    format_string,
    lit,
    raise_error,
    size,
    when,
)

from millrace.frames import repartition_if_needed
from millrace.functions.sequences import SEQUENCE_LENGTH
from millrace.operators.metrics import EVAL_BATCH_SIZE
from millrace.operators.text import examples
from millrace.operators.text.inference import ENCODER_INPUTS
from millrace.settings import TEXT_SEED
from millrace.sources import storage, task_files
from millrace.sources.tables import read_table
from millrace.sources.task_files import SPLITS
from millrace.sources.text_files import read_task_folder

STEPS_PER_PART = 8192


def read_task_examples(
    spark: SparkSession, data_dir: str, tasks: Iterable[str] | None = None
) -> DataFrame:
    """Parse the train, dev and test files of all task formats into one table of examples."""
    parsed = task_files.parse_examples(read_table(spark, data_dir, "task_lines"), tasks)
    return parsed.drop("label_id", "label_value")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example's label as its task's class index, or as a numeric value for regression."""
    parsed = task_files.parse_examples(read_table(spark, data_dir, "task_lines"))
    return parsed.select("line_id", "task", "label", "label_id", "label_value")


def filter_malformed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine malformed lines with their rejection reasons; if ``strict``, fail on any fatal error."""
    folder = storage.output_folder(spark, output_dir, "quarantine")
    lines = read_table(spark, data_dir, "task_lines")
    rejected = storage.write_table(
        task_files.rejected_lines(lines), f"{folder}/rejected"
    )
    if strict:
        task_files.fail_on_fatal(rejected)
    return rejected.drop("raw_line")


def tokenize_corpus(
    spark: SparkSession, data_dir: str, lower_case: bool = True
) -> DataFrame:
    """Tokenise the full text of each document into WordPiece IDs."""
    tokenize = examples.tokenizer(read_table(spark, data_dir, "wordpieces"), lower_case)
    documents = repartition_if_needed(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    tokenized = documents.select("doc_id", tokenize("text").alias("token_ids"))
    return tokenized.withColumn("n_tokens", size("token_ids"))


def truncate_sequences(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Truncate each example to the model's sequence length; return the remaining tokens and the number dropped."""
    parsed = task_files.parse_examples(
        repartition_if_needed(read_table(spark, data_dir, "task_lines"), "line_id")
    )
    truncated = examples.truncate_examples(
        parsed, examples.tokenizer(read_table(spark, data_dir, "wordpieces")), length
    )
    n_dropped_a, n_dropped_b = (
        array_size(f"tokens_{segment}") - array_size(f"kept_{segment}")
        for segment in "ab"
    )
    return truncated.select(
        "line_id",
        "task",
        "kept_a",
        "kept_b",
        (n_dropped_a + coalesce(n_dropped_b, lit(0))).alias("n_cut"),
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tasks: Iterable[str] | None = None,
    splits: Sequence[str] = SPLITS,
    length: int = SEQUENCE_LENGTH,
    lower_case: bool = True,
) -> DataFrame:
    """Convert task files into fixed-length model inputs for immediate use, without writing them to storage."""
    return _parse_and_pack(
        read_table(spark, data_dir, "task_lines"),
        data_dir,
        tasks,
        splits,
        length,
        lower_case,
    )


def augmentation_mask(
    spark: SparkSession, data_dir: str, clear_share: float = 0.0
) -> DataFrame:
    """Build a mask of the tokens in each training example that augmentation may replace."""
    train = pack_sequences(spark, data_dir, splits=["train"])
    return examples.with_augmentation_mask(train, clear_share).select(
        "line_id", "task", "aug_mask"
    )


def prepare_task_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: Sequence[str] | None = None,
    length: int = SEQUENCE_LENGTH,
    lower_case: bool = True,
    task_dir: str | None = None,
) -> DataFrame:
    """Write fixed-length, labelled model inputs partitioned by task and split, and quarantine the rejected lines.

    If ``task_dir`` is set, lines are read from ``<task_dir>/<task>/*.tsv`` instead of the ``task_lines`` table.
    """
    folder = storage.output_folder(spark, output_dir, "dataset")
    lines = (
        read_table(spark, data_dir, "task_lines")
        if task_dir is None
        else read_task_folder(spark, task_dir)
    )
    partition_columns = ["task", "split_name"]
    rejected = task_files.rejected_lines(lines)
    packed = _parse_and_pack(
        lines, data_dir, tasks, SPLITS, length, lower_case, partition_columns
    )
    if tasks is not None:
        rejected = rejected.where(col("task").isin(task_files.select_tasks(tasks)))
    storage.write_table(rejected, f"{folder}/rejected")

    length_error = raise_error(lit(f"a packed array does not have {length} entries"))
    validated_columns = {
        name: when(size(name) == length, col(name)).otherwise(length_error)
        for name in ENCODER_INPUTS
    }
    return storage.write_table(
        packed.withColumns(validated_columns), f"{folder}/examples", partition_columns
    )


def assign_minibatches(
    spark: SparkSession, data_dir: str, batch_size: int = EVAL_BATCH_SIZE
) -> DataFrame:
    """Number the dev and test examples of each task in file order and assign them to mini-batches."""
    lines = read_table(spark, data_dir, "task_lines")
    parsed = task_files.parse_examples(lines, splits=["dev", "test"]).select(
        "line_id", "task", "split_name"
    )
    keys, n_rows = storage.materialize_counted(parsed)
    return examples.assign_sequential_batches(keys, batch_size, n_rows)


def export_training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 3,
    n_shards: int = 4,
    batch_size: int = 32,
    seed: int = TEXT_SEED,
) -> DataFrame:
    """Write training examples, reshuffled each epoch, as equal-sized shards of mini-batches; return the assignments.

    Each shard is split into consecutive ``part`` partitions sorted by ``seq_no``, so that multiple Spark tasks
    can write a large shard in parallel.
    """
    folder = storage.output_folder(spark, output_dir, "shards")
    train = pack_sequences(spark, data_dir, splits=["train"]).drop("split_name", "guid")
    n_tokens = size(array_remove("input_mask", 0))
    train, n_rows = storage.materialize_counted(train.withColumn("n_tokens", n_tokens))
    sharded = examples.assign_shuffled_shards(
        train, n_rows, epochs, n_shards, batch_size, seed
    )

    partition_columns = ["task", "epoch_no", "shard", "part"]
    parts = sharded.withColumn(
        "part", format_string("%06d", floor(col("step_no") / STEPS_PER_PART))
    )
    sorted_parts = parts.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "seq_no"
    )
    shard_table = storage.write_table(
        sorted_parts, f"{folder}/shards", partition_columns
    )
    return shard_table.select(
        "line_id", "epoch_no", "task", "n_tokens", "seq_no", "shard", "step_no"
    )


def _parse_and_pack(
    lines: DataFrame,
    data_dir: str,
    tasks: Iterable[str] | None,
    splits: Sequence[str],
    length: int,
    lower_case: bool,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    parsed = task_files.parse_examples(
        repartition_if_needed(lines, "line_id"), tasks, splits
    )
    tokenize = examples.tokenizer(
        read_table(lines.sparkSession, data_dir, "wordpieces"), lower_case
    )
    return examples.pack_examples(parsed, tokenize, length, group_keys)
