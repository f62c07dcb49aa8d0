"""Input table schemas and readers. Each table is a Parquet file or folder in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

# batch_rows is omitted because its schema is derived from the dataset descriptor.
SCHEMAS = {
    "batch_labels": "row_id bigint, label int, arrived_at timestamp_ntz",
    "dataset_info": (
        "dataset_name string, n_time int, n_num int, n_cat int, n_mv int, n_features int, time_budget int"
    ),
    "documents": "doc_id bigint, text string",
    "task_lines": (
        "line_id bigint, file_id bigint, task string, file_name string, line_no bigint, raw_line string"
    ),
    "wordpieces": "token string, token_no int",
    "encoder_weights": "matrix string, row_no bigint, cells array<float>",
    "packed_examples": (
        "sequence_id bigint, head string, question_id bigint, input_ids array<int>, segment_ids array<int>, "
        "input_mask array<int>, token_labels array<int>, label int, start_pos int, end_pos int"
    ),
    "weight_rows": "checkpoint_id bigint, trial_id bigint, matrix string, row_no bigint, cells array<float>",
    "prune_trials": "trial_id bigint, task string, params string",
    "eval_logits": (
        "run_id bigint, task string, epoch_no int, split_name string, example_no bigint, "
        "logits array<double>, label double"
    ),
    "train_steps": "run_id bigint, epoch_no int, step_no bigint, loss double, logged_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
