"""Parse the TSV files of the ten GLUE benchmark tasks (Wang et al., 2018) into examples."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    size,
    when,
)

from millrace.frames import literal_lookup, literal_table
from millrace.sources.text_files import split_tab_fields

SPLITS = ("train", "dev", "test")
LAST_FIELD = -1
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class TaskFile:
    """A task's input file, with its dataset split and the guid prefix for its examples."""

    file_name: str
    split_name: str
    guid_prefix: str


_TRAIN = TaskFile("train.tsv", "train", "train")
_DEV = TaskFile("dev.tsv", "dev", "dev")


@dataclass(frozen=True)
class Task:
    """A task's field indices, labels in class order (empty for regression), metrics and input files.

    If ``id_field`` is None, the line number is used as the id.
    """

    id_field: int | None
    text_a_field: int
    text_b_field: int | None
    label_field: int
    labels: tuple[str, ...]
    metrics: tuple[str, ...] = ("acc",)
    files: tuple[TaskFile, ...] = (_TRAIN, _DEV)
    has_header: bool = True
    skips_short_lines: bool = False

    @property
    def is_regression(self) -> bool:
        """Whether the label is a continuous value."""
        return not self.labels

    @property
    def n_outputs(self) -> int:
        """The number of logits."""
        return len(self.labels) or 1


_BINARY_LABELS = ("0", "1")
_ENTAILMENT_LABELS = ("entailment", "not_entailment")
_NLI_LABELS = ("contradiction", "entailment", "neutral")
_ACC_F1_METRICS = ("acc", "f1", "acc_and_f1")
_MATCHED = (
    TaskFile("dev_matched.tsv", "dev", "dev_matched"),
    TaskFile("test_matched.tsv", "test", "test_matched"),
)
_MISMATCHED = TaskFile("dev_mismatched.tsv", "dev", "dev_matched")

# The published file layouts: field indices of id, text_a, text_b and label, followed by the class labels.
TASKS = {
    "mrpc": Task(
        None,
        3,
        4,
        0,
        _BINARY_LABELS,
        _ACC_F1_METRICS,
        (_TRAIN, _DEV, TaskFile("test.tsv", "test", "test")),
    ),
    "mnli": Task(0, 8, 9, LAST_FIELD, _NLI_LABELS, files=(_TRAIN, *_MATCHED)),
    "mnli-mm": Task(0, 8, 9, LAST_FIELD, _NLI_LABELS, files=(_TRAIN, _MISMATCHED)),
    "cola": Task(None, 3, None, 1, _BINARY_LABELS, ("mcc",), has_header=False),
    "sst-2": Task(None, 0, None, 1, _BINARY_LABELS),
    "sts-b": Task(0, 7, 8, LAST_FIELD, (), ("pearson", "spearmanr", "corr")),
    "qqp": Task(0, 3, 4, 5, _BINARY_LABELS, _ACC_F1_METRICS, skips_short_lines=True),
    "qnli": Task(
        0,
        1,
        2,
        LAST_FIELD,
        _ENTAILMENT_LABELS,
        files=(_TRAIN, TaskFile("dev.tsv", "dev", "dev_matched")),
    ),
    "rte": Task(0, 1, 2, LAST_FIELD, _ENTAILMENT_LABELS),
    "wnli": Task(0, 1, 2, LAST_FIELD, _BINARY_LABELS),
}

_LAYOUT_SCHEMA = (
    "task string, file_name string, split_name string, guid_prefix string, has_header boolean, id_field int, "
    "text_a_field int, text_b_field int, label_field int, labels array<string>, skips_short_lines boolean"
)


def select_tasks(names: Iterable[str] | None) -> list[str]:
    """Return the distinct lowercased task names, or all tasks for None. Raise ValueError on unknown names."""
    selected = (
        list(TASKS)
        if names is None
        else list(dict.fromkeys(name.lower() for name in names))
    )
    unknown = [name for name in selected if name not in TASKS]
    if unknown:
        raise ValueError(f"unknown tasks {unknown}; choose from {list(TASKS)}")
    return selected


def parse_examples(
    lines_df: DataFrame,
    tasks: Iterable[str] | None = None,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Parse valid lines into examples, leaving the text unchanged and adding numeric label columns."""
    tasks = select_tasks(tasks)
    file_names = {
        file.file_name
        for name in tasks
        for file in TASKS[name].files
        if file.split_name in splits
    }
    selected_df = lines_df.where(
        col("file_name").isin(sorted(file_names)) & lower("task").isin(tasks)
    )
    valid_df = _validate_lines(selected_df).where(
        ~col("is_header") & col("reason").isNull()
    )
    example_id = coalesce(_get_field("id_field"), col("line_no").cast("string"))
    is_regression = size("labels") == 0
    return valid_df.select(
        "line_id",
        "task",
        "split_name",
        concat("guid_prefix", lit("-"), example_id).alias("guid"),
        _get_field("text_a_field").alias("text_a"),
        _get_field("text_b_field").alias("text_b"),
        "label",
        when(~is_regression, array_position("labels", col("label")) - 1)
        .cast("int")
        .alias("label_id"),
        when(is_regression, col("label").try_cast("double")).alias("label_value"),
    )


def label_text(label_id: Column) -> Column:
    """Map a class index to its label for the row's ``task``. Return null for regression tasks."""
    labels_by_task = {
        name: list(task.labels) for name, task in TASKS.items() if task.labels
    }
    return get(literal_lookup(col("task"), labels_by_task), label_id)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return non-header lines that fail validation, with the rejection reason and a ``fatal`` flag."""
    reason = col("reason")
    is_skippable = (reason == "unused_file") | (
        (reason == "short_line") & col("skips_short_lines")
    )
    rejected_df = _validate_lines(lines_df).where(
        ~col("is_header") & reason.isNotNull()
    )
    return rejected_df.select(
        "line_id",
        "task",
        "reason",
        size("fields").alias("n_fields"),
        (~is_skippable).alias("fatal"),
        "raw_line",
    )


def fail_on_fatal(rejected_df: DataFrame) -> None:
    """Raise ValueError for the first rejected line marked ``fatal``, if any."""
    line = rejected_df.where("fatal").orderBy("line_id").first()
    if line is not None:
        raise ValueError(
            f"line {line.line_id} of task {line.task} is malformed: {line.reason}"
        )


def _get_field(index_column: str) -> Column:
    index = col(index_column)
    return get("fields", when(index == LAST_FIELD, size("fields") - 1).otherwise(index))


def _build_layout_table(spark: SparkSession) -> DataFrame:
    rows = [
        (
            name,
            file.file_name,
            file.split_name,
            file.guid_prefix,
            task.has_header,
            task.id_field,
        )
        + (
            task.text_a_field,
            task.text_b_field,
            task.label_field,
            task.labels,
            task.skips_short_lines,
        )
        for name, task in TASKS.items()
        for file in task.files
    ]
    return literal_table(spark, rows, _LAYOUT_SCHEMA)


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the layout columns, ``fields``, ``label``, ``is_header`` and a rejection ``reason`` (null if valid)."""
    fields_df = lines_df.withColumns(
        {"task": lower("task"), "fields": split_tab_fields(col("raw_line"))}
    )
    joined_df = fields_df.join(
        broadcast(_build_layout_table(lines_df.sparkSession)),
        ["task", "file_name"],
        "left",
    )
    label = _get_field("label_field")
    is_valid_label = when(size("labels") == 0, label.rlike(NUMBER_PATTERN))
    max_field_index = greatest(
        "id_field", "text_a_field", "text_b_field", "label_field"
    )
    reason = (
        when(~col("task").isin(list(TASKS)), "unknown_task")
        .when(col("split_name").isNull(), "unused_file")
        .when(size("fields") <= max_field_index, "short_line")
        .when(~is_valid_label.otherwise(array_contains("labels", label)), "bad_label")
    )
    is_header = col("has_header").eqNullSafe(True) & (col("line_no") == 0)
    return joined_df.withColumns(
        {"label": label, "is_header": is_header, "reason": reason}
    )
