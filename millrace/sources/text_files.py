"""Read and write unquoted TSV files with variable field counts in parallel, preserving exact line numbers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    split,
    when,
    xxhash64,
)

from millrace.operators.joins import join_summary
from millrace.operators.ordering import RANGE_COLUMN, running_sums, with_range_ids
from millrace.sources.storage import materialize

LINES_PER_PART = 5_000_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_tab_fields(line: Column) -> Column:
    """Split a line on tabs, keeping empty fields. An empty line yields an empty array."""
    return when(line == "", array().cast("array<string>")).otherwise(
        split(line, "\t", -1)
    )


def write_text_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write the ``raw_line`` values of each ``file_id`` in ``line_no`` order as one UTF-8 text file.

    Each file is written by a single task, so files longer than about ``lines_per_part`` lines are split into
    consecutive part files, which :func:`read_text_files` reassembles.
    """
    sort_columns = ["line_no", "line_id"]
    ranged_df = with_range_ids(
        lines_df, ["file_id"], sort_columns, range_rows=lines_per_part
    )
    part = (
        coalesce(floor(col(RANGE_COLUMN) / 2), lit(0))
        if RANGE_COLUMN in ranged_df.columns
        else lit(0)
    )
    parts_df = ranged_df.withColumn("part", format_string("%06d", part)).repartition(
        "file_id", "part"
    )
    sorted_df = parts_df.sortWithinPartitions("file_id", "part", *sort_columns).select(
        "file_id", "part", "raw_line"
    )
    sorted_df.write.partitionBy("file_id", "part").text(output_dir, lineSep="\n")


def read_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of :func:`write_text_files` as ``line_id``, ``file_id``, ``line_no`` and ``raw_line``."""
    reader = spark.read.schema("value string, file_id bigint, part string")
    numbered_df = _number_lines(reader.text(input_dir, lineSep="\n"), col("file_id"))
    # Hadoop's reader strips a leading byte order mark. Restore it when exactly three bytes are unaccounted for.
    bom = when(
        col("unread_bytes") == len(_BYTE_ORDER_MARK.encode()), _BYTE_ORDER_MARK
    ).otherwise("")
    return numbered_df.withColumn("raw_line", concat(bom, "raw_line")).drop(
        "unread_bytes"
    )


def read_task_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<input_dir>/<task>/<name>.tsv`` files as a ``task_lines`` table. Lines may end in LF or CRLF."""
    numbered_df = _number_lines(
        spark.read.text(f"{input_dir}/*/*.tsv"), col("_metadata.file_path")
    )
    path_parts = split("file_id", "/")
    return numbered_df.select(
        "line_id",
        xxhash64("file_id").alias("file_id"),
        element_at(path_parts, -2).alias("task"),
        element_at(path_parts, -1).alias("file_name"),
        "line_no",
        "raw_line",
    )


def _number_lines(text_df: DataFrame, file_id: Column) -> DataFrame:
    """Number lines without shuffling them: add the line count of earlier input splits to the index in the split.

    A file's first line also gets ``unread_bytes``: the file size minus the bytes in its lines and line feeds.
    """
    split_keys = ["file_id", "path", "split_start"]
    # Ids are consecutive within a split. Materialize them because a second scan might assign different ones.
    lines_df = materialize(
        text_df.select(
            file_id.alias("file_id"),
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_size").alias("file_bytes"),
            monotonically_increasing_id().alias("scan_id"),
            "value",
        )
    )
    splits_df = lines_df.groupBy(*split_keys, "file_bytes").agg(
        count("*").alias("n_rows"),
        F.min("scan_id").alias("first_id"),
        F.sum(octet_length("value") + 1).alias("line_bytes"),
    )
    cumulative_lines = F.sum("n_rows").over(
        Window.partitionBy("file_id").orderBy("path", "split_start")
    )
    unread_bytes = col("file_bytes") - F.sum("line_bytes").over(
        Window.partitionBy("file_id", "path")
    )
    totals_df = running_sums(
        splits_df.withColumn("folder", lit(0)),
        ["folder"],
        split_keys,
        {"end": col("n_rows")},
    )
    offsets_df = totals_df.select(
        *split_keys,
        "n_rows",
        "first_id",
        (col("end") - col("n_rows")).alias("first_line_id"),
        (cumulative_lines - col("n_rows")).alias("first_line_no"),
        when(col("split_start") == 0, unread_bytes).alias("unread_bytes"),
    )
    index_in_split = col("scan_id") - col("first_id")
    return join_summary(lines_df, offsets_df, split_keys).select(
        (col("first_line_id") + index_in_split).alias("line_id"),
        "file_id",
        (col("first_line_no") + index_in_split).alias("line_no"),
        col("value").alias("raw_line"),
        when(index_in_split == 0, col("unread_bytes")).alias("unread_bytes"),
    )
