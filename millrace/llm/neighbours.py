"""Pair each text with the next one in id order, without sorting the corpus in a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    isnull,
    last,
    lit,
    pmod,
    struct,
    when,
)

from millrace.frames import get_python_parallelism
from millrace.llm.corpus import DOCUMENT_KEY
from millrace.operators.ordering import RANGE_COLUMN, with_range_ids

_MAX_DOC_ID = 2**63 - 1


def with_next_text(
    texts: DataFrame, metadata: DataFrame, block_rows: int = 1000
) -> DataFrame:
    """Add the ``next`` text (by ascending id, nulls last) and the columns of ``metadata`` (materialized, one row per text).

    ``texts`` is the output of :func:`millrace.llm.corpus.select_texts`. Ties on id are broken by text hash, and the last row
    wraps around to the first text. Rows are range-partitioned into blocks of about ``block_rows``, and each block also gets
    the first rows of the next. Metadata rows sort just before their text, so one shuffle serves both lookups.
    """
    key = coalesce("doc_id", lit(_MAX_DOC_ID))
    min_key, n_rows = metadata.agg(F.min(key), count("*")).first()
    packed = metadata.select(
        *DOCUMENT_KEY, struct(*metadata.drop(*DOCUMENT_KEY).columns).alias("facts")
    )
    combined = texts.unionByName(packed, allowMissingColumns=True).withColumns(
        {"key": key, "is_text": isnull("facts")}
    )
    ranged = with_range_ids(
        combined.withColumn("all", lit(0)), ["all"], ["key"], 2 * n_rows, 2 * block_rows
    )
    range_id = col(RANGE_COLUMN) if RANGE_COLUMN in ranged.columns else lit(0)
    block = floor((range_id + 1) / 2)
    last_block = ranged.agg(F.max(block)).first()[0]

    def assign_to(
        target_block: Column | int | None, sort_order: int, condition: Column
    ) -> Column:
        return when(
            condition,
            struct(
                lit(target_block).cast("bigint").alias("block"),
                lit(sort_order).alias("turn"),
            ),
        )

    assignments = [
        assign_to(block, 0, lit(True)),
        assign_to(block - 1, 1, range_id % 2 == 1),
        assign_to(last_block, 2, key == min_key),
    ]
    replicated = ranged.select(
        *combined.columns, inline(array_compact(array(*assignments)))
    )
    n_tasks = get_python_parallelism(texts.sparkSession)
    partitioned = replicated.withColumn(
        "task", pmod("block", n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    block_window = Window.partitionBy("task", "block").orderBy(
        "turn", "key", *DOCUMENT_KEY, "is_text"
    )
    row_metadata = last("facts", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = partitioned.withColumns(
        {
            "next": expr("lead(text) IGNORE NULLS").over(block_window),
            "facts": row_metadata,
        }
    )
    return filled.where("turn = 0 AND is_text").select(
        *texts.columns, "facts.*", "next"
    )
