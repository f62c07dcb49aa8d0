"""Spark helpers shared by the corpus operators: document keys and scratch space."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from millrace.operators.joins import broadcast_if_small, join_null_safe
from millrace.session import session_settings
from millrace.sources.storage import stage_scope

WORD = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so the document key includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text_hash``, ``text`` and ``extra_cols``, to avoid collisions with output columns."""
    doc_id = col("doc_id").cast("bigint")
    text = text_or_empty()
    return docs.select(
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def select_texts_with_row(docs: DataFrame) -> DataFrame:
    """Select the :func:`select_texts` columns, plus the original input row as the struct ``row``."""
    return select_texts(docs, struct("*").alias("row"))


def join_documents(
    texts: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join texts to a materialized table with one row per document key, broadcast if small to avoid a shuffle."""
    return join_null_safe(texts, broadcast_if_small(lookup), DOCUMENT_KEY, how)


def document_order(*extra_cols: str) -> Column:
    """Return a struct that sorts by document key and then ``extra_cols``, with null ids last."""
    return struct(col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY, *extra_cols)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it per array element in ``func``."""
    return transform(array(value), func)[0]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`stage_scope` in which each job also cleans up its shuffle files once its result is materialized."""
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), stage_scope(
        spark
    ) as persist_result:
        yield persist_result
