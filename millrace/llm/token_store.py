"""Grammar-compressed storage for a corpus's token ids, sorted by ``doc_id`` with random access by document.

A store is a folder with two Parquet tables. ``shards`` has one row per chunk of consecutive documents: their ids and
token counts, the :class:`Grammar` of their tokens, and the chunk's token offset within its ``part`` (the partition
written by one task). ``parts`` has each partition's token offset in the corpus. It is written last, so its presence
marks the store as complete.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, spark_partition_id

from millrace.frames import collect_bounded, literal_table, get_python_parallelism
from millrace.llm.corpus import DOCUMENT_KEY, select_texts
from millrace.llm.grammar import Grammar
from millrace.llm.ragged import Ragged
from millrace.llm.tasks import LARGE_CHUNK_BYTES, arrow_schema, text_chunks
from millrace.llm.token_ids import broadcast_encoder
from millrace.sources.storage import output_folder, write_table

_SHARD_SCHEMA = (
    "part int, start bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, terminals binary, rules binary, lengths binary, symbols binary"
)
_PART_SCHEMA = "part int, part_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"

# Limits the size of the parts table, which is collected to the driver and broadcast.
_MAX_PARTS = 250_000


def write_token_store(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> str:
    """Tokenize, compress and write the documents to an empty ``folder`` (a new one by default) and return its path.

    Each document is stored as its token ids followed by ``end_id``, so a null or empty text yields only ``end_id``.
    Documents are never split across shards. Every row is stored: null ids sort last, and duplicate ids are ordered by
    text hash. Empty input produces an empty store, and other columns are ignored.
    """
    spark = docs.sparkSession
    output_schema = arrow_schema(_SHARD_SCHEMA)
    folder = output_folder(spark, folder, "tokens")
    encode = broadcast_encoder(spark, tokenizer_path, end_id)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for chunk in text_chunks(batches, LARGE_CHUNK_BYTES):
            token_ids = encode(chunk["text"])
            doc_id_bounds = pc.min_max(chunk["doc_id"]).as_py()
            shard = {
                "part": partition_id,
                "start": token_offset,
                "n_tokens": len(token_ids.values),
            }
            shard |= {
                "min_doc_id": doc_id_bounds["min"],
                "max_doc_id": doc_id_bounds["max"],
            }
            shard |= {
                "doc_ids": chunk["doc_id"].to_pylist(),
                "doc_tokens": token_ids.sizes,
            }
            yield pa.RecordBatch.from_pylist(
                [shard | Grammar.compress(token_ids.values).to_bytes()], output_schema
            )
            token_offset += len(token_ids.values)

    # The source partition id acts as a salt, letting heavily duplicated rows spread across partitions.
    order = [*[asc_nulls_last(key) for key in DOCUMENT_KEY], "origin"]
    texts = select_texts(docs, spark_partition_id().alias("origin"))
    sorted_df = texts.repartitionByRange(
        min(get_python_parallelism(spark), _MAX_PARTS), *order
    ).sortWithinPartitions(*order)
    shards = write_table(
        sorted_df.select("doc_id", "text").mapInArrow(
            compress_partition, _SHARD_SCHEMA
        ),
        f"{folder}/shards",
    )

    token_counts = sorted(
        collect_bounded(shards.groupBy("part").sum("n_tokens"), "parts", _MAX_PARTS)
    )
    part_offsets = accumulate((n_tokens for _, n_tokens in token_counts), initial=0)
    parts = literal_table(
        spark,
        zip((partition_id for partition_id, _ in token_counts), part_offsets),
        _PART_SCHEMA,
    )
    write_table(parts.coalesce(1), f"{folder}/parts")
    return folder


def read_token_store(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids`` (little-endian 32-bit).

    If the inclusive ``id_range`` is given, only overlapping shards are read, and only the matching documents' tokens
    are decoded.
    """
    output_schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = shard["doc_ids"].values
            start, stop = 0, len(doc_ids)
            if id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = non_null_ids.searchsorted(id_range[0])
                stop = non_null_ids.searchsorted(id_range[1], "right")
            if start >= stop:
                continue
            offsets = np.concatenate([[0], np.cumsum(shard["doc_tokens"].values)])[
                start : stop + 1
            ]
            buffers = {
                name: shard[name].as_buffer()
                for name in ("terminals", "rules", "lengths", "symbols")
            }
            token_ids = Ragged(
                Grammar.from_bytes(**buffers).decode(offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            starts = shard["part_start"].as_py() + shard["start"].as_py() + offsets[:-1]
            yield pa.record_batch(
                [doc_ids[start:stop], starts, token_ids.sizes, token_ids.to_binary()],
                output_schema,
            )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    if id_range:
        shards = shards.where(
            (col("max_doc_id") >= id_range[0]) & (col("min_doc_id") <= id_range[1])
        )
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
    return shards.join(broadcast(parts), "part").mapInArrow(
        decode_shards, _DOCUMENT_SCHEMA
    )
