"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from millrace.llm.bin_search import pack_lengths
from millrace.llm.corpus import scratch_space, select_texts
from millrace.llm.ragged import Ragged
from millrace.llm.tasks import LARGE_CHUNK_BYTES, map_groups, map_texts, salt_groups
from millrace.llm.token_ids import broadcast_encoder
from millrace.operators.joins import broadcast_if_small
from millrace.sources.storage import materialize

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian 32-bit) for every piece.

    Each document is tokenised and ``eos_id`` is appended, so a null or empty text yields only that id. Only documents over
    ``capacity`` are split: the first piece holds the remainder and the rest are full. Each row is a separate document,
    even with a null or duplicate id. Empty input gives an empty result, and other columns are ignored.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def encode_and_split(chunk: pa.RecordBatch) -> dict:
        token_ids = encode(chunk["text"])
        piece_counts = -(-token_ids.sizes // capacity)
        lengths = Ragged.of_sizes(np.full(piece_counts.sum(), capacity), piece_counts)
        lengths.values[lengths.offsets[:-1]] = (
            token_ids.sizes - (piece_counts - 1) * capacity
        )
        row_indices = lengths.row_numbers()
        piece_tokens = Ragged.of_sizes(
            token_ids.values.astype("<u4", copy=False), lengths.values
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": np.arange(len(row_indices)) - lengths.offsets[row_indices],
            "start": piece_tokens.offsets[:-1] - token_ids.offsets[row_indices],
            "length": lengths.values,
            "token_ids": piece_tokens.to_binary(),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_texts(
        select_texts(docs).drop("text_hash"),
        encode_and_split,
        schema,
        LARGE_CHUNK_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pieces_per_shard: int = 25_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, replacing existing columns of those names.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``. A full
    piece is its own sequence. The rest are hashed into shards of about ``pieces_per_shard``, each a representative sample of
    the lengths, and bin-packed by local search. The search shuffles only lengths, not tokens, and a shard needs at most
    one sequence more than its share. Pieces of equal length are ordered by a hash of their ids.
    """
    row = struct(
        *[pieces[name] for name in pieces.drop("sequence_id", "offset").columns]
    )
    indexed = materialize(
        pieces.select(row.alias("row"), monotonically_increasing_id().alias("item"))
    )
    length = col("row.length").cast("bigint")
    is_valid = coalesce(length.between(1, capacity), lit(False))
    n_invalid, n_short = indexed.agg(
        count_if(~is_valid), count_if(length < capacity)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    with scratch_space(pieces.sparkSession) as persist_result:
        piece_hash = xxhash64("row.doc_id", "row.piece", length)
        shard = pmod(piece_hash, lit(max(1, math.ceil(n_short / pieces_per_shard))))
        short_pieces = indexed.where(length < capacity).select(
            shard.alias("shard"), piece_hash.alias("draw"), "item", length
        )
        # Duplicate rows hash to the same shard, so salt any shard that becomes oversized.
        shards = salt_groups(
            short_pieces.toDF("shard", "draw", "item", "length"),
            "shard",
            "item",
            2 * pieces_per_shard,
        )
        schema = "item bigint, sequence_id bigint, offset bigint"
        assignments = persist_result(
            map_groups(shards, ["shard", "part"], partial(_place, capacity), schema)
        )

    sequence_id = coalesce("sequence_id", "item")
    offset = coalesce("offset", lit(0))
    packed = indexed.join(broadcast_if_small(assignments), "item", "left")
    return packed.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def _place(
    capacity: int, draws: Sequence[int], items: Sequence[int], lengths: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield each item with its sequence id and offset. A sequence reuses the unique id of its first item."""
    items_by_length = defaultdict(list)
    for _, item, length in sorted(zip(draws, items, lengths)):
        items_by_length[length].append(item)
    for sequence in pack_lengths(lengths, capacity):
        sequence_id = items_by_length[sequence[0]][-1]
        offset = 0
        for length in sequence:
            yield items_by_length[length].pop(), sequence_id, offset
            offset += length
