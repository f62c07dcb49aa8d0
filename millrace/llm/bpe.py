"""Byte-pair encoding (BPE) and decoding of a corpus. Passages shared between documents are encoded only once.

Texts are split into content-defined chunks, and Spark counts the chunks by digest. Each duplicate chunk is encoded from
one document, and its token ids are joined to every document that contains it. Each document then encodes its uncached
chunks and re-encodes the chunk boundaries. Ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from millrace.llm.content_chunks import Chunks
from millrace.llm.corpus import DOCUMENT_KEY, scratch_space, select_texts
from millrace.llm.ragged import Ragged
from millrace.llm.tasks import SMALL_CHUNK_BYTES, map_texts, text_chunks
from millrace.llm.token_ids import Encoder, tokenizer_file
from millrace.llm.words import compute_digests
from millrace.operators.joins import broadcast_if_small, join_summary
from millrace.sources.storage import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CHUNK_BYTES = 512

_BATCH_BYTES = 3 * 2**20
_DIGEST_BYTES = 16


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids``, ``n_chunks`` and ``n_reused`` (cache hits).

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding, for any BPE whose
    normalizer and pre-tokenizer look no further than the next word. ``chunk_bytes``, the mean chunk size, affects only
    how much is reused. ``decode`` adds the text from :func:`decode_documents` as ``decoded``, in the same worker.

    Texts of any length are encoded in full. A null or empty text has no tokens. Rows with a null ``doc_id`` and
    duplicate rows are encoded like any other. Empty input gives an empty result, and other columns are ignored.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    # Cached ids are matched to chunks by digest, so a key collision only gives a document extra, unused cache entries.
    texts = select_texts(docs).select(
        "doc_id", xxhash64(*DOCUMENT_KEY).alias("key"), "text"
    )
    chunk_cache = _build_chunk_cache(texts.drop("doc_id"), codec, chunk_bytes)
    keys = broadcast_if_small(chunk_cache.select("key"))
    texts_with_cache = texts.join(keys, "key", "left_semi").join(
        chunk_cache.hint("merge"), "key"
    )
    encoder_input = texts_with_cache.unionByName(
        texts.join(keys, "key", "left_anti"), allowMissingColumns=True
    )
    schema = "doc_id bigint, n_tokens bigint, token_ids binary, n_chunks bigint, n_reused bigint"
    schema += ", decoded string" if decode else ""
    return map_texts(
        encoder_input,
        partial(_encode_texts, codec, chunk_bytes, decode),
        schema,
        _BATCH_BYTES,
    )


def decode_documents(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``passthrough_cols`` and ``text``.

    The text matches ``Tokenizer.decode(ids, skip_special_tokens=False)``. Null or empty ``token_ids`` give an empty
    string, and out-of-vocabulary ids are skipped. Rows of any length are decoded independently, so duplicates are
    preserved and empty input gives an empty result. Other columns are ignored.
    """
    codec = _broadcast_codec(encoded.sparkSession, tokenizer_path)
    rows = encoded.select(
        struct(*passthrough_cols).alias("row"),
        coalesce("token_ids", lit(b"")).alias("ids"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, SMALL_CHUNK_BYTES, "ids"):
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "text": codec().decode(_unpack_ids(batch["ids"], "<u4")),
                }
            )

    schema = rows.select("row", lit("").alias("text")).schema.toNullable()
    return rows.mapInArrow(decode, schema).select("row.*", "text")


class _Codec:
    """An encoder and decoder, lazily initialized from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def encode(self) -> Callable[[pa.Array], Ragged]:
        return Encoder(self._definition, end_id=None).encode

    @cached_property
    def id_type(self) -> str:
        """The narrowest dtype that fits every token id."""
        return "<u2" if len(self._tokens) <= 2**16 else "<u4"

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode ids to text. If the tokenizer has no decoder, join the tokens with spaces in one Arrow operation."""
        if self._decoder is not None:
            return pa.array(
                [
                    self._decoder.decode(row.tolist(), skip_special_tokens=False)
                    for row in ids
                ],
                pa.string(),
            )
        valid_ids = ids.where(
            np.append(self._tokens.is_valid(), False).take(ids.values, mode="clip")
        )
        tokens = pa.ListArray.from_arrays(
            valid_ids.offsets.astype(np.int32), self._tokens.take(valid_ids.values)
        )
        return pc.binary_join(tokens, " ")

    @cached_property
    def _decoder(self) -> Tokenizer | None:
        return (
            Tokenizer.from_str(self._definition)
            if json.loads(self._definition).get("decoder")
            else None
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        definition = json.loads(self._definition)
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token |= {
            added["id"]: added["content"]
            for added in definition.get("added_tokens", [])
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )


def _broadcast_codec(spark: SparkSession, path: str | None) -> Callable[[], _Codec]:
    """Return a getter for the worker's codec. The tokenizer file is broadcast, so executors need no local copy."""
    definition = Path(path or tokenizer_file(DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    model = json.loads(definition)["model"]
    if model.get("type") != "BPE" or model.get("dropout"):
        raise ValueError("the tokenizer must be a byte-pair encoding without dropout")
    broadcast = spark.sparkContext.broadcast({"definition": definition})
    return lambda: broadcast.value.setdefault(
        "codec", _Codec(broadcast.value["definition"])
    )


def _build_chunk_cache(
    texts: DataFrame, codec: Callable[[], _Codec], chunk_bytes: int
) -> DataFrame:
    """Materialize one row per ``key`` that has duplicate chunks, with their digests and token ids in ``shared``."""
    with scratch_space(texts.sparkSession) as persist_result:
        chunks = materialize(
            map_texts(
                texts, partial(_list_chunks, chunk_bytes), "key bigint, digest binary"
            )
        )
        chunk_counts = chunks.groupBy("digest").agg(
            F.min("key").alias("key"), count("*").alias("n_rows")
        )
        assignments = (
            chunk_counts.where("n_rows > 1")
            .groupBy("key")
            .agg(collect_list(struct("digest", "n_rows")))
        )
        source_texts = texts.join(
            broadcast_if_small(materialize(assignments.toDF("key", "duties"))), "key"
        )
        encode = partial(_encode_shared_chunks, codec, chunk_bytes)
        schema = "digest binary, n_rows bigint, ids binary"
        encoded = map_texts(
            source_texts.dropDuplicates(["key"]), encode, schema, _BATCH_BYTES
        )
        by_key = join_summary(chunks, encoded, ["digest"]).groupBy("key")
        return persist_result(
            by_key.agg(collect_set(concat("digest", "ids")).alias("shared"))
        )


def _list_chunks(chunk_bytes: int, batch: pa.RecordBatch) -> dict:
    chunks = Chunks.cut(batch["text"], chunk_bytes)
    return {
        "key": batch["key"].take(chunks.owners),
        "digest": compute_digests(chunks.strings),
    }


def _encode_shared_chunks(
    codec: Callable[[], _Codec], chunk_bytes: int, batch: pa.RecordBatch
) -> dict:
    strings = Chunks.cut(batch["text"], chunk_bytes).strings
    assignments = batch["duties"].flatten()
    indices = pc.index_in(
        assignments.field("digest"), pa.array(compute_digests(strings), pa.binary())
    )
    matched = assignments.filter(indices.is_valid())
    ids = codec().encode(strings.take(indices.drop_null()))
    packed = ids.with_values(ids.values.astype(codec().id_type)).to_binary()
    return {
        "digest": matched.field("digest"),
        "n_rows": matched.field("n_rows"),
        "ids": packed,
    }


def _encode_texts(
    codec: Callable[[], _Codec], chunk_bytes: int, decode: bool, batch: pa.RecordBatch
) -> dict:
    chunks = Chunks.cut(batch["text"], chunk_bytes)
    cache = batch["shared"].flatten()
    indices = pc.index_in(
        pa.array(compute_digests(chunks.strings), pa.binary()),
        pc.binary_slice(cache, 0, _DIGEST_BYTES),
    )
    is_uncached = np.asarray(indices.is_null())
    cached_ids = _unpack_ids(
        pc.binary_replace_slice(cache, 0, _DIGEST_BYTES, b""), codec().id_type
    )
    new_ids = codec().encode(chunks.strings.filter(is_uncached))
    lookup = pa.concat_arrays(
        [
            cached_ids.with_values(cached_ids.values.astype(np.uint32)).to_lists(),
            new_ids.to_lists(),
        ]
    )
    ordered_ids = lookup.take(
        np.where(
            is_uncached,
            len(cached_ids) + np.cumsum(is_uncached) - 1,
            indices.fill_null(0),
        )
    )

    ids = chunks.join(
        Ragged(ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()),
        codec().encode,
    )
    return {
        "n_tokens": ids.sizes,
        "token_ids": ids.to_binary(),
        "n_chunks": np.bincount(chunks.owners, minlength=len(batch)),
        "n_reused": np.bincount(chunks.owners[~is_uncached], minlength=len(batch)),
        **({"decoded": codec().decode(ids)} if decode else {}),
    }


def _unpack_ids(packed: pa.Array, id_type: str) -> Ragged:
    data = Ragged.of_bytes(packed)
    return Ragged(data.values.view(id_type), data.offsets // np.dtype(id_type).itemsize)
