"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of repeated words."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from millrace.llm.ragged import Ragged

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_WORDS = 800_000
_WORDS_PER_CALL = 64

_SIMPLE_WORD = r"^ [A-Za-zÀ-ÖØ-öø-ž]+$"

# Matches a byte-level vocabulary token that would merge the end of a simple word with the following space.
_BRIDGING_TOKEN = r"([A-Za-z]|[ÃÄÅ].|^[^Ġ])Ġ"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Tokenizer pipeline steps that process each word independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str | None, end_id: int
) -> Callable[[pa.Array], Ragged]:
    """Wrap :meth:`Encoder.encode` for tasks. The tokenizer file is broadcast, so executors need no local copy."""
    definition = Path(path or tokenizer_file(DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> Ragged:
        # Workers reuse a broadcast value across a job's tasks, so storing the encoder in it preserves its cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"].encode(texts)

    return encode


class Encoder:
    """Encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, then appends any ``end_id``.

    Tokens never span the start of a word in a plain byte-level BPE or in one that drops whitespace. For these, texts
    are split into words and looked up in a bounded cache, and only cache misses are tokenized. All other tokenizers
    receive the full texts.
    """

    def __init__(self, definition: str, end_id: int | None):
        self._definition = definition
        self._end_id = end_id
        config = json.loads(definition)
        self._is_byte_level = _is_plain_byte_level(config)
        self._by_words = self._is_byte_level or _drops_white_space(config)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text as unsigned 32-bit integers."""
        ids = (
            self._encode_by_words(texts)
            if self._by_words
            else _encode(self._tokenizer, texts)
        )
        if self._end_id is None:
            return ids
        return Ragged.of_sizes(
            np.insert(ids.values, ids.offsets[1:], self._end_id), ids.sizes + 1
        )

    def _encode_by_words(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        bounds = find_word_boundaries(text_bytes)
        words = pa.chunked_array(
            [self._words, Ragged(text_bytes.values, bounds).to_binary(pa.string())]
        )
        words = words.combine_chunks().dictionary_encode()
        n_cached = len(self._words)
        id_lookup = pa.concat_arrays(
            [self._ids, self._encode_new(words.dictionary[n_cached:])]
        )
        # The dictionary is in first-seen order, so truncating it tends to keep the frequent words.
        self._words, self._ids = (
            words.dictionary[:_CACHED_WORDS],
            id_lookup[:_CACHED_WORDS],
        )
        ids = id_lookup.take(words.indices[n_cached:])
        return Ragged(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, text_bytes.offsets)],
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Simple words (a space plus letters) need no pre-splitting, so they are batched."""
        if not self._is_byte_level:
            return _encode(self._tokenizer, words).to_lists()
        is_simple = np.asarray(pc.match_substring_regex(words, _SIMPLE_WORD))
        simple = Ragged.of_bytes(words.filter(is_simple))
        concatenated = Ragged(
            simple.values,
            np.append(simple.offsets[:-1:_WORDS_PER_CALL], simple.offsets[-1]),
        )
        ids = _encode(
            self._unsplit_tokenizer, concatenated.to_binary(pa.string())
        ).values
        simple_ids = Ragged(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), simple.offsets, "right"),
        )
        other_ids = _encode(self._tokenizer, words.filter(~is_simple))
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), len(simple) + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays([simple_ids.to_lists(), other_ids.to_lists()]).take(
            indices
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _unsplit_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batches = (
        strings[start : start + _WORDS_PER_CALL]
        for start in range(0, len(strings), _WORDS_PER_CALL)
    )
    ids = [
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return Ragged.of_sizes(
        np.fromiter(chain.from_iterable(ids), np.uint32), [len(row) for row in ids]
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        model.get("type") == "BPE"
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(re.search(_BRIDGING_TOKEN, token) for token in model["vocab"])
        and _has_plain_added_tokens(definition)
    )


def _drops_white_space(definition: dict) -> bool:
    """Check whether pre-tokenization drops whitespace, leaving letter runs, single digits and symbol runs."""

    def get_steps(section: str, key: str) -> list[dict]:
        return (
            definition[section].get(key, [definition[section]])
            if definition.get(section)
            else []
        )

    return (
        not definition["model"].get("dropout")
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers")[:1] == [_WORD_SPLITTER]
        and all(
            step["type"] == "ByteLevel"
            for step in get_steps("pre_tokenizer", "pretokenizers")[1:]
        )
        and _has_plain_added_tokens(definition)
    )


def _has_plain_added_tokens(definition: dict) -> bool:
    return all(
        re.fullmatch(r"<[\w|/]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", [])
    )


def find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return byte offsets where both pre-tokenizer patterns always split, regardless of context.

    These are text boundaries, the position of a space that precedes a visible character, and the position between a
    letter and a following period, comma or newline.
    """
    data = texts.values
    is_visible = np.arange(256) > ord(" ")
    is_visible[list(_UNICODE_SPACE_LEAD_BYTES + b"<")] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_offsets[is_visible[data[space_offsets + 1]]]] = True
    before_delimiter = np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == ord("\n"))
    )
    lowercased = data[before_delimiter] | 0x20
    is_boundary[
        before_delimiter[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1
    ] = True
    return np.flatnonzero(is_boundary)
