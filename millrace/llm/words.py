"""Dictionary-encode the words in a chunk of texts so that each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.ragged import Ragged, hash_ngrams

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a an in is that it for was were on with as be been by this are at from or not have has had but
    der die das und in den dem des von zu mit sich auf für ist war sind im nicht ein eine als auch es an
    de la le les et des en un une du que qui pour est sont dans par au sur pas avec il ce ne se
    de la el los las que en y a se del un una por con no su para al es son lo como
    """.split())


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts, each stored as a row of indices into the chunk's ``vocabulary``."""

    vocabulary: pa.Array
    codes: Ragged

    def lookup(self, word_values: np.ndarray | pa.Array) -> Ragged:
        """Map each word to its value in an array aligned with the vocabulary."""
        return self.codes.with_values(np.asarray(word_values)[self.codes.values])

    def among(self, words: frozenset[str]) -> np.ndarray:
        """Return a boolean mask of the vocabulary entries that are in ``words``."""
        return np.asarray(
            pc.is_in(self.vocabulary, pa.array(list(words), self.vocabulary.type))
        )

    def spell(self, codes: Ragged) -> pa.ListArray:
        """Decode rows of vocabulary indices into lists of words."""
        return pa.ListArray.from_arrays(
            codes.offsets.astype(np.int32), self.vocabulary.take(codes.values)
        )

    def shingles(self, length: int) -> Ragged:
        """Hash every n-gram of ``length`` words. A shorter text yields one shingle, or none if it has no words."""
        hashes = self.lookup(hash_strings(self.vocabulary))
        counts = np.maximum(hashes.sizes - length + 1, hashes.sizes > 0)
        ngrams = Ragged.of_sizes(np.arange(counts.sum()), counts)
        starts = ngrams.values + np.repeat(
            hashes.offsets[:-1] - ngrams.offsets[:-1], counts
        )
        return ngrams.with_values(
            hash_ngrams(
                hashes.values, starts, np.repeat(hashes.offsets[1:], counts), length
            )
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = np.asarray(pc.binary_length(word_lists.values)) > 0
    encoded = word_lists.values.filter(is_word).dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(is_word)])
    return EncodedWords(
        encoded.dictionary,
        Ragged(encoded.indices.to_numpy(), offsets[word_lists.offsets.to_numpy()]),
    )


def normalize_text(texts: pa.Array, fold_digits: bool = True) -> pa.Array:
    """Lowercase texts, replace ASCII punctuation with spaces and, if ``fold_digits`` is set, replace digits with 0."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[[code for code in range(128) if not chr(code).isalnum()]] = ord(" ")
    if fold_digits:
        byte_map[ord("0") : ord("9") + 1] = ord("0")
    text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
    translated = np.frombuffer(
        text_bytes.values.tobytes().translate(byte_map.tobytes()), np.uint8
    )
    return text_bytes.with_values(translated).to_binary(pa.string())


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert an Arrow string array to a NumPy array of Python bytes objects."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def compute_digests(strings: pa.Array) -> list[bytes | None]:
    """Return a 128-bit digest of each string for use as a corpus-wide key, or ``None`` for empty values."""
    return [
        xxhash.xxh3_128_digest(value) if value else None for value in as_bytes(strings)
    ]
