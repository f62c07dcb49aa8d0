"""WordPiece tokenisation of a single text (Wu et al., 2016)."""

import unicodedata
from array import array
from collections.abc import Mapping
from itertools import chain

import regex

UNKNOWN_ID = 1
MAX_WORD_LENGTH = 100

_INVISIBLE = regex.compile(r"(?![\t\n\r])[\p{Cc}\p{Cf}\p{Co}\N{REPLACEMENT CHARACTER}]")
_MARKS = regex.compile(r"\p{Mn}")

# Each punctuation mark, visible ASCII symbol and CJK ideograph is treated as a separate word.
_SINGLE_CHAR_TOKENS = r"\p{P}!-/:-@\[-`{-~\p{Unified_Ideograph}"
_WORD = regex.compile(
    rf"[{_SINGLE_CHAR_TOKENS}]|[^{_SINGLE_CHAR_TOKENS}\p{{White_Space}}]+"
)

_MAX_CACHE_SIZE = 200_000


class Tokenizer(dict):
    """Maps space-delimited chunks of text to packed token ids, caching the results for short chunks.

    Words repeat often in natural text, so nearly every chunk needs only one dictionary lookup.
    """

    def __init__(self, vocabulary: Mapping[str, int], lower_case: bool = True):
        super().__init__()
        self._vocabulary = vocabulary
        self._lower_case = lower_case

    def token_ids(self, text: str) -> array:
        """Return the token ids of the full text, in order."""
        return array(
            "i", b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        )

    def __missing__(self, chunk: str) -> bytes:
        cleaned = _INVISIBLE.sub("", chunk)
        if self._lower_case:
            cleaned = _MARKS.sub("", unicodedata.normalize("NFD", cleaned.lower()))
        ids = array(
            "i", chain.from_iterable(map(self._pieces, _WORD.findall(cleaned)))
        ).tobytes()
        if len(self) >= _MAX_CACHE_SIZE:
            # Frequent chunks are quickly re-cached, so clearing adapts to changing text with no per-lookup overhead.
            self.clear()
        if len(chunk) <= MAX_WORD_LENGTH:
            self[chunk] = ids
        return ids

    def _pieces(self, word: str) -> list[int]:
        """Split a word into subword ids by greedy longest-match-first, returning ``[UNKNOWN_ID]`` on failure."""
        if len(word) > MAX_WORD_LENGTH:
            return [UNKNOWN_ID]
        ids, prefix = [], ""
        while word:
            match_len = next(
                (
                    n
                    for n in range(len(word), 0, -1)
                    if prefix + word[:n] in self._vocabulary
                ),
                0,
            )
            if not match_len:
                return [UNKNOWN_ID]
            ids.append(self._vocabulary[prefix + word[:match_len]])
            word, prefix = word[match_len:], "##"
        return ids
