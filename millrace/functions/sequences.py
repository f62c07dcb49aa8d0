"""Column expressions that convert one or two token arrays into a fixed-length model input.

A null second array indicates a single text. An empty one indicates a pair whose second text has no tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    greatest,
    least,
    lit,
    size,
    when,
    zip_with,
)

SEQUENCE_LENGTH = 128
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
START_ID = SPECIAL_TOKENS.index("[CLS]")
SEPARATOR_ID = SPECIAL_TOKENS.index("[SEP]")


def truncate_pair(a: Column, b: Column, length: int) -> tuple[Column, Column]:
    """Truncate the inputs to fit ``length``, removing tokens from the end of the longer one (``b`` on ties)."""
    max_tokens = length - 3
    pair_len_a = least(
        size(a), greatest(lit((max_tokens + 1) // 2), max_tokens - size(b))
    )
    max_len_a = when(b.isNull(), length - 2).otherwise(pair_len_a)
    return F.slice(a, 1, max_len_a), F.slice(b, 1, max_tokens - pair_len_a)


def build_model_inputs(a: Column, b: Column, length: int) -> dict[str, Column]:
    """Build ids, segment ids and mask for ``[CLS] a [SEP]``, plus ``b [SEP]`` if ``b`` is non-empty.

    The inputs must already be truncated to fit ``length``.
    """
    separator = array(lit(SEPARATOR_ID))
    segment_a = concat(array(lit(START_ID)), a, separator)
    segment_b = when(size(b) > 0, concat(b, separator)).otherwise(
        array().cast("array<int>")
    )
    len_a, len_b = size(a) + 2, size(segment_b)
    padding = _repeat_value(0, length - len_a - len_b)
    return {
        "input_ids": concat(segment_a, segment_b, padding),
        "segment_ids": concat(
            _repeat_value(0, len_a), _repeat_value(1, len_b), padding
        ),
        "input_mask": concat(_repeat_value(1, len_a + len_b), padding),
    }


def content_mask(input_ids: Column, input_mask: Column) -> Column:
    """Return a mask that is 1 for content tokens and 0 for ``[CLS]``, ``[SEP]`` and padding."""
    special_ids = (START_ID, SEPARATOR_ID)
    return zip_with(
        input_ids,
        input_mask,
        lambda token, mask: when(token.isin(*special_ids), 0).otherwise(mask),
    )


def _repeat_value(value: int, count: Column) -> Column:
    return array_repeat(lit(value), count)
