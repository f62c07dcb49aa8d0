"""A table of thresholds on simple text statistics, compiled into built-in expressions: one scan and no shuffle."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from millrace.llm.corpus import WORD, evaluate_once, text_or_empty
from millrace.llm.words import STOP_WORDS

SYMBOL = "[#*$%&|<>]"

_CAPITALS = r"\p{Lu}{2,}"
_WINDOW_WORDS = 3


class Rule(NamedTuple):
    """Bounds on a count or, if ``per`` names a second count, on their ratio. A value equal to a bound passes."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("capitals", "n_capital_runs", "n_words", at_most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("duplicate_line_text", "dup_line_chars", "line_chars", at_most=0.3),
    Rule("short_lines", "n_words", "n_lines", at_least=3),
    Rule("repetition", "n_repeat_words", "n_words", at_most=0.5),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For each row: ``doc_id``, the counts below, the names of its ``failed_rules``, and ``kept`` if there are none.

    ``n_words``, ``word_chars``      words, and the code points in them
    ``n_symbols``                    characters of ``SYMBOL``
    ``n_capital_runs``               runs of two or more capitals
    ``n_stop_words``                 words that are stop words, in lower case or capitalised
    ``n_lines``, ``line_chars``      lines that have a word, and their code points
    ``n_dup_lines``, ``dup_line_chars``  the same for those equal to an earlier line
    ``n_repeat_words``               words inside a three-word window that occurs more than once

    Texts are measured whole, in O(n log n). A null text counts as empty, and a ratio of 0 to 0 passes. Rows are judged
    one by one, so null ids and repeated rows stay as they are and an empty table gives an empty result. Other columns
    are ignored.
    """
    return _apply_rules(docs, col("doc_id"), rules, stop_words)


def filter_passing_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns unchanged."""
    return (
        _apply_rules(docs, struct("*").alias("row"), rules, stop_words)
        .where("kept")
        .select("row.*")
    )


def _apply_rules(
    docs: DataFrame, carried: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"), lines.alias("lines")
    )
    counts = transform(
        array(parts),
        lambda part: _text_counts(text, part["words"], part["lines"], stop_words),
    )
    # The generator keeps a later filter from being pushed into the counts, which would compute them twice.
    measured = docs.select(carried, inline(counts))
    names = array(*[when(_violates_rule(rule), rule.name) for rule in rules]).cast(
        "array<string>"
    )
    failed = array_compact(names)
    return measured.select(
        "*", failed.alias("failed_rules"), (size(failed) == 0).alias("kept")
    )


def _violates_rule(rule: Rule) -> Column:
    value = try_divide(rule.count, rule.per) if rule.per else col(rule.count)
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def n_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    forms = sorted({form for word in stop_words for form in (word, word.capitalize())})
    counts = {
        "n_words": size(words),
        "word_chars": n_chars(words),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_capital_runs": regexp_count(text, lit(_CAPITALS)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(forms))),
        "n_lines": size(lines),
        "line_chars": n_chars(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": n_chars(lines) - n_chars(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, each followed by its position, so that equal ones become neighbours."""
    steps = range(_WINDOW_WORDS)
    heads = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    tagged = transform(
        heads,
        lambda _, i: concat_ws(
            " ", *[words[i + step] for step in steps], i.cast("string")
        ),
    )

    def with_an_equal_neighbour(ordered: Column) -> Column:
        def repeats(windows: Column, i: Column) -> Column:
            return (windows[i] == get(windows, i - 1)) | (
                windows[i] == get(windows, i + 1)
            )

        untagged = transform(
            ordered, lambda entry: substring_index(entry, " ", _WINDOW_WORDS)
        )
        return evaluate_once(
            untagged,
            lambda windows: F.filter(ordered, lambda _, i: repeats(windows, i)),
        )

    repeated = evaluate_once(sort_array(tagged), with_an_equal_neighbour)
    starts = transform(
        repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    covered = flatten(
        transform(starts, lambda start: array(*[start + step for step in steps]))
    )
    return size(array_distinct(covered))
