"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.frames import literal_table

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row text_hash node component kept n_rows n_words n_tokens score spans weight epoch block draw length offset a.b"
).split()

_SYLLABLES = "ba ko ri tu mel san dor vi lé ña pra sto ul fen gi".split()
_FUNCTION_WORDS = "the the the of and to a in is that".split()


def generate_text(seed: Hashable, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate deterministic text from synthetic content words and roughly one-third function words."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def apply_word_edits(text: str, seed: Hashable, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("qwxyzjh", k=6))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\r\x0b\x0c ", "web"),
    (4, "word", "web"),
    (5, generate_text("repeated", 80, 20), "books"),
    (5, generate_text("repeated", 80, 20), "books"),
    (6, generate_text("one of two", 70, 30), None),
    (6, generate_text("two of two", 70, 30), "web"),
    (None, generate_text("no id", 60, 25), "web"),
    (None, None, None),
    (-7, "Größe 東京 🙂 glued too \x00 ÉCOLE\r\n\r\nlast line ", "books"),
    (2**62, generate_text("very long", 30_000, 700), "books"),
    (8, "x" * 20_000, "web"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    df = literal_table(spark, [(*row, "web")[:3] for row in rows], SCHEMA)
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_duplicate_groups(
    ids: Sequence[int | None], sets: Sequence[set]
) -> list[int | None]:
    """Return the lowest id in each set's connected component, linking sets with Jaccard similarity >= 0.8."""

    def are_similar(a: int, b: int) -> bool:
        return bool(sets[a]) and 5 * len(sets[a] & sets[b]) >= 4 * len(
            sets[a] | sets[b]
        )

    labels = brute_force_components(len(sets), are_similar)
    return [
        min(
            (i for i, other in zip(ids, labels) if other == label and i is not None),
            default=None,
        )
        for label in labels
    ]


def make_duplicate_corpus() -> list[tuple[int, str]]:
    """Generate exact duplicates, near-duplicates above and below the threshold, an edit chain and unrelated texts."""
    texts = [generate_text("copied", 90)] * 40 + [
        generate_text(n, 20 + n) for n in range(40)
    ]
    texts += [
        apply_word_edits(generate_text(("family", n % 3), 150), n, 1 + n % 14)
        for n in range(120)
    ]
    chain_text = generate_text("chain", 200)
    for step in range(25):
        texts.append(chain_text := apply_word_edits(chain_text, step, 3))
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))
