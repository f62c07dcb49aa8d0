"""Naive reference implementations of tokenization, packing and encoding, one example at a time without Spark."""

import math
import unicodedata
from collections import defaultdict

import numpy as np

from millrace.plans.text_data_sql import ENCODE_LABELS, READ_TASK_EXAMPLES
from tests.helpers import run_sql, read_table_rows

_erf = np.vectorize(math.erf, otypes=[float])


def vocabulary(data_dir: str) -> dict[str, int]:
    return {
        row["token"]: row["token_no"] for row in read_table_rows(data_dir, "wordpieces")
    }


def tokenize(text: str | None, vocab: dict[str, int]) -> list[int]:
    category = unicodedata.category
    cleaned = (text or "").replace("\N{REPLACEMENT CHARACTER}", "")
    printable_chars = [
        c for c in cleaned if c in "\t\n\r" or category(c) not in ("Cc", "Cf", "Co")
    ]
    spaced = ""
    for c in unicodedata.normalize("NFD", "".join(printable_chars).lower()):
        is_punctuation = category(c).startswith("P") or (
            "!" <= c <= "~" and not c.isalnum()
        )
        if is_punctuation or unicodedata.name(c, "").startswith(
            ("CJK UNIFIED", "CJK COMPATIBILITY IDEOGRAPH")
        ):
            spaced += f" {c} "
        elif category(c) != "Mn":
            spaced += c
    return [
        token
        for word in spaced.split()
        for token in (len(word) <= 100 and _split_word_pieces(word, "", vocab)) or [1]
    ]


def _split_word_pieces(
    word: str, prefix: str, vocab: dict[str, int]
) -> list[int] | None:
    matches = [word[:n] for n in range(1, len(word) + 1) if prefix + word[:n] in vocab]
    if not matches:
        return None
    suffix_ids = (
        []
        if matches[-1] == word
        else _split_word_pieces(word[len(matches[-1]) :], "##", vocab)
    )
    return None if suffix_ids is None else [vocab[prefix + matches[-1]], *suffix_ids]


def truncate(
    a: list[int], b: list[int] | None, max_length: int
) -> tuple[list[int], list[int] | None]:
    if b is None:
        return a[: max_length - 2], None
    for _ in range(len(a) + len(b) - (max_length - 3)):
        a, b = (a[:-1], b) if len(a) > len(b) else (a, b[:-1])
    return a, b


def pack(
    a: list[int], b: list[int] | None, max_length: int = 128
) -> dict[str, list[int]]:
    a, b = truncate(a, b, max_length)
    segment_a = [2, *a, 3]
    segment_b = [*b, 3] if b else []
    padding = [0] * (max_length - len(segment_a) - len(segment_b))
    return {
        "input_ids": segment_a + segment_b + padding,
        "segment_ids": [0] * len(segment_a) + [1] * len(segment_b) + padding,
        "input_mask": [1] * (len(segment_a) + len(segment_b)) + padding,
    }


def packed_examples(data_dir: str) -> list[dict]:
    vocab = vocabulary(data_dir)
    query = f"SELECT * FROM ({READ_TASK_EXAMPLES}) JOIN ({ENCODE_LABELS}) USING (line_id, task, label)"
    return [
        {
            key: row[key]
            for key in (
                "line_id",
                "task",
                "split_name",
                "guid",
                "label_id",
                "label_value",
            )
        }
        | pack(
            tokenize(row["text_a"], vocab),
            tokenize(row["text_b"], vocab) if row["text_b"] else None,
        )
        for row in run_sql(data_dir, query).to_pylist()
    ]


def rows_to_matrices(rows: list[dict], *keys: str) -> dict:
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["row_no"]):
        grouped[
            (*(row[key] for key in keys), row["matrix"]) if keys else row["matrix"]
        ].append(row["cells"])
    return {key: np.array(cells, dtype=float) for key, cells in grouped.items()}


def low_rank_approximation(matrix: np.ndarray, rank: int) -> np.ndarray:
    u, s, vt = np.linalg.svd(matrix, full_matrices=False)
    return u[:, :rank] * s[:rank] @ vt[:rank]


def loss(logits: np.ndarray, label: float) -> float:
    if len(logits) == 1:
        return float((logits[0] - label) ** 2)
    return float(np.logaddexp.reduce(logits) - logits[int(label)])


def get_label(example: dict) -> float:
    return (
        example["label_value"] if example["label_id"] is None else example["label_id"]
    )


class Encoder:
    """Reference transformer encoder that processes every position of a single sequence, including padding."""

    def __init__(
        self,
        weights: dict[str, np.ndarray],
        n_layers: int = 2,
        n_heads: int = 4,
        activation: str = "gelu",
    ):
        self.weights = weights
        self.n_layers = n_layers
        self.n_heads = n_heads
        self.activate = _ACTIVATIONS[activation]

    @classmethod
    def stored(cls, data_dir: str) -> "Encoder":
        return cls(rows_to_matrices(read_table_rows(data_dir, "encoder_weights")))

    def dense(self, name: str, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[f"{name}.weight"].T + self.weights[f"{name}.bias"][0]

    def norm(self, name: str, x: np.ndarray) -> np.ndarray:
        normalized = (x - x.mean(-1, keepdims=True)) / np.sqrt(
            x.var(-1, keepdims=True) + 1e-12
        )
        return (
            normalized * self.weights[f"{name}.weight"][0]
            + self.weights[f"{name}.bias"][0]
        )

    def tokens(self, example: dict) -> np.ndarray:
        x = (
            self.weights["embeddings.word"][example["input_ids"]]
            + self.weights["embeddings.position"][:128]
        )
        x = self.norm(
            "embeddings.norm",
            x + self.weights["embeddings.segment"][example["segment_ids"]],
        )
        for layer in (f"layer.{index}" for index in range(self.n_layers)):
            query, key, value = (
                self.dense(f"{layer}.{projection}", x)
                for projection in ("query", "key", "value")
            )
            context = []
            for head_dims in np.split(np.arange(32), self.n_heads):
                scores = (
                    query[:, head_dims]
                    @ key[:, head_dims].T
                    / math.sqrt(len(head_dims))
                )
                scores -= 10000 * (1 - np.array(example["input_mask"]))
                attention = np.exp(scores - scores.max(1, keepdims=True))
                context.append(
                    attention / attention.sum(1, keepdims=True) @ value[:, head_dims]
                )
            x = self.norm(
                f"{layer}.attn_norm",
                x + self.dense(f"{layer}.attn_out", np.hstack(context)),
            )
            intermediate = self.activate(self.dense(f"{layer}.intermediate", x))
            x = self.norm(
                f"{layer}.out_norm", x + self.dense(f"{layer}.output", intermediate)
            )
        return x

    def pooled(self, example: dict) -> np.ndarray:
        return np.tanh(self.dense("pooler", self.tokens(example)[0]))

    def logits(self, example: dict) -> np.ndarray:
        return self.dense(f"classifier.{example['task']}", self.pooled(example))

    def vocabulary_logits(self, example: dict) -> np.ndarray:
        transformed = self.norm(
            "mlm.norm", self.activate(self.dense("mlm.transform", self.tokens(example)))
        )
        return (
            transformed @ self.weights["embeddings.word"].T + self.weights["mlm.bias"]
        )


_ACTIVATIONS = {
    "gelu": lambda x: x * (1 + _erf(x / math.sqrt(2))) / 2,
    "relu": lambda x: x * (x > 0),
    "swish": lambda x: x / (1 + np.exp(-x)),
}
