"""Small test tables covering edge cases: nulls, NaN, ties, duplicates, gaps, hot keys and malformed lines.

All content, including the deliberately corrupted text, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from millrace.sources.task_files import LAST_FIELD, TASKS, Task
from tests.helpers import create_data_dir_with_overrides

# Batch 5 has no labels, batch 6 only negatives, and batch 8 a single row.
BATCH_SIZES = {2: 150, 3: 60, 5: 20, 6: 30, 8: 1, 11: 70}

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "null",
    "-",
    "a",
    "A",
    "a ",
    "1:a",
    "a1:",
    "\u00e9",
    "e\u0301",
    "x" * 300,
]

EDGE_CASE_TEXTS = [
    "",
    "   ",
    '"unbalanced quote \\',
    "Caf\u00e9 CAFE\u0301 na\u00efve \u0130stanbul \u039f\u0394\u039f\u03a3",
    "[SEP] is three words; so-called $5+2",
    "zero\u200bwidth\x00control\x0b\x1c\x85\ufffd\ue000 \u00a0no\u3000break\u2028line",
    "\u4e2d\u6587mixed\U0001f600 \u00bfqu\u00e9? \uf900",
    "a" * 100 + " " + "a" * 101,
    "many words here " * 60,
    "the " * 70,
]


def write_edge_case_tables(output_dir: Path, sample_dir: Path) -> None:
    """Write the edge-case tables, reusing the vocabulary, encoder and descriptor from ``sample_dir``."""
    rng = random.Random(7)
    rows = _batch_rows(rng)
    create_data_dir_with_overrides(
        str(sample_dir),
        output_dir,
        batch_rows=rows,
        batch_labels=_batch_labels(rng, rows),
        eval_logits=_eval_logits(rng),
        train_steps=_train_steps(rng),
        weight_rows=_weight_rows(),
        prune_trials=_prune_trials(),
        task_lines=_task_lines(rng),
        documents=[
            {"doc_id": i, "text": text}
            for i, text in enumerate([None, "a\tb\r\nc", *EDGE_CASE_TEXTS])
        ],
        packed_examples=_packed_examples(rng),
    )


def _batch_rows(rng: random.Random) -> list[dict]:
    def inject_missing(value: float) -> float | None:
        return rng.choice([value] * 8 + [None, math.nan])

    batch_numbers = [
        batch_no for batch_no, size in BATCH_SIZES.items() for _ in range(size)
    ]
    rng.shuffle(batch_numbers)
    return [
        {
            "row_id": (index - 100) * 10**10,
            "batch_no": batch_no,
            "time_0": rng.uniform(-90_000, 80_000),
            "time_1": inject_missing(
                rng.choice(
                    [600.0, 0.0, -0.0, -1.0, *[rng.randrange(-200, 200) * 900.5] * 6]
                )
            ),
            "time_2": inject_missing(1.7e9 + rng.random()),
            "time_3": 1.7e9 + batch_no,
            "num_0": inject_missing(rng.gauss(0, 1)),
            "num_1": inject_missing(rng.choice([0.0, -0.0, -0.000001, 2.5])),
            "num_2": inject_missing(float(rng.choice([0, 1, 127]))),
            "num_3": float(rng.randrange(-127, 127)),
            "num_4": rng.choice([1e39, 1.0, 3.0]),
            "num_5": inject_missing(0.1),
            "num_6": 2.0**40,
            "num_7": rng.choice([None, math.nan]),
            "cat_0": rng.choice(
                [
                    "hot",
                    "hot",
                    None,
                    rng.choice(EDGE_CASE_VALUES),
                    f"user{rng.randrange(40)}",
                ]
            ),
            "cat_1": rng.choice(EDGE_CASE_VALUES),
            "cat_2": rng.choice([*EDGE_CASE_VALUES, f"new in {batch_no}"]),
            "cat_3": rng.choice([None, "x"]),
            "cat_4": None,
            "cat_5": f"session{index}",
            "cat_6": f"version{batch_no}",
            "cat_7": rng.choice(["live"] * 30 + ["test"]),
            "mv_0": rng.choice([None, "1,2", "2,1", "1, 2", ""]),
            "mv_1": None if batch_no == 2 else str(rng.randrange(9)),
        }
        for index, batch_no in enumerate(batch_numbers)
    ]


def _batch_labels(rng: random.Random, rows: list[dict]) -> list[dict]:
    start = datetime(2024, 1, 1, 23, 30)
    labels = [
        {
            "row_id": row["row_id"],
            "label": {5: None, 6: 0, 8: 1}.get(
                row["batch_no"], rng.choice([0, 0, 0, 1, 1, None])
            ),
            "arrived_at": start + timedelta(hours=rng.choice([0, 1, 900])),
        }
        for row in rows
        if row["batch_no"] == 8 or rng.random() < 0.9
    ]
    orphan_label = {"row_id": 1, "label": 1, "arrived_at": start}
    return [*labels, orphan_label, *labels[:20], *[labels[0]] * 150]


def _eval_logits(rng: random.Random) -> list[dict]:
    rows = []
    runs = [
        ("cola", 2, 130),
        ("mrpc", 2, 17),
        ("mnli", 3, 25),
        ("sts-b", 1, 90),
        ("sts-b", 1, 1),
        ("other", 2, 9),
    ]
    for run_id, (task, n_logits, n_examples) in enumerate(runs):
        for epoch_no, split_name in [(0, "dev"), (0, "test"), (3, "dev"), (4, "dev")]:
            for example_no in rng.sample(range(10_000), n_examples):
                edge_case_logits = [0.1, 0.3, 5000.0, -5000.0]
                logits = [
                    rng.choice([*edge_case_logits, rng.gauss(0, 1), rng.random()])
                    for _ in range(n_logits)
                ]
                label = (
                    rng.randrange(n_logits) if n_logits > 1 else rng.randrange(6) / 2
                )
                rows.append(
                    {
                        "run_id": run_id,
                        "task": task,
                        "epoch_no": epoch_no,
                        "split_name": split_name,
                        "example_no": example_no,
                        "logits": rng.choice(
                            [[0.1] * n_logits if epoch_no == 3 else logits] * 20
                            + [None]
                        ),
                        "label": rng.choice(
                            [1.0 if epoch_no == 4 else float(label)] * 20 + [None]
                        ),
                    }
                )
    skipped_epoch_row = rows[0] | {"epoch_no": 9, "logits": None}
    rows += [skipped_epoch_row, *rows[:40], *[rows[50]] * 300]
    rng.shuffle(rows)
    return rows


def _train_steps(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "epoch_no": epoch_no,
            "step_no": rng.randrange(12),
            "loss": rng.choice(
                [None, math.nan, *([] if epoch_no == 7 else [rng.random()] * 3)]
            ),
            "logged_at": datetime(2024, 1, 1, rng.randrange(2)),
        }
        for run_id, epoch_no in [(0, 0), (0, 7), (1, 3), (99, 0)]
        for _ in range(40)
    ]


def _weight_rows() -> list[dict]:
    rng = np.random.default_rng(7)
    tied_values = [0.0, -0.0, 0.5, -0.5, 1e-40, 300.0]
    matrices = {
        "layer.0.query.weight": rng.normal(size=(8, 8)),
        "layer.0.query.bias": rng.normal(size=(1, 8)),
        "layer.0.key.weight": np.zeros((8, 8)),
        "layer.0.value.weight": np.outer(np.arange(8), np.arange(8) % 3),
        "layer.0.attn_out.weight": rng.choice(tied_values, (8, 8)),
        "layer.0.attn_norm.weight": rng.normal(size=(1, 8)),
        "layer.3.key.bias": rng.normal(size=(1, 8)),
        "layer.3.output.weight": np.zeros((8, 32)),
        "layer.11.intermediate.weight": rng.normal(size=(40, 10)),
        "layer.11.output.weight": rng.normal(size=(10, 40)),
        "layerX0.query.weight": rng.normal(size=(3, 1)),
        "mlm.bias": rng.normal(size=(1, 150)),
        "embeddings.word": np.where(
            rng.random((120, 1)) < 0.5,
            rng.choice(tied_values, (120, 9)),
            rng.normal(size=(120, 9)),
        ),
    }
    matrices["embeddings.word"][::3] = 0
    trials_by_checkpoint = {10: [2, 3, None], 11: [1], 12: [None], 13: [404]}
    rows = [
        {
            "checkpoint_id": checkpoint_id,
            "trial_id": trials[row_no % len(trials)],
            "matrix": name,
            "row_no": row_no * row_no,
            "cells": (cells * (checkpoint_id - 9)).tolist(),
        }
        for checkpoint_id, trials in trials_by_checkpoint.items()
        for name, matrix in matrices.items()
        for row_no, cells in enumerate(matrix)
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _prune_trials() -> list[dict]:
    skewed_params = {f"pr{slot}": 0.01 for slot in range(48)} | {
        "pr0": 1,
        "pr46": 4e-2,
        "pt1": "svd",
        "PR47": 0.9,
    }
    trials = [
        ("cola", None),
        ("CoLA", json.dumps(skewed_params)),
        ("rte", '{"note": "x"}'),
        ("sts-b", "{}"),
        ("other", "{}"),
    ]
    return [
        {"trial_id": trial_id, "task": task, "params": params}
        for trial_id, (task, params) in enumerate(trials, 1)
    ]


def _task_line(rng: random.Random, task: Task) -> str:
    fields = [
        f"f{index}"
        for index in range(max(task.text_a_field, task.text_b_field or 0) + 2)
    ]
    fields[task.text_a_field] = rng.choice(EDGE_CASE_TEXTS)
    if task.text_b_field is not None:
        fields[task.text_b_field] = rng.choice(EDGE_CASE_TEXTS)
    label = rng.choice(task.labels or ("3", "-0.25", "4.750"))
    fields[-1 if task.label_field == LAST_FIELD else task.label_field] = label
    line = "\t".join(fields)
    malformed_lines = [
        "",
        "\t",
        line + "\t",
        line.replace(label, f"{label} "),
        line.rsplit("\t", 2)[0],
        line + "e3",
    ]
    return rng.choice([line] * 14 + malformed_lines)


def _task_lines(rng: random.Random) -> list[dict]:
    files = [
        (name, file.file_name, task)
        for name, task in TASKS.items()
        for file in task.files
    ]
    files += [
        ("RTE", "dev.tsv", TASKS["rte"]),
        ("rte", "Dev.tsv", TASKS["rte"]),
        ("other", "dev.tsv", TASKS["rte"]),
    ]
    lines = [
        {
            "file_id": file_id,
            "task": name,
            "file_name": file_name,
            "line_no": 2 * line_index,
        }
        | {
            "raw_line": ("\ufeff" if line_index == 0 and file_id % 2 else "")
            + _task_line(rng, task)
        }
        for file_id, (name, file_name, task) in enumerate(files)
        for line_index in range(60 if name == "RTE" else 9)
    ]
    rng.shuffle(lines)
    return [line | {"line_id": 3 * index} for index, line in enumerate(lines)]


def _packed_examples(rng: random.Random) -> list[dict]:
    rows = []
    for sequence_id in range(48):
        head = ["pretrain", "tagging", "span", "choice"][sequence_id % 4]
        length = rng.choice([1, 5, 9, 40, 128])
        mask = [
            int(pos == 0 or (pos < length and rng.random() < 0.9)) for pos in range(128)
        ]
        mlm_labels = [rng.choice([-1] * 30 + [0, 77]) for _ in range(128)]
        labels = {
            "pretrain": rng.choice([mlm_labels, mlm_labels, [-1] * 128]),
            "tagging": [rng.randrange(5) for _ in mask],
        }
        rows.append(
            {
                "sequence_id": -sequence_id,
                "head": head,
                "question_id": rng.choice([None, 1, 1, 1, 2, sequence_id]),
                "input_ids": [rng.randrange(2000) for _ in mask],
                "segment_ids": [int(pos > length // 2) for pos in range(128)],
                "input_mask": mask,
                "token_labels": rng.choice([labels.get(head)] * 4 + [None]),
                "label": rng.choice([None, 0, 1, -1 if head == "pretrain" else 0]),
                "start_pos": rng.choice([None, -3, 0, 4, 127, 128]),
                "end_pos": rng.choice([None, -1, 6, 60, 500]),
            }
        )
    duplicate_choices = [
        rows[3] | {"sequence_id": new_id, "question_id": 100, "label": 0}
        for new_id in (7, 8, 9)
    ]
    return rows + duplicate_choices
