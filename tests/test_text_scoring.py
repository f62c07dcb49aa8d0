"""Check each model head against a reference encoder that processes one full padded sequence at a time."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from millrace.plans import text_scoring
from millrace.session import session_settings
from millrace.settings import MODEL_CELLS
from tests import brute_force
from tests.brute_force import Encoder, get_label, loss
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    create_data_dir_with_overrides,
)

TOLERANCE = 1e-9
SLOT_GROUPS = {
    "query": 0,
    "key": 0,
    "value": 0,
    "attn_out": 1,
    "intermediate": 2,
    "output": 3,
}


@pytest.fixture
def encoder(data_dir):
    return Encoder.stored(data_dir)


def load_sequences(data_dir, head):
    return [
        row
        for row in read_table_rows(data_dir, "packed_examples")
        if row["head"] == head
    ]


def get_non_padding_positions(sequence):
    return np.flatnonzero(sequence["input_mask"]).tolist()


def group_by_task_and_split(data_dir):
    groups = defaultdict(list)
    for example in sorted(
        brute_force.packed_examples(data_dir), key=lambda example: example["line_id"]
    ):
        groups[example["task"], example["split_name"]].append(example)
    return groups


def evaluate(encoder, examples):
    """Return per-example losses and predictions, and the overall accuracy (None for regression)."""
    logits = [encoder.logits(example) for example in examples]
    predictions = [int(values.argmax()) for values in logits]
    labels = [get_label(example) for example in examples]
    accuracy = (
        fmean(a == b for a, b in zip(predictions, labels))
        if len(logits[0]) > 1
        else None
    )
    return [loss(*pair) for pair in zip(logits, labels)], predictions, accuracy


def test_embed_sequences(spark, data_dir, encoder, tmp_path):
    rows = {
        row["sequence_id"]: row for row in read_table_rows(data_dir, "packed_examples")
    }
    expected = [
        {
            "sequence_id": key,
            "n_tokens": sum(row["input_mask"]),
            "pooled": encoder.pooled(row).tolist(),
        }
        for key, row in rows.items()
    ]
    assert_same_rows(
        collect_rows(text_scoring.embed_sequences(spark, data_dir, str(tmp_path))),
        expected,
        TOLERANCE,
    )
    for output_row in collect_rows(spark.read.parquet(f"{tmp_path}/vectors")):
        row = rows[output_row["sequence_id"]]
        assert np.allclose(
            output_row["token_vectors"],
            encoder.tokens(row)[get_non_padding_positions(row)],
            atol=1e-6,
        )


def test_embed_sequences_with_three_layers_and_two_heads(spark, small_dir, tmp_path):
    rows = read_table_rows(small_dir, "encoder_weights")
    rows += [
        row | {"matrix": row["matrix"].replace(".0.", ".2.")}
        for row in rows
        if ".0." in row["matrix"]
    ]
    three_layer_dir = create_data_dir_with_overrides(
        small_dir, tmp_path, encoder_weights=rows
    )
    encoder = Encoder(brute_force.rows_to_matrices(rows), 3, 2)
    expected = [
        {"sequence_id": row["sequence_id"], "pooled": encoder.pooled(row).tolist()}
        for row in read_table_rows(small_dir, "packed_examples")
    ]
    embeddings_df = text_scoring.embed_sequences(spark, three_layer_dir, n_heads=2)
    assert_same_rows(collect_rows(embeddings_df.drop("n_tokens")), expected, TOLERANCE)
    with pytest.raises(ValueError, match="attention heads"):
        text_scoring.embed_sequences(spark, three_layer_dir, n_heads=5)


def test_all_layers_output_ends_with_final_layer(spark, small_dir, tmp_path):
    text_scoring.embed_sequences(spark, small_dir, str(tmp_path), all_layers=True)
    row = read_table_rows(small_dir, "packed_examples")[0]
    output_row = (
        spark.read.parquet(f"{tmp_path}/vectors")
        .where(f"sequence_id = {row['sequence_id']}")
        .first()
    )
    vectors = np.array(output_row.token_vectors)
    assert vectors.shape == (output_row.n_tokens, 2, 32)
    assert np.allclose(
        vectors[:, 1],
        Encoder.stored(small_dir).tokens(row)[get_non_padding_positions(row)],
        atol=1e-6,
    )


def test_predict_tokens(spark, data_dir, encoder):
    id_to_token = {
        token_id: token for token, token_id in brute_force.vocabulary(data_dir).items()
    }
    expected = [
        {
            "sequence_id": row["sequence_id"],
            "pos": pos,
            "predicted_no": int(logits.argmax()),
        }
        | {
            "predicted_token": id_to_token[logits.argmax()],
            "logit": float(logits.max()),
        }
        for row in load_sequences(data_dir, "pretrain")
        for pos, logits in enumerate(encoder.vocabulary_logits(row))
        if row["input_mask"][pos]
    ]
    assert_same_rows(
        collect_rows(text_scoring.predict_tokens(spark, data_dir)), expected, TOLERANCE
    )


def test_tag_tokens(spark, data_dir, encoder):
    expected = [
        {
            "sequence_id": row["sequence_id"],
            "pos": pos,
            "token_no": row["input_ids"][pos],
        }
        | {"logits": logits.tolist(), "predicted_tag": int(logits.argmax())}
        for row in load_sequences(data_dir, "tagging")
        for pos, logits in enumerate(encoder.dense("tagger", encoder.tokens(row)))
        if row["input_mask"][pos]
    ]
    assert_same_rows(
        collect_rows(text_scoring.tag_tokens(spark, data_dir)), expected, TOLERANCE
    )


def test_rank_choices(spark, data_dir, encoder):
    choices = sorted(
        load_sequences(data_dir, "choice"), key=lambda row: row["sequence_id"]
    )
    expected = []
    for question_id in {row["question_id"] for row in choices} - {None}:
        question_choices = [row for row in choices if row["question_id"] == question_id]
        scores = np.array(
            [
                encoder.dense("choice", encoder.pooled(row))[0]
                for row in question_choices
            ]
        )
        correct_idx = next(
            (idx for idx, row in enumerate(question_choices) if row["label"] == 1), None
        )
        expected.append(
            {
                "question_id": question_id,
                "scores": scores.tolist(),
                "best_choice": int(scores.argmax()),
            }
            | {
                "right_choice": correct_idx,
                "loss": (
                    None
                    if correct_idx is None
                    else np.logaddexp.reduce(scores) - scores[correct_idx]
                ),
            }
        )
    assert_same_rows(
        collect_rows(text_scoring.rank_choices(spark, data_dir)), expected, TOLERANCE
    )


def test_span_scores_and_loss(spark, data_dir, encoder):
    expected, losses = [], {"start": [], "end": []}
    for row in load_sequences(data_dir, "span"):
        logits = dict(zip(losses, encoder.dense("span", encoder.tokens(row)).T))
        expected.append(
            {"sequence_id": row["sequence_id"]}
            | {f"{s}_logits": v.tolist() for s, v in logits.items()}
        )
        for side in losses:
            if (
                None not in (row["start_pos"], row["end_pos"])
                and row[f"{side}_pos"] < 128
            ):
                losses[side].append(loss(logits[side], max(0, row[f"{side}_pos"])))
    assert_same_rows(
        collect_rows(text_scoring.score_spans(spark, data_dir)), expected, TOLERANCE
    )
    mean_losses = [fmean(values) for values in losses.values()]
    (result,) = text_scoring.span_loss(spark, data_dir).collect()
    assert tuple(result) == pytest.approx(
        (*map(len, losses.values()), *mean_losses, fmean(mean_losses))
    )


def test_masked_token_loss(spark, data_dir, encoder):
    mlm_losses = []
    nsp_losses = []
    tagging_losses = []
    for row in load_sequences(data_dir, "pretrain"):
        labelled = zip(encoder.vocabulary_logits(row), row["token_labels"] or [])
        mlm_losses += [loss(logits, label) for logits, label in labelled if label != -1]
        if row["label"] in (0, 1):
            nsp_losses.append(
                loss(encoder.dense("next_sentence", encoder.pooled(row)), row["label"])
            )
    for row in load_sequences(data_dir, "tagging"):
        labelled = zip(
            encoder.dense("tagger", encoder.tokens(row)),
            row["token_labels"] or [],
            row["input_mask"],
        )
        tagging_losses += [
            loss(logits, label) for logits, label, mask in labelled if mask
        ]
    assert {
        row.loss_kind: row[1:]
        for row in text_scoring.masked_token_loss(spark, data_dir).collect()
    } == {
        "masked_token": pytest.approx((len(mlm_losses), fmean(mlm_losses))),
        "next_sentence": pytest.approx((len(nsp_losses), fmean(nsp_losses))),
        "tagging": pytest.approx((len(tagging_losses), fmean(tagging_losses))),
        "pretrain_total": pytest.approx(
            (len(mlm_losses) + len(nsp_losses), fmean(mlm_losses) + fmean(nsp_losses))
        ),
    }


def test_classify_sequences(spark, data_dir, encoder):
    labels = dict.fromkeys(
        ["mnli", "mnli-mm"], ("contradiction", "entailment", "neutral")
    )
    labels |= dict.fromkeys(["qnli", "rte"], ("entailment", "not_entailment")) | {
        "sts-b": [None]
    }
    expected = []
    for example in brute_force.packed_examples(data_dir):
        logits = encoder.logits(example)
        prediction = {
            "logits": logits.tolist(),
            "predicted_label": labels.get(example["task"], "01")[logits.argmax()],
        }
        expected.append(
            {key: example[key] for key in ("line_id", "task", "split_name")}
            | prediction
        )
    assert_same_rows(
        collect_rows(text_scoring.classify_sequences(spark, data_dir)),
        expected,
        TOLERANCE,
    )


def test_substitute_tokens(spark, data_dir, encoder):
    expected = []
    for example in brute_force.packed_examples(data_dir):
        if example["split_name"] == "train":
            content_mask = ~np.isin(example["input_ids"], (0, 2, 3))
            ids = np.where(
                content_mask,
                encoder.vocabulary_logits(example).argmax(axis=1),
                example["input_ids"],
            )
            expected.append(
                {
                    "line_id": example["line_id"],
                    "task": example["task"],
                    "aug_mask": content_mask.astype(int).tolist(),
                }
                | {
                    "augmented_ids": ids.tolist(),
                    "n_changed": int((ids != example["input_ids"]).sum()),
                }
            )
    assert_same_rows(
        collect_rows(text_scoring.substitute_tokens(spark, data_dir)), expected
    )


def test_evaluate_checkpoint(spark, data_dir, encoder):
    expected = []
    for (task, split_name), examples in group_by_task_and_split(data_dir).items():
        if split_name != "train":
            losses, _, accuracy = evaluate(encoder, examples)
            batch_losses = [
                fmean(losses[start : start + 8]) for start in range(0, len(losses), 8)
            ]
            expected.append(
                {
                    "task": task,
                    "split_name": split_name,
                    "n_examples": len(examples),
                    "n_batches": len(batch_losses),
                }
                | {"eval_loss": fmean(batch_losses), "accuracy": accuracy}
            )
    assert_same_rows(
        collect_rows(text_scoring.evaluate_checkpoint(spark, data_dir)),
        expected,
        TOLERANCE,
    )


@pytest.mark.parametrize(
    ("matrix", "message"),
    [("layer.1.out_norm.bias", "lacks the matrix"), ("pooler.weight", "has shape")],
)
def test_rejects_corrupt_checkpoint(spark, small_dir, tmp_path, matrix, message):
    rows = [
        row
        for row in read_table_rows(small_dir, "encoder_weights")
        if (row["matrix"], row["row_no"]) != (matrix, 0)
    ]
    with pytest.raises(ValueError, match=message):
        text_scoring.embed_sequences(
            spark,
            create_data_dir_with_overrides(small_dir, tmp_path, encoder_weights=rows),
        )


def test_rejects_oversized_checkpoint(spark, small_dir):
    with session_settings(spark, {MODEL_CELLS.key: "1000"}), pytest.raises(
        ValueError, match=MODEL_CELLS.key
    ):
        text_scoring.embed_sequences(spark, small_dir)
