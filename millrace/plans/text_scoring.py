"""Inference jobs that apply the saved encoder and its heads to packed sequences and task files."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
)

from millrace.frames import literal_lookup, repartition_if_needed
from millrace.functions.logits import argmax, cross_entropy
from millrace.operators import metrics
from millrace.operators.text import augmentation, inference, pretraining
from millrace.operators.text.examples import numeric_label
from millrace.operators.text.inference import apply_head
from millrace.plans.text_data import pack_sequences
from millrace.sources import storage
from millrace.sources.checkpoints import (
    DEFAULT_ATTENTION_HEADS,
    Checkpoint,
    SharedModels,
    classifier_heads,
    group_models_by_size,
    read_encoder,
    read_generator,
    save_and_reload,
)
from millrace.sources.tables import read_table
from millrace.sources.task_files import TASKS, label_text

# Default number of attention heads to evaluate with each activation function.
ATTENTION_HEADS_BY_ACTIVATION = {"gelu": 4, "relu": 2, "swish": 8}


def embed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_layers: bool = False,
    n_heads: int = DEFAULT_ATTENTION_HEADS,
) -> DataFrame:
    """Write the pooled and non-padding token embeddings of each sequence, and return the pooled embeddings."""
    folder = storage.output_folder(spark, output_dir, "embeddings")
    encoder = read_encoder(spark, data_dir, n_heads=n_heads)
    vectors = apply_head(
        _read_sequences(spark, data_dir),
        encoder,
        inference.embeddings(all_layers),
        ["sequence_id"],
    )
    return storage.write_table(vectors, f"{folder}/vectors").drop("token_vectors")


def classify_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_heads: int = DEFAULT_ATTENTION_HEADS,
) -> DataFrame:
    """Score each example with its task's saved classifier and write predictions partitioned by task and split."""
    folder = storage.output_folder(spark, output_dir, "predictions")
    encoder = read_encoder(spark, data_dir, classifier_heads(TASKS), n_heads)
    partition_cols = ["task", "split_name"]
    scored = apply_head(
        pack_sequences(spark, data_dir),
        encoder,
        inference.CLASSIFIER,
        ["line_id", *partition_cols],
    )
    predictions = scored.withColumn(
        "predicted_label", label_text(argmax(col("logits")))
    )
    return storage.write_table(
        predictions.hint("rebalance", *partition_cols),
        f"{folder}/predictions",
        partition_cols,
    )


def evaluate_checkpoint(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = metrics.EVAL_BATCH_SIZE,
    n_heads: int = DEFAULT_ATTENTION_HEADS,
) -> DataFrame:
    """Evaluate the saved model on each task's dev and test splits, and write its loss and accuracy."""
    folder = storage.output_folder(spark, output_dir, "evaluation")
    encoder = read_encoder(spark, data_dir, classifier_heads(TASKS), n_heads)
    held_out = pack_sequences(spark, data_dir, splits=["dev", "test"]).select(
        "*", numeric_label()
    )
    group_cols = ["task", "split_name"]
    scored = apply_head(
        held_out, encoder, inference.CLASSIFIER, [*group_cols, "line_id", "label"]
    )
    outcomes, n_rows = storage.materialize_counted(metrics.compute_outcomes(scored))
    results = metrics.batched_metrics(
        outcomes, group_cols, "line_id", batch_size, n_rows
    )
    return storage.write_table(
        results.drop("n_undefined", "mean_mcc"), f"{folder}/results"
    )


def substitute_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generator_dir: str | None = None,
    n_heads: int = DEFAULT_ATTENTION_HEADS,
) -> DataFrame:
    """Write the training examples with each content token replaced by the language model's top prediction.

    ``generator_dir`` is an output folder of ``train_token_generator``. If omitted, the saved encoder is used.
    """
    folder = storage.output_folder(spark, output_dir, "augmented")
    generator = read_generator(spark, data_dir, generator_dir, n_heads)
    augmented = augmentation.substitute(
        pack_sequences(spark, data_dir, splits=["train"]), generator
    )
    saved = storage.write_table(augmented, f"{folder}/examples")
    return saved.select("line_id", "task", "aug_mask", "augmented_ids", "n_changed")


def predict_tokens(
    spark: SparkSession, data_dir: str, n_heads: int = DEFAULT_ATTENTION_HEADS
) -> DataFrame:
    """Predict the most likely WordPiece token at each non-padding position of the pre-training sequences."""
    encoder = read_encoder(spark, data_dir, ["mlm"], n_heads)
    scored = apply_head(
        _read_sequences(spark, data_dir, "pretrain"),
        encoder,
        inference.BEST_TOKENS,
        ["sequence_id"],
    )
    predictions = scored.select(
        "sequence_id", inline(arrays_zip("pos", "predicted_no", "logit"))
    )
    # Safe to broadcast: the encoder passed its size check and can only predict tokens that it has embeddings for.
    vocab = read_table(spark, data_dir, "wordpieces").toDF(
        "predicted_token", "predicted_no"
    )
    encoder_vocab = vocab.where(
        col("predicted_no") < len(encoder.weights["embeddings.word"])
    )
    decoded = predictions.join(broadcast(encoder_vocab), "predicted_no", "left")
    return decoded.select(
        "sequence_id", "pos", "predicted_no", "predicted_token", "logit"
    )


def rank_choices(
    spark: SparkSession, data_dir: str, n_heads: int = DEFAULT_ATTENTION_HEADS
) -> DataFrame:
    """Score each multiple-choice question, select the top choice, and compute the loss against the correct one.

    Choices are scored before grouping, so the shuffle by question moves scores rather than full sequences.
    """
    encoder = read_encoder(spark, data_dir, ["choice"], n_heads)
    choices = _read_sequences(spark, data_dir, "choice").where(
        col("question_id").isNotNull()
    )
    scored = apply_head(
        choices, encoder, inference.CHOICE, ["question_id", "sequence_id", "label"]
    )
    sorted_choices = sort_array(collect_list(struct("sequence_id", "score", "label")))
    questions = scored.groupBy("question_id").agg(sorted_choices.alias("choices"))
    scores = col("choices.score")
    correct_index = (nullif(array_position("choices.label", 1), lit(0)) - 1).cast("int")
    return questions.select(
        "question_id",
        scores.alias("scores"),
        argmax(scores).alias("best_choice"),
        correct_index.alias("right_choice"),
        cross_entropy(scores, correct_index).alias("loss"),
    )


def tag_tokens(
    spark: SparkSession, data_dir: str, n_heads: int = DEFAULT_ATTENTION_HEADS
) -> DataFrame:
    """Return the tag logits and predicted tag for each non-padding token of the tagging sequences."""
    encoder = read_encoder(spark, data_dir, ["tagger"], n_heads)
    tokens = _compute_tag_logits(
        _read_sequences(spark, data_dir, "tagging"), encoder, "sequence_id"
    )
    return tokens.withColumn("predicted_tag", argmax(col("logits")))


def score_spans(
    spark: SparkSession, data_dir: str, n_heads: int = DEFAULT_ATTENTION_HEADS
) -> DataFrame:
    """Compute answer start and end logits for every position of the span sequences, including padding."""
    encoder = read_encoder(spark, data_dir, ["span"], n_heads)
    return apply_head(
        _read_sequences(spark, data_dir, "span"),
        encoder,
        inference.SPAN,
        ["sequence_id"],
    )


def span_loss(
    spark: SparkSession, data_dir: str, n_heads: int = DEFAULT_ATTENTION_HEADS
) -> DataFrame:
    """Compute the answer-span loss, clamping negative positions to 0 and ignoring those past the sequence end."""
    encoder = read_encoder(spark, data_dir, ["span"], n_heads)
    labelled = _read_sequences(spark, data_dir, "span").dropna(
        subset=["start_pos", "end_pos"]
    )
    scored = apply_head(labelled, encoder, inference.SPAN, ["start_pos", "end_pos"])

    def boundary_loss(boundary: str) -> Column:
        return cross_entropy(
            col(f"{boundary}_logits"), greatest(f"{boundary}_pos", lit(0))
        ).alias(boundary)

    return scored.select(boundary_loss("start"), boundary_loss("end")).agg(
        F.count("start").alias("n_start"),
        F.count("end").alias("n_end"),
        avg("start").alias("start_loss"),
        avg("end").alias("end_loss"),
        ((avg("start") + avg("end")) / 2).alias("loss"),
    )


def masked_token_loss(
    spark: SparkSession, data_dir: str, n_heads: int = DEFAULT_ATTENTION_HEADS
) -> DataFrame:
    """Compute the masked-token, next-sentence and tagging losses, plus the pre-training total of the first two."""
    encoder = read_encoder(spark, data_dir, ["mlm", "next_sentence", "tagger"], n_heads)
    losses = pretraining.compute_example_losses(
        pretraining.masked_examples(_read_sequences(spark, data_dir)), encoder
    )
    tagged = _read_sequences(spark, data_dir, "tagging").where(
        col("token_labels").isNotNull()
    )
    tag_losses = _compute_tag_logits(tagged, encoder, "token_labels").select(
        cross_entropy(col("logits"), get("token_labels", "pos")).alias("tag_loss")
    )

    n_masked = coalesce(F.sum("n_hidden"), lit(0))
    n_sentences = F.count("sentence_loss")
    mlm_loss = try_divide(F.sum("hidden_loss"), n_masked)
    nsp_loss = avg("sentence_loss")
    loss_aggs = {
        "masked_token": (n_masked, mlm_loss),
        "next_sentence": (n_sentences, nsp_loss),
        "tagging": (F.count("tag_loss"), avg("tag_loss")),
        "pretrain_total": (n_masked + n_sentences, mlm_loss + nsp_loss),
    }
    loss_structs = [
        struct(
            lit(kind).alias("loss_kind"), n_terms.alias("n_terms"), loss.alias("loss")
        )
        for kind, (n_terms, loss) in loss_aggs.items()
    ]
    all_losses = losses.unionByName(tag_losses, allowMissingColumns=True)
    return all_losses.agg(array(*loss_structs).alias("kinds")).select(inline("kinds"))


def score_configured_checkpoints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    heads: Mapping[str, int] | None = None,
) -> DataFrame:
    """Save the encoder under several configurations, and score every sequence with each reloaded checkpoint.

    ``heads`` maps each activation to its number of attention heads. Each model uses only the settings in its saved
    configuration. Returns the pooled embeddings and, for pre-training sequences, the mean masked-token loss.
    """
    folder, heads = (
        storage.output_folder(spark, output_dir, "configured"),
        heads or ATTENTION_HEADS_BY_ACTIVATION,
    )
    encoder = read_encoder(spark, data_dir, ["mlm", "next_sentence"], n_heads=1)
    variants = {
        name: replace(encoder, activation=name, n_heads=count).validate()
        for name, count in heads.items()
    }
    sequences = _read_sequences(spark, data_dir).withColumn(
        "token_labels", pretraining.masked_token_labels()
    )
    schema = "activation string, sequence_id bigint, n_heads int, pooled array<double>, masked_loss double"
    scores = storage.AppendLog(spark, f"{folder}/scores", schema)
    for model_names in group_models_by_size(spark, list(variants), encoder):
        models = save_and_reload(
            spark,
            {name: variants[name] for name in model_names},
            f"{folder}/checkpoints",
        )
        config_cols = {
            setting: literal_lookup(
                col("model"),
                {name: getattr(model, setting) for name, model in models.items()},
            )
            for setting in ("activation", "n_heads")
        }
        with SharedModels(spark, models) as shared_models:
            replicated = sequences.withColumn("model", explode(lit(model_names)))
            losses = pretraining.compute_example_losses(
                replicated, shared_models, "model", "sequence_id"
            )
            scores.append(
                losses.withColumns(
                    config_cols | {"masked_loss": try_divide("hidden_loss", "n_hidden")}
                )
            )
    return scores.read()


def _read_sequences(
    spark: SparkSession, data_dir: str, head: str | None = None
) -> DataFrame:
    sequences = repartition_if_needed(
        read_table(spark, data_dir, "packed_examples"), "sequence_id"
    )
    return sequences if head is None else sequences.where(col("head") == head)


def _compute_tag_logits(
    sequences: DataFrame, encoder: Checkpoint, passthrough_col: str
) -> DataFrame:
    scored = apply_head(sequences, encoder, inference.TAGGER, [passthrough_col])
    return scored.select(
        passthrough_col, inline(arrays_zip("pos", "token_no", "logits"))
    )
