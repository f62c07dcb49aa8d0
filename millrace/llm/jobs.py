"""Jobs that run the corpus operators on a data directory. Each returns one row per document, copy or piece."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
    try_sum,
)

from millrace.frames import repartition_if_needed
from millrace.llm.bpe import encode_documents
from millrace.llm.fuzzy_lines import dedup_lines
from millrace.llm.hyperminhash import find_near_duplicates
from millrace.llm.identifiers import PII_KINDS
from millrace.llm.lattice import Vocabulary
from millrace.llm.likelihood import DEFAULT_VOCABULARY, score_documents
from millrace.llm.mixing import MixtureConfig, mix_sources
from millrace.llm.packing import split_into_pieces, pack_pieces
from millrace.llm.periodic_runs import find_periodic_runs
from millrace.llm.personal_data import find_personal_data
from millrace.llm.quality_classifier import extract_text_features, fit_quality_model
from millrace.llm.quality_rules import evaluate_quality_rules
from millrace.llm.token_ids import tokenizer_file
from millrace.llm.token_store import read_token_store, write_token_store
from millrace.llm.vector_codes import encode_vectors, fit_codebooks
from millrace.operators.joins import join_summary
from millrace.sources.storage import materialize
from millrace.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ``documents`` table, repartitioning if needed to use every core."""
    return repartition_if_needed(spark.read.parquet(table_path(data_dir, "documents")))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained using only the positive labels in ``labels``.

    Labels for a third of the ids are ``held_out`` for evaluation. Documents with conflicting labels are not treated
    as positives.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~_is_held_out(3))
    positives = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where("quality = 1")
    )
    features = materialize(extract_text_features(read_documents(spark, data_dir)))
    score = fit_quality_model(features, positives).score()
    scored = features.select(
        "doc_id", _is_held_out(3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def mix_by_temperature(
    spark: SparkSession,
    data_dir: str,
    recipe: MixtureConfig = MixtureConfig(min_share=1),
) -> DataFrame:
    """Resample the corpus at its original size with more balanced sources, returning one row per sampled copy."""
    sampled = mix_sources(
        read_documents(spark, data_dir).select("doc_id", "text", "source"), recipe
    )
    return sampled.select(
        "row.doc_id", "row.source", "weight", "epoch", "block", "n_tokens"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Label each document with the lowest id in its connected component, linking at shingle similarity >= 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words)


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's validated PII spans by kind, hash them, and list all its spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Plan the packing of all documents into sequences of 2,048 tokens, with a checksum of each piece's token ids."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), tokenizer_path=tokenizer_path
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Score each document with a subword model and a word-level baseline (``base_score``), fitted on an 80% split."""
    vocabulary = Vocabulary.read(vocabulary_path or tokenizer_file(DEFAULT_VOCABULARY))
    scores = score_documents(
        read_documents(spark, data_dir), vocabulary, _is_held_out(5)
    )
    return scores.withColumnRenamed("word_score", "base_score")


def export_token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a compressed store, then read it back and return a checksum per document."""
    store_dir = write_token_store(
        spark.read.parquet(table_path(data_dir, "documents")),
        output_dir,
        tokenizer_path,
    )
    return (
        read_token_store(spark, store_dir)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results per document. ``base_failed`` flags too-short or repetitive ones."""
    results = evaluate_quality_rules(read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetition"])
    ).alias("base_failed")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        *leading_columns,
        base_failed,
        "kept",
        *results.drop(*leading_columns, "kept").columns,
    )


def dedup_fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir))


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer, returning digests of both results and chunk reuse counts."""
    encoded = encode_documents(
        read_documents(spark, data_dir), tokenizer_path, decode=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "n_chunks", "n_reused")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 16-byte code in hex, its quantization error and the total error for its label."""
    vectors = repartition_if_needed(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    codebooks = fit_codebooks(vectors)
    encoded = materialize(encode_vectors(vectors, codebooks, ["vec_id", "label"]))
    totals = encoded.groupBy("label").agg(
        count("*").alias("n_rows"), try_sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return join_summary(encoded, totals, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def collapse_periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to a single period."""
    return find_periodic_runs(read_documents(spark, data_dir))


def _is_held_out(n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to fold 1. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
