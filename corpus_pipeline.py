"""Build packed training sequences from raw documents: filter, deduplicate lines and documents, mix, and pack.

Each stage takes ``(spark, docs, sf_dir)``, and its output is written to Parquet and read back by the next stage. All
stages except the last preserve their input columns. No stage truncates long texts, and an empty input produces an
empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from millrace.frames import repartition_if_needed
from millrace.llm.fuzzy_lines import remove_repeated_lines
from millrace.llm.hyperminhash import drop_near_duplicates
from millrace.llm.mixing import MixtureConfig, mix_sources
from millrace.llm.packing import split_into_pieces, pack_pieces
from millrace.llm.quality_rules import filter_passing_documents
from millrace.sources.storage import output_folder, stage_scope, write_table
from millrace.sources.tables import table_path

MIN_WORDS = 50


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Thresholds are inclusive, and duplicate rows get the same result.
    """
    return filter_passing_documents(repartition_if_needed(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the occurrence with the lowest id, and update ``n_chars``.

    A near-duplicate document loses most of its lines, and the remainder would fail the quality rules, so documents
    trimmed below ``MIN_WORDS`` words are dropped. Null and empty texts are kept, and duplicate rows get the same edits.
    """
    deduped = remove_repeated_lines(repartition_if_needed(docs), min_words=MIN_WORDS)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each connected component of near-duplicates (five-word shingle similarity >= 0.8).

    Duplicate rows collapse to one, and a hash of the text breaks ties between equal ids. Documents with no words are
    never clustered and are always kept.
    """
    return drop_near_duplicates(
        repartition_if_needed(docs), shingle_words=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling the large ones, treating null as its own source.

    No source is upsampled, since the corpus was just deduplicated. Rebalancing drops at most 20% of the tokens, and
    the retained fraction is logged.
    """
    return mix_sources(
        repartition_if_needed(docs), MixtureConfig(max_epochs=1, min_share=0.8)
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    Null or empty text becomes a single EOS token, long text is split into pieces, and duplicate rows are each packed.
    """
    return pack_pieces(
        split_into_pieces(repartition_if_needed(docs)).withColumn(
            "ids_crc32", crc32("token_ids")
        )
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``output_dir`` under the stage name."""
    output_path = output_folder(spark, output_dir, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        with stage_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
