"""Queries that run each operator with its production settings on a full table in a corpus directory.

The directory holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet tables. Results contain checksums
instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_leaks, split_questions_and_answers
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.packing import pack_documents, explode_sequence_pieces
from tillhouse.llm.quality import (
    CLEAN_GRADE,
    QualityModel,
    fit_quality_model,
    grade_documents,
    grades_from_labels,
)
from tillhouse.llm.secret_scan import KINDS, scan_secrets
from tillhouse.llm.sharding import assign_shards, text_size
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.texts import utf8_bytes
from tillhouse.llm.tokens import vocabulary_path
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.runtime.files import Folder
from tillhouse.runtime.scratch import materialize, new_location

NUM_SHARDS = 16
VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{Folder(spark, data_dir).pattern}/{table_name}.parquet")


def train_quality_model_from_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``."""
    ratings_df = grades_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return fit_quality_model(read_corpus_table(spark, data_dir), ratings_df)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_questions_and_answers(read_corpus_table(spark, data_dir, "benchmark"))


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its ``ids`` and their checksum."""
    pieces_df = explode_sequence_pieces(
        pack_documents(documents, vocabulary_path(VOCABULARY_FILE))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 contiguous shards of nearly equal size.

    ``law`` names the balancing metric, bytes. Adding a shard would move every boundary, so ``grown_shard`` is null.
    """
    text_stats = [text_size().alias("size"), F.crc32(utf8_bytes()).alias("text_crc32")]
    stats_df = materialize(
        read_corpus_table(spark, data_dir).select("doc_id", *text_stats)
    )
    return assign_shards(stats_df, NUM_SHARDS, size=F.col("size")).selectExpr(
        *stats_df.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "byte_offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles, and its component's smallest id at Hamming distance 3."""
    groups_df = find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact duplicate group, ignoring ASCII case, and which member is kept."""
    groups_df = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids, and maximum score and overlaps."""
    leaks_df = find_leaks(
        read_corpus_table(spark, data_dir), read_benchmark_items(spark, data_dir)
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    max_exprs = [f"coalesce(array_max(leaks.{name}), 0) AS {name}" for name in metrics]
    return leaks_df.selectExpr(
        "doc_id", "contaminated", "leaks.item_id AS item_ids", *max_exprs
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage, with duplicate payloads as revisits, and read them back."""
    archive_dir = new_location(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_warc(spark, archive_dir, payloads=False).records).drop(
        "url", "archive", "start"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2048-token sequences."""
    return build_training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets in each document as ``spans``, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover plaintext findings only. Encoded findings get the kind prefix ``decoded_``.
    Each span covers the full match, so an assignment's span starts at the key name.
    """

    def format_spans(findings: Column) -> Column:
        def format_span(finding: Column) -> Column:
            prefix = F.when(F.size(finding["encodings"]) > 0, "decoded_").otherwise("")
            return F.concat_ws(
                ":", F.concat(prefix, finding["kind"]), finding["start"], finding["end"]
            )

        return F.array_join(F.transform(findings, format_span), ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter("secrets", lambda x: F.size(x["encodings"]) == 0)
    return scan_secrets(read_corpus_table(spark, data_dir), with_names=True).select(
        "doc_id",
        *map(count_findings, KINDS),
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 to 3), its probability of ``CLEAN_GRADE``, and whether it is kept."""
    graded_df = grade_documents(
        read_corpus_table(spark, data_dir),
        train_quality_model_from_labels(spark, data_dir),
        CLEAN_GRADE,
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")
