"""Convert raw documents to training sequences with four filtering stages followed by sequence packing.

Each stage takes the Spark session, the remaining documents, and the corpus directory with the labels and benchmark.

Every stage treats null text as empty, processes long texts without truncation, and returns an empty result for empty
input. The filtering stages pass all columns through unchanged, regardless of column names or nulls. Rows with a null
id are still checked for quality and benchmark contamination, but are never dropped as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.quality import CLEAN_GRADE, drop_low_quality
from tillhouse.llm.queries import (
    read_benchmark_items,
    train_quality_model_from_labels,
    read_corpus_table,
    build_training_pieces,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime.scratch import materialize, new_location, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on the corpus labels classifies as clean, or all if there are no labels."""
    return drop_low_quality(
        docs, train_quality_model_from_labels(spark, sf_dir), CLEAN_GRADE
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep the largest id per group and one copy of repeated rows."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash. Keep the smallest id per connected component and one copy of repeated rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into pieces and pack them into 2048-token sequences."""
    return build_training_pieces(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        location = new_location(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), location)
    return docs
