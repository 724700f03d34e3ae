"""Train a document quality model on ordinal ratings, and use it to score and filter the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ordinal import (
    fit_cumulative_logit,
    logistic,
    compute_log_count_ratios,
)
from tillhouse.llm.texts import (
    TokenizedTexts,
    split_normalized_words,
    hash_words,
    map_text_batches,
    sorted_distinct,
    is_run_start,
)
from tillhouse.runtime.scratch import materialize, scratch_scope

# The highest grade that grades_from_labels returns.
CLEAN_GRADE = 3

_HASH_BITS = 22
# Inflected forms of a word share a prefix, so prefix features generalize to unseen forms.
_STEM_LENGTHS = (4, 5)
# A feature is selected only if its frequency ratio between the two sides of some threshold is at least this.
_MIN_RATIO = 3
_CHARACTER_CLASSES = [*punctuation, ascii_uppercase, digits, "\n", "\t"]
# Each style metric sets one binary feature per bin edge that it exceeds.
_STYLE_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 1.5])
_SCORE_SCHEMA = "struct<expected_grade: double, tail_probability: double>"


@dataclass(frozen=True)
class QualityModel:
    """The ascending ``grades``, the thresholds between adjacent grades, and the hashed features with nonzero weight."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Combine the binary labels ``quality`` and ``toxic`` into a ``grade``, which is null if either label is null.

    0 is low quality and toxic, 1 low quality and non-toxic, 2 high quality but toxic, 3 high quality and non-toxic.
    """
    return labels.select(
        "doc_id", (2 * F.col("quality") + 1 - F.col("toxic")).alias("grade")
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 6_000_000,
    penalty: float = 2.0,
    max_steps: int = 200,
) -> QualityModel:
    """Fit an ordinal regression to the documents that have ``ratings`` (``doc_id`` and an integer ``grade``).

    Training runs on the driver, on a deterministic sample that does not depend on partitioning: at most
    ``max_examples`` ratings, whose full texts have at most ``max_features`` features in total. ``penalty`` is the L1
    regularization strength, which drives most weights to zero. More discriminative features are penalized less.

    Ratings with nulls or without a matching document are ignored. Duplicate ratings count once, while conflicting
    ratings of a document each count. With fewer than two distinct grades, the returned model has no weights.
    """
    ratings_df = (
        ratings.select("doc_id", F.col("grade").cast("long")).dropna().distinct()
    )
    ratings_df = ratings_df.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_df = (
        ratings_df.withColumn("lot", F.xxhash64("doc_id", "grade"))
        .orderBy("lot")
        .limit(max_examples)
    )
    with scratch_scope(documents.sparkSession):
        texts_df = documents.select("doc_id", "text").join(
            F.broadcast(sampled_df), "doc_id"
        )
        examples_df = texts_df.select(
            "lot",
            "grade",
            map_text_batches(_iter_feature_arrays, "array<int>").alias("features"),
        )
        examples_df = materialize(
            examples_df.groupBy("lot", "grade").agg(F.min("features").alias("features"))
        )
        feature_counts = (
            examples_df.select("lot", F.size("features").alias("size"))
            .toArrow()
            .sort_by("lot")
        )
        sample_keys = feature_counts["lot"].to_numpy()[
            feature_counts["size"].to_numpy().cumsum() <= max_features
        ]
        within_budget = (
            F.col("lot") <= int(sample_keys[-1]) if len(sample_keys) else F.lit(False)
        )
        sample = examples_df.filter(within_budget).toArrow().sort_by("lot")

    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))
    features = sample["features"].combine_chunks()
    return _fit_adaptive_lasso(
        grades,
        labels,
        TokenizedTexts(features.flatten().to_numpy(), features.offsets.to_numpy()),
        penalty,
        max_steps,
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``, without a shuffle.

    A document is kept if its tail probability is at least ``min_probability``. Null text is scored as an empty string,
    and long texts are not truncated. Rows are scored independently, so null ids and duplicates have no effect. A model
    trained on no ratings returns null scores and keeps every row. Existing columns with these names are overwritten
    and the rest are preserved. Empty input gives an empty result.
    """
    scored_df = documents.withColumn("kept", _predict_scores(model, min_grade))
    expected_grade = F.col("kept.expected_grade")
    tail_prob = F.col("kept.tail_probability")
    is_kept = F.coalesce(tail_prob >= min_probability, F.lit(True))
    return scored_df.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": is_kept,
        }
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the documents that ``grade_documents`` marks as kept, with the input schema unchanged."""
    return documents.filter(
        F.coalesce(
            _predict_scores(model, min_grade)["tail_probability"] >= min_probability,
            F.lit(True),
        )
    )


def extract_text_features(texts: list[bytes]) -> TokenizedTexts:
    """Return each text's sorted, distinct feature ids: hashed words and stems, style bins, and the bias feature 0."""
    (vocabulary, words), num_buckets = split_normalized_words(texts), 1 << _HASH_BITS
    text_ids, word_ids = np.divmod(
        sorted_distinct(words.owners() << 32 | words.values), 1 << 32
    )
    word_keys = [
        text_ids * num_buckets + (hash_words(terms) % num_buckets)[word_ids]
        for terms in (vocabulary, *_extract_stems(vocabulary))
    ]
    style_metrics = _extract_style_features(
        texts, words, np.bincount(text_ids, minlength=len(texts))
    )
    style_text_ids, style_bins = np.nonzero(
        (style_metrics[:, :, None] > _STYLE_BIN_EDGES).reshape(len(texts), -1)
    )
    keys = sorted_distinct(
        np.concatenate(
            [
                *word_keys,
                style_text_ids * num_buckets + style_bins + 1,
                np.arange(len(texts)) * num_buckets,
            ]
        )
    )
    return TokenizedTexts(
        (keys % num_buckets).astype(np.int32),
        keys.searchsorted(np.arange(len(texts) + 1) * num_buckets),
    )


def _extract_stems(words: list[bytes]) -> Iterator[np.ndarray]:
    strings = pa.array(words, pa.large_binary()).view(pa.large_string())
    for stem_length in _STEM_LENGTHS:
        yield pc.utf8_slice_codeunits(strings, 0, stem_length).view(
            pa.large_binary()
        ).to_numpy(zero_copy_only=False)


def _extract_style_features(
    texts: list[bytes], words: TokenizedTexts, distinct_counts: np.ndarray
) -> np.ndarray:
    """Compute per-word rates of character classes, repeated words and adjacent repeats, and the duplicate line rate."""
    word_counts = np.diff(words.bounds)
    text_ids = words.owners()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_counts = [
        histograms[:, list(char_class.encode())].sum(axis=1)
        for char_class in _CHARACTER_CLASSES
    ]
    adjacent_repeats = np.bincount(
        text_ids[~(is_run_start(words.values) | is_run_start(text_ids))],
        minlength=len(texts),
    )
    per_word_rates = (
        np.column_stack([*char_counts, word_counts - distinct_counts, adjacent_repeats])
        / np.maximum(word_counts, 1)[:, None]
    )
    duplicate_line_rates = [
        1 - len(set(lines)) / len(lines)
        for lines in (text.split(b"\n") for text in texts)
    ]
    return np.column_stack([per_word_rates, duplicate_line_rates])


def _iter_feature_arrays(texts: list[bytes]) -> Iterator[np.ndarray]:
    return map(extract_text_features(texts).of, range(len(texts)))


def _fit_adaptive_lasso(
    grades: np.ndarray,
    labels: np.ndarray,
    examples: TokenizedTexts,
    penalty: float,
    max_steps: int,
) -> QualityModel:
    """Fit an adaptive lasso (Zou, 2006). A uniform penalty would favor common words over rare, informative ones."""
    log_ratios = compute_log_count_ratios(*examples, labels)
    is_selected = (np.bincount(examples.values) > 1) & (
        log_ratios >= np.log(_MIN_RATIO)
    )
    # Always select the bias feature 0. Every text has it, so no example ends up empty.
    is_selected[0], log_ratios[0] = True, 1
    value_mask = is_selected[examples.values]
    offsets = np.append(
        0, np.add.reduceat(value_mask, examples.bounds[:-1], dtype=np.int64).cumsum()
    )
    feature_ids = (is_selected.cumsum() - 1)[examples.values[value_mask]]
    weights, thresholds = fit_cumulative_logit(
        feature_ids, offsets, labels, penalty / log_ratios[is_selected] ** 2, max_steps
    )
    return QualityModel(
        grades,
        thresholds,
        np.flatnonzero(is_selected)[weights != 0],
        weights[weights != 0],
    )


def _predict_scores(model: QualityModel, min_grade: int) -> Column:
    def score_batch(texts: list[bytes]) -> Iterator[tuple[float, float]]:
        features = extract_text_features(texts)
        weights = np.zeros(1 << _HASH_BITS, np.float32)
        weights[model.features] = model.weights
        scores = np.add.reduceat(
            weights[features.values], features.bounds[:-1], dtype=np.float64
        )
        probs = -np.diff(
            logistic(scores[:, None] - model.thresholds), prepend=1, append=0
        )
        return zip(
            (probs * model.grades).sum(axis=1),
            probs[:, model.grades >= min_grade].sum(axis=1),
        )

    return (
        map_text_batches(score_batch, _SCORE_SCHEMA)
        if len(model.grades)
        else F.lit(None).cast(_SCORE_SCHEMA)
    )
