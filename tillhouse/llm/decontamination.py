"""Detect documents that contain benchmark items, to keep evaluation data out of the training set.

Each passage of each document is run as a BM25 query against the items. All items scoring above a threshold are
retrieved, then verified by matching their question and answer against the text around the passage. The search only
scans the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.benchmark_index import FULL_SCORE, TERM_WORDS, build_index_blocks
from tillhouse.llm.texts import (
    TokenizedTexts,
    map_text_batches,
    hash_ngrams,
    sorted_distinct,
    utf8_bytes,
    hash_normalized_words,
)
from tillhouse.llm.wand import InvertedIndex, retrieve
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

_UP_TO_LAST_SENTENCE = r"(?s)^(.*(?:[.?!:]\s|\n))(?=\s*+\S)"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and the size of the benchmark block that each task holds in memory.

    - ``passage_words``: passage length. Passages overlap by half, so any index entry of up to half this length is
      fully contained in one.
    - ``min_score``: retrieval threshold, as a fraction of the BM25 score of an entry against its own text. It is
      capped at the score of the entry's lowest-scoring n-gram of ``telling_words`` words, so no such n-gram is missed.
    - ``run_words``: n-gram size. A word of an item matches if it is part of an n-gram that the document also contains.
    - ``min_overlap``: minimum fraction of matched words for a question or answer to count as present.
    - ``telling_words``: number of matched words that indicates a leak, even if they cover only part of an item.
    - ``min_item_words``: minimum item length. Shorter items are indistinguishable from ordinary text and are skipped.
    - ``block_words``: index block size. A larger benchmark is split into blocks, each requiring one corpus scan.
    """

    passage_words: int = 128
    min_score: float = 0.15
    run_words: int = 4
    min_overlap: float = 0.5
    telling_words: int = 13
    min_item_words: int = 4
    block_words: int = 1_000_000

    def __post_init__(self):
        if (
            min(self.passage_words // 2, self.run_words, self.block_words) < 1
            or not 0 < self.min_score <= 1
        ):
            raise ValueError(
                "lengths must be positive, and the score above 0 and at most 1"
            )

    @property
    def threshold(self) -> int:
        """``min_score`` converted to the index's integer score scale."""
        return ceil(self.min_score * FULL_SCORE)


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer, which is the last sentence unless there is only one."""
    question = F.nullif(F.regexp_extract("text", _UP_TO_LAST_SENTENCE, 1), F.lit(""))
    answer = F.substr("text", F.length(question) + 1)
    return benchmark.select(
        "item_id",
        F.coalesce(question, "text").alias("question"),
        answer.alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``question``, ``answer``) that have leaked into each document.

    Returns one row per document with ``doc_id``, ``contaminated`` and ``leaks``. Each leak has an ``item_id``,
    ``score``, ``question_overlap`` and ``answer_overlap``. An item has leaked if its question and answer are both
    present where it was retrieved, or if at least ``search.telling_words`` of its words match. Matching ignores case,
    Unicode normalization form, punctuation and whitespace.

    Null and empty documents are clean, and long ones are not truncated. A null or empty question or answer is not
    required to match and has a null overlap. Duplicate items count once; duplicate documents and null ids get no
    special handling. Other columns are ignored. If ``items`` is empty, every document is clean. If ``documents`` is
    empty, so is the result.
    """
    earlier_leaks, last_block_leaks = _search_blocks(documents, items, search)
    results = documents.select(
        "doc_id", last_block_leaks.alias("leaks"), _text_digest().alias("digest")
    )
    if earlier_leaks is not None:
        joined = lookup_join(
            results, earlier_leaks, ["digest"], "left", spread_by="doc_id"
        )
        results = joined.withColumn(
            "leaks", F.coalesce(F.concat("earlier", "leaks"), "leaks")
        )
    return results.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents that ``find_leaks`` flags as contaminated, preserving all columns."""
    earlier_leaks, last_block_leaks = _search_blocks(documents, items, search)
    if earlier_leaks is not None:
        documents = documents.join(
            earlier_leaks, _text_digest() == earlier_leaks["digest"], "left_anti"
        )
    return documents.where(F.size(last_block_leaks) == 0)


def _search_blocks(
    documents: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> tuple[DataFrame | None, Column]:
    """Return a DataFrame of leaks from all but the last index block, and a column expression for the last block.

    The DataFrame holds the ``earlier`` leaks keyed by text ``digest``, and is None if there are no earlier blocks.
    Those blocks are searched eagerly and sequentially, so a task never holds more than one in memory.
    """
    id_type = items.select("item_id").schema[0].dataType.simpleString()
    leak_type = f"array<struct<item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double>>"
    blocks = build_index_blocks(
        items,
        entry_terms=search.passage_words // 2,
        min_words=search.min_item_words,
        block_words=search.block_words,
        telling_words=search.telling_words,
        threshold=search.threshold,
    )
    block_results = []
    leaks = F.array().cast(leak_type)
    for block_idx, block in enumerate(blocks):
        if block_idx:
            hits = documents.select(
                _text_digest().alias("digest"), leaks.alias("leaks")
            ).where("size(leaks) > 0")
            block_results.append(materialize(hits.distinct()))
        leaks = map_text_batches(
            partial(_find_leaks_in_block, block=block, search=search), leak_type
        )
    if not block_results:
        return None, leaks
    by_digest = reduce(DataFrame.union, block_results).groupBy("digest")
    return (
        materialize(by_digest.agg(F.flatten(F.collect_list("leaks")).alias("earlier"))),
        leaks,
    )


def _text_digest() -> Column:
    return F.sha2(utf8_bytes(), 256)


def _find_leaks_in_block(
    texts: list[bytes], block: Broadcast, search: LeakSearchConfig
) -> list[list[tuple]]:
    """Return each text's leaks. An item is verified once, from the first to the last passage that retrieves it."""
    words = hash_normalized_words(texts)
    items = block.value["items"]
    leaks = [[] for _ in texts]
    hits = _retrieve_candidates(words, InvertedIndex(**block.value["index"]), search)
    hits["score"] = hits["score"] / block.value["boost_of_entry"][hits["entry"]]
    candidates = hits.assign(item=block.value["item_of_entry"][hits["entry"]]).groupby(
        ["text", "item"]
    )
    spans = candidates.agg(
        first=("start", "min"), last=("start", "max"), score=("score", "max")
    )
    for (text_idx, item_idx), first_start, last_start, score in spans.itertuples():
        parts = [
            items[name][item_idx].values.to_numpy() for name in ("question", "answer")
        ]
        margin = sum(map(len, parts))
        context = words.of(text_idx)[
            max(first_start - margin, 0) : last_start + search.passage_words + margin
        ]
        item_mask, *part_masks = (
            _matched_word_mask(part, context, search.run_words)
            for part in (np.concatenate(parts), *parts)
        )
        matched = item_mask | np.concatenate(part_masks)
        overlaps = [
            float(mask.mean()) if len(mask) else None
            for mask in np.split(matched, [len(parts[0])])
        ]
        all_parts_present = all(
            overlap is None or overlap >= search.min_overlap for overlap in overlaps
        )
        if all_parts_present or matched.sum() >= search.telling_words:
            leaks[text_idx].append(
                (
                    items["item_id"][item_idx].as_py(),
                    min(score / FULL_SCORE, 1.0),
                    *overlaps,
                )
            )
    return leaks


def _retrieve_candidates(
    words: TokenizedTexts, index: InvertedIndex, search: LeakSearchConfig
) -> pd.DataFrame:
    """Return one row per hit: the ``text`` index, the passage's ``start`` offset, the ``entry`` and its ``score``."""
    stride = search.passage_words // 2
    num_terms = max(len(index.terms), 1)
    term_ids = index.terms.get_indexer(hash_ngrams(words.values, TERM_WORDS))
    positions = np.flatnonzero(term_ids >= 0)
    text_idx = words.bounds.searchsorted(positions, "right") - 1
    in_bounds = positions + TERM_WORDS <= words.bounds[text_idx + 1]
    positions = positions[in_bounds]
    text_starts = words.bounds[text_idx[in_bounds]]

    # A passage is identified by its first word's position. Each term belongs to the two most recently started passages.
    starts = positions - (positions - text_starts) % stride
    pairs = starts * num_terms + term_ids[positions]
    passages, terms = np.divmod(
        sorted_distinct(
            np.append(pairs, pairs[starts > text_starts] - stride * num_terms)
        ),
        num_terms,
    )
    passages, entries, scores = retrieve(index, passages, terms, search.threshold).T
    text_idx = words.bounds.searchsorted(passages, "right") - 1
    return pd.DataFrame(
        {
            "text": text_idx,
            "start": passages - words.bounds[text_idx],
            "entry": entries,
            "score": scores,
        }
    )


def _matched_word_mask(
    item_words: np.ndarray, context: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the item words covered by an n-gram found in ``context``. A short input is a single n-gram."""
    n = min(ngram_size, len(item_words))
    if not n:
        return np.zeros(0, bool)
    context_ngrams = np.sort(hash_ngrams(context, n))
    item_ngrams = hash_ngrams(item_words, n)
    match_counts = context_ngrams.searchsorted(
        item_ngrams, "right"
    ) - context_ngrams.searchsorted(item_ngrams)
    return np.convolve(match_counts, np.ones(n)) > 0
