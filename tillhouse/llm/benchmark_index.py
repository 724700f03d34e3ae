"""Build a BM25 index of benchmark items with Spark and broadcast it in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.texts import map_text_batches, hash_ngrams, hash_normalized_words
from tillhouse.llm.wand import build_index
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

# Terms are word bigrams. With a whole passage as the query, unigrams would match nearly every item.
TERM_WORDS = 2
# An entry's score against its own text. Normalizing to this lets one threshold work for short and long items.
FULL_SCORE = 1 << 20
_K1, _B = 1.2, 0.75


def build_index_blocks(
    items_df: DataFrame,
    entry_terms: int,
    min_words: int,
    block_words: int,
    telling_words: int,
    threshold: int,
) -> Iterator[Broadcast]:
    """Index the items (``item_id``, ``question``, ``answer``) of at least ``min_words`` words, block by block.

    A block holds ``block_words`` words plus at most one extra item. Each item is split into evenly sized entries of
    at most ``entry_terms`` terms. Term statistics are global, so scores do not depend on block assignment.

    Any ``telling_words`` consecutive words of an item score at least ``threshold``: entries overlap so that one
    contains the whole window, and an entry's impacts are boosted if its lowest-scoring window would fall short.

    Each broadcast value contains ``index`` (as a dict of its fields), ``item_of_entry``, ``boost_of_entry`` and
    ``items`` (as an Arrow table).
    """
    distinct_df = items_df.select("item_id", "question", "answer").distinct()
    hashed_df = distinct_df.withColumn(
        "text", F.concat_ws(" ", "question", "answer")
    ).select(
        "item_id",
        _ngram_hashes("question", 1),
        _ngram_hashes("answer", 1),
        _ngram_hashes("text", TERM_WORDS).alias("terms"),
    )
    sized_df = hashed_df.withColumn("size", F.size("question") + F.size("answer"))
    eligible_df = sized_df.filter(F.col("size") >= max(min_words, TERM_WORDS))
    numbered_df = materialize(
        eligible_df.withColumn("item", F.monotonically_increasing_id())
    )
    num_blocks = ceil((numbered_df.agg(F.sum("size")).first()[0] or 0) / block_words)
    if num_blocks > 1:
        numbered_df = materialize(
            assign_shards(numbered_df, num_blocks, order="item", size=F.col("size"))
        )
    else:
        numbered_df = numbered_df.withColumn("shard", F.lit(0))

    # If entries are too short to overlap by telling_words, a shorter window must reach the threshold.
    overlap = max(min(telling_words, entry_terms // 2), 0)
    window_terms = max(overlap - TERM_WORDS + 1, 1)
    postings_df = materialize(
        _with_min_window_score(
            _build_postings(_split_into_entries(numbered_df, entry_terms, overlap)),
            window_terms,
        )
    )
    for block_id in range(num_blocks):
        in_block = F.col("shard") == block_id
        block_items = (
            numbered_df.filter(in_block)
            .select("item", "item_id", "question", "answer")
            .toArrow()
        )
        yield items_df.sparkSession.sparkContext.broadcast(
            _build_index_block(
                block_items, postings_df.filter(in_block).toArrow(), threshold
            )
        )


def _ngram_hashes(column: str, ngram_size: int) -> Column:
    def hash_batch(texts: list[bytes]) -> Iterator[np.ndarray]:
        word_hashes = hash_normalized_words(texts)
        return (hash_ngrams(word_hashes.of(i), ngram_size) for i in range(len(texts)))

    return map_text_batches(hash_batch, "array<long>", column).alias(column)


def _split_into_entries(
    items_df: DataFrame, entry_terms: int, overlap: int
) -> DataFrame:
    """Split each item's ``terms`` into entries numbered by ``part``. Consecutive entries share ``overlap`` terms."""
    total_stride_sql = f"bigint(size(terms) - {int(overlap)})"
    num_parts_sql = (
        f"greatest(ceil({total_stride_sql} / {int(entry_terms - overlap)}), 1)"
    )
    start_sql, next_start_sql = (
        f"({part_sql} * {total_stride_sql} div {num_parts_sql})"
        for part_sql in ("part", "(part + 1)")
    )
    slice_sql = f"slice(terms, int({start_sql} + 1), int({next_start_sql} - {start_sql} + {int(overlap)}))"
    entries = F.expr(
        f"transform(sequence(0, {num_parts_sql} - 1), part -> {slice_sql})"
    )
    return items_df.select(
        "shard", "item", F.posexplode(entries).alias("part", "terms")
    )


def _build_postings(entries_df: DataFrame) -> DataFrame:
    """Build one posting per entry and term, with its ``positions`` and BM25-weighted share of ``FULL_SCORE``."""
    terms_df = entries_df.select(
        "shard", "item", "part", F.posexplode("terms").alias("position", "term")
    )
    entry_window = Window.partitionBy("item", "part")
    positions_df = terms_df.groupBy("shard", "item", "part", "term").agg(
        F.collect_list("position").alias("positions")
    )
    term_freq_df = positions_df.withColumn("frequency", F.size("positions"))
    term_freq_df = materialize(
        term_freq_df.withColumn("length", F.sum("frequency").over(entry_window))
    )
    num_entries, total_terms = term_freq_df.agg(
        F.count_distinct("item", "part"), F.sum("frequency")
    ).first()

    idf = F.log1p((num_entries - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_stats_df = lookup_join(
        term_freq_df,
        term_freq_df.groupBy("term").agg(idf.alias("rarity")),
        ["term"],
        spread_by="item",
    )
    length_norm = _K1 * (
        1 - _B + _B * F.col("length") * num_entries / (total_terms or 1)
    )
    weight = (
        F.col("rarity")
        * F.col("frequency")
        * (_K1 + 1)
        / (F.col("frequency") + length_norm)
    )
    impact = F.ceil(weight / F.sum(weight).over(entry_window) * FULL_SCORE)
    return term_stats_df.select(
        "shard", "item", "part", "length", "term", "positions", impact.alias("impact")
    )


def _with_min_window_score(postings_df: DataFrame, window_terms: int) -> DataFrame:
    """Add ``weakest``: the entry's minimum score over ``window_terms`` consecutive terms, or all terms if fewer."""
    entry_window = Window.partitionBy("item", "part")
    sliding_window = entry_window.orderBy("position").rowsBetween(0, window_terms - 1)
    exploded_df = postings_df.select(
        "*", F.posexplode("positions").alias("repeat", "position")
    ).drop("positions")
    # Deduplicate terms: each contributes to a passage's score once, however often it occurs.
    windows_df = exploded_df.withColumn(
        "run", F.collect_set(F.struct("term", "impact")).over(sliding_window)
    )
    score = F.aggregate(
        "run", F.lit(0).cast("long"), lambda acc, posting: acc + posting["impact"]
    )
    is_full_window = (F.col("position") == 0) | (
        F.col("position") + window_terms <= F.col("length")
    )
    scored_df = windows_df.withColumn(
        "weakest", F.min(F.when(is_full_window, score)).over(entry_window)
    )
    return scored_df.filter(F.col("repeat") == 0).select(
        "shard", "item", "part", "term", "impact", "weakest"
    )


def _build_index_block(items: pa.Table, postings: pa.Table, threshold: int) -> dict:
    items = items.sort_by("item").combine_chunks()
    item, part, term, impact = (
        postings[name].to_numpy() for name in ("item", "part", "term", "impact")
    )
    max_parts = part.max(initial=0) + 1
    entry_keys, entry_ids = np.unique(
        items["item"].to_numpy().searchsorted(item) * max_parts + part,
        return_inverse=True,
    )
    boost = np.ones(len(entry_keys))
    boost[entry_ids] = np.maximum(threshold / postings["weakest"].to_numpy(), 1)
    impact = np.ceil(impact * boost[entry_ids]).astype(np.int64)

    # Deduplicate entries within each item. Repeated text yields identical entries, which match the same passages.
    checksums = np.zeros(len(entry_keys), np.int64)
    np.add.at(checksums, entry_ids, term * (2 * impact + 1))
    keep_mask = np.isin(
        entry_ids,
        np.unique(
            np.column_stack([entry_keys // max_parts, checksums]),
            axis=0,
            return_index=True,
        )[1],
    )
    index = build_index(term[keep_mask], entry_ids[keep_mask], impact[keep_mask])
    return {
        "index": index._asdict(),
        "item_of_entry": entry_keys // max_parts,
        "boost_of_entry": boost,
        "items": items,
    }
