"""Threshold retrieval with block-max WAND (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes",
2011), vectorized over a batch of queries.

Each query term has a cursor into that term's posting list. The cursors of all queries are stored in the same arrays
and advance in lockstep.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.texts import is_run_start


class InvertedIndex(NamedTuple):
    """Postings sorted by the key ``term_id * span + doc_id``. Each list ends with the sentinel doc id ``span - 1``."""

    terms: pd.Index
    span: int
    keys: np.ndarray
    impacts: np.ndarray
    first_posting: np.ndarray
    term_max: np.ndarray
    block_last_keys: np.ndarray
    block_max: np.ndarray


def build_index(
    terms: np.ndarray, doc_ids: np.ndarray, impacts: np.ndarray, block_size: int = 32
) -> InvertedIndex:
    """Build a block-max inverted index from postings: parallel arrays of terms, doc ids and integer impact scores."""
    distinct_terms, term_ids = np.unique(terms, return_inverse=True)
    span = int(doc_ids.max(initial=0)) + 2
    keys = np.append(
        term_ids * span + doc_ids, np.arange(1, len(distinct_terms) + 1) * span - 1
    )
    order = np.argsort(keys)
    keys, impacts = (
        keys[order],
        np.append(impacts, np.zeros(len(distinct_terms), np.int64))[order],
    )

    term_starts = np.flatnonzero(is_run_start(keys // span))
    is_block_start = (
        np.arange(len(keys)) - term_starts[keys // span]
    ) % block_size == 0
    term_max, block_max = (
        np.maximum.reduceat(impacts, starts)
        for starts in (term_starts, np.flatnonzero(is_block_start))
    )
    last_keys = keys[np.roll(is_block_start, -1)]
    return InvertedIndex(
        pd.Index(distinct_terms),
        span,
        keys,
        impacts,
        term_starts,
        term_max,
        last_keys,
        block_max,
    )


def retrieve(
    index: InvertedIndex, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
) -> np.ndarray:
    """Return a (query id, doc id, score) row for each match scoring at least ``threshold``, which must be positive.

    ``query_ids`` and ``term_ids`` list each query's distinct terms, with terms given as positions in ``index.terms``.
    """
    sentinel = index.span - 1
    results = [np.empty((0, 3), np.int64)]
    cursors = index.first_posting[term_ids]
    while len(cursors):
        order = np.argsort(
            query_ids * index.span + index.keys[cursors] % index.span, kind="stable"
        )
        query_ids, cursors = query_ids[order], cursors[order]
        term_ids, doc_ids = np.divmod(index.keys[cursors], index.span)

        # The pivot is the first document at which the cumulative per-term maximum impact reaches the threshold.
        query_starts, group_ids = _group_cursors_by_query(query_ids)
        upper_bounds = index.term_max[term_ids].cumsum()
        upper_bounds -= (upper_bounds - index.term_max[term_ids])[query_starts][
            group_ids
        ]
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= threshold, doc_ids, sentinel), query_starts
        )[group_ids]
        query_ids, cursors, term_ids, doc_ids, pivots = (
            column[pivots < sentinel]
            for column in (query_ids, cursors, term_ids, doc_ids, pivots)
        )

        # If the pivot's block-max bound is below the threshold, skip past the earliest block end or to the next cursor.
        query_starts, group_ids = _group_cursors_by_query(query_ids)
        up_to_pivot = doc_ids <= pivots
        blocks = index.block_last_keys.searchsorted(term_ids * index.span + pivots)
        is_candidate = (
            np.add.reduceat(index.block_max[blocks] * up_to_pivot, query_starts)
            >= threshold
        )[group_ids]
        skip_to = np.where(
            up_to_pivot,
            np.minimum(index.block_last_keys[blocks] % index.span + 1, sentinel),
            doc_ids,
        )
        targets = np.where(
            is_candidate, pivots, np.minimum.reduceat(skip_to, query_starts)[group_ids]
        )
        cursors[up_to_pivot] = index.keys.searchsorted(
            (term_ids * index.span + targets)[up_to_pivot]
        )

        on_pivot = is_candidate & (
            index.keys[cursors] == term_ids * index.span + pivots
        )
        scores = np.add.reduceat(index.impacts[cursors] * on_pivot, query_starts)
        results.append(
            np.column_stack([query_ids[query_starts], pivots[query_starts], scores])[
                scores >= threshold
            ]
        )
        cursors += on_pivot
        is_active = index.keys[cursors] % index.span < sentinel
        query_ids, cursors = query_ids[is_active], cursors[is_active]
    return np.concatenate(results)


def _group_cursors_by_query(query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each query's cursors, and the group index of each cursor."""
    is_start = is_run_start(query_ids)
    return np.flatnonzero(is_start), is_start.cumsum() - 1
