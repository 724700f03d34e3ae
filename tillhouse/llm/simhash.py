"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.hamming import MAX_BUCKET_SIZE, find_hamming_roots
from tillhouse.llm.selection import filter_kept_documents
from tillhouse.llm.texts import map_text_batches
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime.scratch import materialize

_SEED = 42
# Long texts are hashed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,500000}\S*")


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of a text's shingles, as a signed 64-bit integer.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return compute_simhash(b" ".join(words), len(words))
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its component) and
    ``component_size``. The search runs on distinct fingerprints, so exact duplicates add no search cost. It is exact;
    ``bucket_limit`` only controls how the work is split (see ``find_hamming_roots``).

    Null, empty and blank texts have fingerprint 0 and so form one component. Long texts are not truncated.
    Duplicate rows are each returned and counted. A row with a null id joins its component but never supplies the
    component id. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint = map_text_batches(
        lambda texts: (compute_simhash(text, shingle_words) for text in texts), "long"
    )
    fingerprints_df = materialize(
        documents.select("doc_id", fingerprint.alias("fingerprint"))
    )
    roots_df = find_hamming_roots(
        fingerprints_df.select("fingerprint"), max_distance, bucket_limit=bucket_limit
    )

    members_df = lookup_join(
        fingerprints_df, roots_df, ["fingerprint"], "left", spread_by="doc_id"
    )
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components_df = (
        members_df.groupBy("root")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(
        members_df, components_df, ["root"], "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns (see ``filter_kept_documents``)."""
    groups_df = find_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return filter_kept_documents(
        documents, groups_df.selectExpr("doc_id", "doc_id = component_id AS kept")
    )
