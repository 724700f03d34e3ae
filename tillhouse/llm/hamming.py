"""Cluster 64-bit fingerprints by Hamming distance, using deletion-variant signatures.

If two fingerprints within distance ``d`` are split into ``d // 2 + 1`` segments, at least one pair of segments
differs in at most one bit. Those segments are equal, or become equal when that bit is replaced by a wildcard. An
equi-join on the single-wildcard variants therefore finds every pair (Zhang et al., "HmSearch", 2013).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.runtime.scratch import materialize

MAX_BUCKET_SIZE = 1024
EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "high long, low long"


def find_hamming_roots(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    bucket_limit: int = MAX_BUCKET_SIZE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    An edge connects fingerprints that differ in at most ``max_distance`` bits. Fingerprints that share a variant form
    a bucket and are compared pairwise. Buckets larger than ``bucket_limit`` are instead split recursively on the
    unused bits. Tasks process ``links_per_task`` edges at a time and emit only those needed to preserve connectivity,
    so a dense cluster never emits all its pairs. Neither limit affects the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be from 0 to 15 bits")
    num_segments = max_distance // 2 + 1
    bit_width = 64
    edge_dfs = []
    members = materialize(fingerprints.distinct()).selectExpr(
        "0L AS bucket", "fingerprint", "fingerprint AS unused"
    )
    while True:
        segment_bits = ceil(bit_width / num_segments)
        members = materialize(_split_buckets(members, num_segments, segment_bits))
        remaining_bits = segment_bits * (num_segments - 1)
        needs_split = (
            F.col("size") > bucket_limit
            if 0 < remaining_bits < bit_width
            else F.lit(False)
        )
        edge_dfs.append(
            _find_verified_edges(
                members.filter(~needs_split), max_distance, links_per_task
            )
        )
        members = members.filter(needs_split)
        bit_width = remaining_bits
        if members.isEmpty():
            break
    edges = _compact_edges(
        materialize(reduce(DataFrame.union, edge_dfs)), links_per_task
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _split_buckets(
    members: DataFrame, num_segments: int, segment_bits: int
) -> DataFrame:
    """Split each bucket into sub-buckets whose members share a segment or segment variant, and add their ``size``.

    Variants are generated from distinct segments, so each has at most two rows and the variant join cannot be skewed.
    Neither join may broadcast: Spark estimates the size of exploded rows from their source, which is many times smaller.
    """
    segments = F.array(
        *[
            _extract_segment(index, num_segments, segment_bits)
            for index in range(num_segments)
        ]
    )
    segmented = members.select("fingerprint", F.inline(segments))
    segment_counts = materialize(segmented.groupBy("segment", "scope").count())
    variants = segment_counts.withColumn(
        "wildcard", F.explode(F.expr(f"sequence(0, {segment_bits - 1})"))
    ).selectExpr(
        "segment & ~shiftleft(1L, wildcard) AS variant",
        "getbit(segment, wildcard) AS hidden",
        "wildcard",
        "scope",
        "count",
    )
    zeros = (
        variants.filter("hidden = 0").drop("hidden").withColumnRenamed("count", "zeros")
    )
    ones = (
        variants.filter("hidden = 1").drop("hidden").withColumnRenamed("count", "ones")
    )
    one_bit_matches = zeros.join(
        ones.hint("merge"), ["variant", "wildcard", "scope"]
    ).selectExpr(
        "explode(array(variant, variant | shiftleft(1L, wildcard))) AS segment",
        "scope",
        "xxhash64(scope, variant, wildcard) AS bucket",
        "zeros + ones AS size",
    )
    exact_matches = segment_counts.filter("count > 1").select(
        "segment", "scope", F.xxhash64("scope", "segment"), "count"
    )
    # A segment is in at most one bucket per bit, plus its exact-match bucket. AQE handles skew from frequent segments.
    buckets = materialize(one_bit_matches.union(exact_matches))
    return segmented.join(buckets.hint("merge"), ["segment", "scope"]).drop(
        "segment", "scope"
    )


def _extract_segment(index: int, num_segments: int, segment_bits: int) -> Column:
    """Return a struct of one segment of the unused bits, its comparison scope, and the other bits packed together."""

    def mask_low_bits(expr: str, num_bits: int) -> str:
        return expr if num_bits == 64 else f"({expr} & {(1 << num_bits) - 1}L)"

    start = index * segment_bits
    high_bits = (
        f"shiftleft(shiftrightunsigned(unused, {start + segment_bits}), {start})"
        if index + 1 < num_segments
        else "0L"
    )
    return F.struct(
        F.expr(
            mask_low_bits(f"shiftrightunsigned(unused, {start})", segment_bits)
        ).alias("segment"),
        F.xxhash64("bucket", F.lit(index)).alias("scope"),
        F.expr(f"{high_bits} | {mask_low_bits('unused', start)}").alias("unused"),
    )


def _find_verified_edges(
    members: DataFrame, max_distance: int, links_per_task: int
) -> DataFrame:
    def iter_close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            buckets = batch["members"]
            values = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            indices = np.arange(len(values))
            bucket_ends = np.repeat(sizes.cumsum(), sizes)
            for offset in range(1, sizes.max(initial=0)):
                indices = indices[indices + offset < bucket_ends[indices]]
                matches = indices[
                    np.bitwise_count(
                        (values[indices] ^ values[indices + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                yield np.stack([values[matches], values[matches + offset]])

    buckets = (
        members.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )
    return buckets.mapInArrow(
        lambda batches: _stream_star_edges(iter_close_pairs(batches), links_per_task),
        _EDGE_SCHEMA,
    )


def _compact_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Compress paths within full-size partitions, which saves most of the connected components iterations."""

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _stream_star_edges(
            (np.stack([col.to_numpy() for col in batch.columns]) for batch in batches),
            links_per_task,
        )

    return edges.repartitionByRange(
        edges.count() // links_per_task + 1, "low", "high"
    ).mapInArrow(compact_partition, _EDGE_SCHEMA)


def _stream_star_edges(
    edge_batches: Iterable[np.ndarray], buffer_limit: int
) -> Iterator[pa.RecordBatch]:
    """Rewrite edges to link each node to its smallest connected node, buffering up to about ``buffer_limit`` edges.

    The edges of a dense cluster compact well enough to stay in the buffer and be merged with later batches.
    """
    buffer, count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        count += edges.shape[1]
        if count >= buffer_limit:
            buffer = [_to_star_edges(np.hstack(buffer))]
            if buffer[0].shape[1] > buffer_limit // 2:
                yield pa.record_batch([*buffer.pop()], ["high", "low"])
            count = sum(star_edges.shape[1] for star_edges in buffer)
    if count:
        yield pa.record_batch([*_to_star_edges(np.hstack(buffer))], ["high", "low"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[root] != nodes
    return np.stack([nodes[is_non_root], nodes[root[is_non_root]]])
