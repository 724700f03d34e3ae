"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, "A Simple On-Line Bin-Packing
Algorithm", 1985).

A piece longer than 1/(k+1) of the capacity and at most 1/k of it is in size class k, and a sequence of that class holds
exactly k pieces. A piece's class depends only on its own length, so each task packs independently, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.texts import batch_texts, utf8_bytes
from tillhouse.llm.tokens import TOKEN_TYPE, broadcast_encoder

_ID_BYTES = TOKEN_TYPE.itemsize
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A slice of ``length`` token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_waste: float = 0.04,
) -> DataFrame:
    """Tokenize each document using ``vocabulary_file``, append ``end_id``, and pack the token ids into sequences.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``ids`` (``capacity`` little-endian uint32
    values, padded with ``pad_id``), ``tokens`` (the non-padding token count) and ``pieces``, each with its
    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``offset`` in the sequence.

    Packing whole documents could leave up to half a sequence empty, so a document is split if it would waste more than
    ``max_waste`` of its slot (see ``compute_piece_lengths``). At 1, only documents longer than a sequence are split.

    Each partition is sorted by document id, so task retries produce the same sequences. A null or empty text encodes
    to just ``end_id``, and a long one spans as many sequences as needed. Duplicate rows and rows with a null id are
    packed like any other. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("the capacity must be positive, and the waste not negative")
    get_encoder = broadcast_encoder(documents.sparkSession, vocabulary_file)
    end_bytes, pad_bytes = (
        np.array(token_id, TOKEN_TYPE).tobytes() for token_id in (end_id, pad_id)
    )
    texts_df = documents.select("doc_id", utf8_bytes().alias("text"))
    id_type = texts_df.schema[0].dataType.simpleString()
    piece_type = f"struct<doc_id: {id_type}, start: long, length: long, doc_tokens: long, offset: long>"
    schema = StructType.fromDDL(
        f"sequence_id long, ids binary, tokens long, pieces array<{piece_type}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoded = (
            ids + end_bytes
            for texts in batch_texts(batch["text"])
            for ids in get_encoder().encode(texts)
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            num_tokens, start = len(ids) // _ID_BYTES, 0
            for length in compute_piece_lengths(num_tokens, capacity, max_waste):
                yield Piece(
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    ids[start * _ID_BYTES : (start + length) * _ID_BYTES],
                )
                start += length

    def build_row(sequence_id: int, pieces: list[Piece]) -> dict:
        *offsets, num_tokens = accumulate((piece.length for piece in pieces), initial=0)
        return {
            "sequence_id": sequence_id,
            "ids": b"".join(piece.ids for piece in pieces)
            + pad_bytes * (capacity - num_tokens),
            "tokens": num_tokens,
            "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_harmonic_bins(
            (piece for batch in batches for piece in iter_pieces(batch)), capacity
        )
        indexed_sequences = enumerate(
            sequences, start=TaskContext.get().partitionId() << 32
        )
        for output_batch in batched(
            indexed_sequences, _TOKENS_PER_BATCH // capacity + 1
        ):
            yield pa.RecordBatch.from_pylist(
                [build_row(*sequence) for sequence in output_batch], arrow_schema
            )

    return texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, schema
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, with its ``sequence_id`` and its own ``ids``."""
    ids = F.substring(
        "ids",
        (F.col("offset") * _ID_BYTES + 1).cast("int"),
        (F.col("length") * _ID_BYTES).cast("int"),
    )
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def compute_piece_lengths(
    num_tokens: int, capacity: int, max_waste: float
) -> list[int]:
    """Return the lengths to split a document into: full sequences, followed by pieces of the remainder.

    A remainder that wastes more than ``max_waste`` of its slot is split to exactly fill a slot of the next size class.
    The leftover from class k falls in a class of about k squared, where lengths differ little, so splits are few.
    """
    lengths = [capacity] * (num_tokens // capacity)
    remainder = num_tokens % capacity
    while remainder:
        size_class = capacity // remainder
        within_waste_limit = remainder >= (1 - max_waste) * (capacity // size_class)
        lengths.append(
            remainder if within_waste_limit else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Group pieces into sequences, keeping one open bin per size class.

    Bins that are still open at the end would be mostly padding, so their pieces are repacked using first-fit
    decreasing.
    """
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    mixed_bins, free_space = [], []
    for piece in sorted(
        (piece for pending in open_bins.values() for piece in pending),
        key=lambda piece: -piece.length,
    ):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= piece.length),
            len(free_space),
        )
        if bin_index == len(free_space):
            mixed_bins.append([])
            free_space.append(capacity)
        mixed_bins[bin_index].append(piece)
        free_space[bin_index] -= piece.length
    yield from mixed_bins
