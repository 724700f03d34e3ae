import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.packing import (
    Piece,
    pack_harmonic_bins,
    pack_documents,
    compute_piece_lengths,
    explode_sequence_pieces,
)
from tillhouse.llm.queries import VOCABULARY_FILE
from tillhouse.llm.tokens import Encoder, vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *" \n\x01\x0b\x1c\x85\xa0'Σİ\u0301e.",
    "'s",
    "12",
    "<|endoftext|>",
]


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))


@pytest.mark.parametrize(
    ("name", "by_word"), [(VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_word):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.drops_white_space == by_word

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            unpack_token_ids(ids)
            for ids in encoder.encode([text.encode() for text in texts])
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize("max_waste", [0, 0.04, 1])
def test_piece_lengths_respect_max_waste_with_few_splits(max_waste):
    for num_tokens in range(1, 2049):
        lengths = compute_piece_lengths(num_tokens, 2048, max_waste)
        assert sum(lengths) == num_tokens
        assert len(lengths) <= (1 if max_waste == 1 else 4)
        assert all(
            length >= (1 - max_waste) * (2048 // (2048 // length)) for length in lengths
        )


def test_harmonic_bins_hold_fixed_piece_count_per_size_class():
    pieces = [
        Piece(doc_id, 0, length, length, b"")
        for doc_id, length in enumerate([30, 51, 34, 33, 50, 26, 40, 20])
    ]
    bins = [
        [piece.length for piece in bin_pieces]
        for bin_pieces in pack_harmonic_bins(pieces, 100)
    ]
    assert bins == [[51], [34, 50], [30, 33, 26], [40, 20]]


def test_packs_every_token_once_with_little_padding(spark, tokenizer):
    rng = random.Random(0)
    texts = [generate_text(seed, int(rng.lognormvariate(5, 1))) for seed in range(1000)]
    packed_df = pack_documents(
        create_documents_df(spark, enumerate(texts)),
        vocabulary_path(VOCABULARY_FILE),
        pad_id=7,
    )
    assert "Exchange" not in get_physical_plan(packed_df)

    sequences = packed_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.tokens for sequence in sequences) > 0.98 * 2048 * len(sequences)
    for sequence in sequences:
        boundaries = list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.tokens,
        ] == boundaries
        assert unpack_token_ids(sequence.ids)[sequence.tokens :] == [7] * (
            2048 - sequence.tokens
        )

    token_ids_by_doc = defaultdict(list)
    for doc_id, start, ids in collect_sorted_rows(
        explode_sequence_pieces(packed_df), "doc_id", "start", "ids"
    ):
        assert start == len(token_ids_by_doc[doc_id])
        token_ids_by_doc[doc_id] += unpack_token_ids(ids)
    assert list(token_ids_by_doc.values()) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_packing_is_independent_of_input_order(spark):
    rows = [(doc_id, generate_text(doc_id, 20 + doc_id)) for doc_id in range(60)]
    input_dfs = (
        create_documents_df(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        pack_documents(df, vocabulary_path(VOCABULARY_FILE), capacity=64)
        for df in input_dfs
    )
    assert collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)


def test_edge_case_rows(spark, tokenizer):
    pieces_df = explode_sequence_pieces(
        pack_documents(
            create_edge_case_documents(spark), vocabulary_path(VOCABULARY_FILE)
        )
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert (
        dict(collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))) == expected
    )
    assert expected[1] == expected[2] == 1


def test_empty_table(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), vocabulary_path(VOCABULARY_FILE)
        ).count()
        == 0
    )
