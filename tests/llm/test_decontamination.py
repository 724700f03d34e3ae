import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tillhouse.llm.wand import build_index, retrieve

ITEM_SCHEMA = "item_id long, question string, answer string"
# Synthetic benchmark items.
QUESTIONS = [generate_text(seed, 30) for seed in range(100, 110)]
ANSWERS = [generate_text(seed, 6) for seed in range(200, 210)]


@pytest.fixture(scope="module")
def items(spark):
    return create_documents_df(spark, zip(range(10), QUESTIONS, ANSWERS), ITEM_SCHEMA)


def collect_leaked_item_ids(df):
    return {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in collect_sorted_rows(df, "doc_id", "leaks")
        if leaks
    }


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_retrieval_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(threshold)
    impacts = (rng.random((300, 80)) < 1 / np.arange(2, 82)) * rng.integers(
        1, 12, (300, 80)
    ) ** 2
    queries = rng.random((200, 80)) < 0.3
    entries, terms = np.nonzero(impacts)
    index = build_index(terms, entries, impacts[entries, terms], block_size)
    scores = queries @ impacts.T
    expected = [
        [query, entry, scores[query, entry]]
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        sorted(
            retrieve(index, *np.nonzero(queries[:, index.terms]), threshold).tolist()
        )
        == expected
    )


def test_bm25_score_is_normalized_by_item_self_score(spark, items):
    def count_bigrams(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(zip(words, words[1:]))

    term_freqs = [
        count_bigrams(f"{question} {answer}")
        for question, answer in zip(QUESTIONS, ANSWERS)
    ]
    doc_freq = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])
    length_norm = 1.2 * (0.25 + 0.75 * term_freqs[0].total() / mean_length)
    weights = {
        term: math.log(1 + (10.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
        * count
        * 2.2
        / (count + length_norm)
        for term, count in term_freqs[0].items()
    }
    (leak,) = (
        find_leaks(create_documents_df(spark, [(1, QUESTIONS[0])]), items).first().leaks
    )
    expected_score = sum(weights[term] for term in count_bigrams(QUESTIONS[0])) / sum(
        weights.values()
    )
    assert tuple(leak) == (0, pytest.approx(expected_score, abs=1e-4), 1.0, 0.0)


def test_detects_item_at_every_document_offset(spark, items):
    filler = generate_text(1, 300).split()
    texts = [
        " ".join([*filler[:offset], QUESTIONS[3], ANSWERS[3], *filler[offset:]])
        for offset in range(301)
    ]
    result_rows = find_leaks(
        create_documents_df(spark, enumerate(texts)), items
    ).collect()
    assert [[tuple(leak) for leak in row.leaks] for row in result_rows] == [
        [(3, 1.0, 1.0, 1.0)]
    ] * 301


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(block_words=130)],
    ids=["one block", "three blocks"],
)
def test_detects_modified_leaks_and_ignores_incidental_overlap(spark, items, search):
    edited_words = QUESTIONS[2].split()
    edited_words[9], edited_words[20] = "changed", "two words"
    injected_texts = {
        0: f"{QUESTIONS[0]} {ANSWERS[0]}".upper().replace(" ", " | "),
        1: f"Q: “{QUESTIONS[1]}”\nThe right answer is: {ANSWERS[1]}",
        2: " ".join(edited_words),
        3: f"{QUESTIONS[9]} {ANSWERS[9]} {generate_text(2)} {QUESTIONS[4]}",
        4: " ".join(QUESTIONS[5].split()[:9]),
        5: " ".join(sorted(f"{QUESTIONS[6]} {ANSWERS[6]}".split())),
        6: ANSWERS[7],
    }
    corpus = create_documents_df(
        spark,
        [
            (
                n,
                f"{generate_text(n)} {injected_texts.get(n, '')} {generate_text(n + 50)}",
            )
            for n in range(40)
        ],
    )
    assert collect_leaked_item_ids(find_leaks(corpus, items, search)) == {
        0: [0],
        1: [1],
        2: [2],
        3: [4, 9],
    }
    assert collect_sorted_rows(drop_contaminated(corpus, items, search), "doc_id") == [
        (n,) for n in range(4, 40)
    ]


def test_short_question_is_flagged_only_with_its_answer(spark):
    items = create_documents_df(
        spark,
        [
            (1, "What is the capital of Norway?", "Oslo"),
            (2, "挪威的首都是哪里", "奥斯陆"),
        ],
        ITEM_SCHEMA,
    )
    texts = [
        "What is the capital of Norway? It is Oslo.",
        "What is the capital of Norway?",
        "问：挪威的首都是哪里？奥斯陆",
    ]
    assert collect_leaked_item_ids(
        find_leaks(create_documents_df(spark, enumerate(texts)), items)
    ) == {0: [1], 2: [2]}


def test_detects_long_item_excerpt_without_matching_across_documents(spark):
    words = generate_text(3, 1000).split()
    texts = [
        " ".join(words[start:end])
        for start, end in [(500, 540), (100, 110), (110, 120), (120, 130)]
    ]
    items = create_documents_df(spark, [(1, " ".join(words), None)], ITEM_SCHEMA)
    assert collect_leaked_item_ids(
        find_leaks(create_documents_df(spark, enumerate(texts)).coalesce(1), items)
    ) == {0: [1]}


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(passage_words=16)],
    ids=["long entries", "short entries"],
)
def test_detects_distinctive_13_gram_at_every_item_offset(spark, search):
    # Words shared by all items have low IDF, so excerpts containing them score far below the others.
    shared_text = generate_text(7, 10)
    texts = [
        f"{generate_text(5, 120)} {shared_text} {generate_text(6, 120)}",
        f"{generate_text(8, 20)} {shared_text} {generate_text(9, 30)}",
    ]
    distractors = [f"{shared_text} {question}" for question in QUESTIONS]
    items = create_documents_df(
        spark,
        [(item_id, text, None) for item_id, text in enumerate(texts + distractors)],
        ITEM_SCHEMA,
    )
    excerpts = [
        (
            item_id,
            length,
            f"{'filler ' * (start % 70)}{' '.join(words[start : start + length])} filler",
        )
        for item_id, words in enumerate(map(str.split, texts))
        for length in (12, 13)
        for start in range(len(words) - length + 1)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(text for *_, text in excerpts)),
        items,
        search,
    )
    assert collect_leaked_item_ids(leaks_df) == {
        doc_id: [item_id]
        for doc_id, (item_id, length, _) in enumerate(excerpts)
        if length == 13
    }


def test_long_repetitive_item_in_long_document_is_verified_once(spark):
    text = "again and again " * 50_000
    leaks_df = find_leaks(
        create_documents_df(spark, [(1, text)]),
        create_documents_df(spark, [(7, text, None)], ITEM_SCHEMA),
    )
    assert [tuple(leak) for leak in leaks_df.first().leaks] == [(7, 1.0, 1.0, None)]


def test_extracts_last_sentence_as_answer(spark):
    texts = ["One. Two? Three. ", "Only one.", "Line\nend", None]
    split_df = split_questions_and_answers(
        create_documents_df(spark, enumerate(texts), "item_id long, text string")
    )
    expected = [
        ("One. Two? ", "Three. "),
        ("Only one.", None),
        ("Line\n", "end"),
        (None, None),
    ]
    assert [row[1:] for row in collect_sorted_rows(split_df)] == expected


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", "?"),
        (3, "Word", None),
        (None, None, LONG_TEXT[-200:]),
    ]
    items = with_conflicting_columns(
        create_documents_df(
            spark, rows + [(4, generate_text(1001)[:200], "")] * 2, ITEM_SCHEMA
        )
    )
    leaks_df = find_leaks(create_edge_case_documents(spark), items)
    assert collect_leaked_item_ids(leaks_df) == {5: [4], 2**62: [None]}
    assert leaks_df.count() == len(EDGE_CASE_ROWS)
    clean_df = drop_contaminated(create_edge_case_documents(spark), items)
    assert (clean_df.columns, clean_df.count()) == (
        create_edge_case_documents(spark).columns,
        len(EDGE_CASE_ROWS) - 3,
    )


def test_empty_tables(spark, items):
    assert find_leaks(create_documents_df(spark, []), items).count() == 0
    assert collect_sorted_rows(
        find_leaks(create_documents_df(spark, [(1, "text")]), items.limit(0))
    ) == [(1, False, [])]
