import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.ordinal import fit_cumulative_logit, compute_log_count_ratios
from tillhouse.llm.quality import (
    CLEAN_GRADE,
    drop_low_quality,
    fit_quality_model,
    grade_documents,
    grades_from_labels,
)
from tillhouse.llm.queries import read_corpus_table

RATING_SCHEMA = "doc_id long, grade int"
SCORE_COLUMNS = ("expected_grade", "tail_probability", "kept")


def generate_graded_text(seed):
    """Return a synthetic text and its grade, with more noise injected for lower grades."""
    text = generate_text(seed, 80)
    grade = (1, 3, 5)[seed % 3]
    return {1: f"{text.replace(' ', '$$$ ')} jackpot", 3: f"{text} jackpot", 5: text}[
        grade
    ], grade


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark,
        [(n, *generate_graded_text(n)) for n in range(450)],
        "doc_id long, text string, grade int",
    )


def test_cumulative_logit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([0, 2, -1.5, 0.5, 0])
    thresholds = np.array([-1, 0.5, 2.5])
    features = rng.random((20_000, 5)) < [1, 0.5, 0.3, 0.5, 0.5]
    ranks = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_logit(
        np.nonzero(features)[1],
        np.append(0, features.sum(axis=1).cumsum()),
        ranks,
        1.0,
        200,
    )
    assert fitted[0][1:] == pytest.approx(weights[1:], abs=0.1)
    assert fitted[1] - fitted[0][0] == pytest.approx(thresholds, abs=0.1)


def test_log_count_ratios_grow_with_evidence_for_either_class():
    common, low_only, high_only, rare_low_only = range(4)
    examples = (
        [[common, low_only, rare_low_only]] * 3
        + [[common, low_only]] * 47
        + [[common, high_only]] * 50
    )
    offsets = np.cumsum([0, *map(len, examples)])
    ratios = np.exp(
        compute_log_count_ratios(
            np.concatenate(examples), offsets, np.repeat([0, 1], 50)
        )
    )
    assert ratios[common] == pytest.approx(1, abs=0.05)
    assert (
        2 < ratios[rare_low_only] < 3 and min(ratios[low_only], ratios[high_only]) > 20
    )


@pytest.mark.parametrize("marked_grade", [0, 1])
def test_generalizes_to_unseen_variants_of_predictive_word(spark, marked_grade):
    marked_rows = [
        (n, f"{generate_text(n, 60)} Grümbl{n}", marked_grade) for n in range(0, 400, 2)
    ]
    unmarked_rows = [
        (n, generate_text(n, 60), 1 - marked_grade) for n in range(1, 400, 2)
    ]
    docs = create_documents_df(
        spark, marked_rows + unmarked_rows, "doc_id long, text string, grade int"
    )
    held_out_df = docs.filter("doc_id >= 300")
    filtered_df = drop_low_quality(
        held_out_df, fit_quality_model(docs, docs.filter("doc_id < 300")), 1
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        held_out_df.filter("grade = 1"), "doc_id"
    )


def test_predicts_grades_of_held_out_documents(corpus):
    model = fit_quality_model(corpus, corpus.filter("doc_id < 300"))
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    for min_grade in (1, 2, 5, 6):
        graded_df = grade_documents(corpus.filter("doc_id >= 300"), model, min_grade)
        assert all(
            abs(row.expected_grade - row.grade) < 0.5 for row in graded_df.collect()
        )
        assert collect_sorted_rows(
            graded_df.filter("kept"), "doc_id"
        ) == collect_sorted_rows(graded_df.filter(f"grade >= {min_grade}"), "doc_id")
    assert get_physical_plan(graded_df.filter("kept")).count("ArrowEvalPython") == 1


def test_rejects_low_quality_and_keeps_clean_documents(spark, snapshots):
    docs, labels = (
        read_corpus_table(spark, snapshots["sf0.1"], name)
        for name in ("documents", "labels")
    )
    ratings = grades_from_labels(labels)
    model = fit_quality_model(docs, ratings.filter("doc_id < 7500"))
    held_out_df = grade_documents(
        docs.join(ratings.filter("doc_id >= 7500"), "doc_id"), model, CLEAN_GRADE
    )
    keep_rates = dict(
        collect_sorted_rows(
            held_out_df.selectExpr("grade", "int(kept) AS kept")
            .groupBy("grade")
            .avg("kept")
        )
    )
    assert (
        keep_rates[3] > 0.99
        and keep_rates[2] < 0.15
        and keep_rates[1] < 0.02
        and keep_rates[0] < 0.02
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    model, repartitioned_model = (
        fit_quality_model(df, df, max_examples=60)
        for df in (corpus, corpus.repartition(7))
    )
    assert (model.features.tolist(), model.weights.tolist()) == (
        repartitioned_model.features.tolist(),
        repartitioned_model.weights.tolist(),
    )
    assert len(fit_quality_model(corpus, corpus, max_examples=1).grades) == 1
    assert len(fit_quality_model(corpus, corpus, max_features=10).grades) == 0


def test_edge_case_rows(spark):
    ratings = [
        (1, 0),
        (2, 0),
        (4, None),
        (None, 1),
        (5, 1),
        (5, 1),
        (6, 1),
        (6, 2),
        (99, 7),
        (2**62, 2),
    ]
    model = fit_quality_model(
        create_edge_case_documents(spark),
        create_documents_df(spark, ratings, RATING_SCHEMA).selectExpr(
            "*", "'extra' AS text"
        ),
    )
    assert model.grades.tolist() == [0, 1, 2]
    graded_df = grade_documents(create_edge_case_documents(spark), model, 1)
    assert graded_df.columns == [
        *create_edge_case_documents(spark).columns,
        "tail_probability",
    ]
    scores = collect_sorted_rows(graded_df, *SCORE_COLUMNS)
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= expected_grade <= 2 and is_kept == (tail_prob >= 0.5)
        for expected_grade, tail_prob, is_kept in scores
    )
    filtered_df = drop_low_quality(create_edge_case_documents(spark), model, 1)
    assert collect_sorted_rows(filtered_df, "kept") == [("extra",)] * sum(
        row[2] for row in scores
    )


def test_predictions_are_constant_with_fewer_than_two_grades(corpus):
    untrained_model = fit_quality_model(corpus, corpus.limit(0))
    single_grade_model = fit_quality_model(corpus, corpus.filter("grade = 3"))
    assert set(
        collect_sorted_rows(grade_documents(corpus, untrained_model, 3), *SCORE_COLUMNS)
    ) == {(None, None, True)}
    assert set(
        collect_sorted_rows(
            grade_documents(corpus, single_grade_model, 3), *SCORE_COLUMNS
        )
    ) == {(3.0, 1.0, True)}


def test_empty_table(corpus):
    assert (
        grade_documents(
            corpus.limit(0), fit_quality_model(corpus.limit(0), corpus), 3
        ).count()
        == 0
    )
