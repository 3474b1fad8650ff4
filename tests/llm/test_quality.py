"""Tests for ordinal quality regression: parameter recovery and held-out accuracy. The noisy text is synthetic."""

import random

import numpy as np
import pytest

from stormledger.llm.quality import (
    fit_cumulative_link,
    fit_quality_model,
    score_quality,
    filter_by_quality,
)
from stormledger.llm.queries import (
    READABLE,
    labels_to_grades,
    held_out,
    quality_scores,
    read_table,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

RATING_SCHEMA = "doc_id long, grade int"
NOISE_RATIO_BY_GRADE = {1: 0.9, 2: 0.4, 4: 0.12, 5: 0.0}


def generate_graded_corpus(seed):
    """Yield (doc_id, text, grade) rows in which lower grades contain more noise characters."""
    rng = random.Random(seed)
    for doc_id, grade in enumerate(rng.choices(list(NOISE_RATIO_BY_GRADE), k=300)):
        words = (
            word + "###" * (rng.random() < NOISE_RATIO_BY_GRADE[grade])
            for word in generate_text(rng, 150).split()
        )
        yield doc_id, " ".join(words), str(grade)


def test_fit_recovers_known_thresholds_and_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        [-1, 0.5, 3], features @ [2, -1, 0] + rng.logistic(size=len(features))
    )
    thresholds, weights = fit_cumulative_link(features, levels, penalty=0)
    assert [*thresholds, *weights] == pytest.approx([-1, 0.5, 3, 2, -1, 0], abs=0.08)


def test_predicts_held_out_grades_and_filters_by_tail_probability(spark):
    train_df = documents(
        spark, [*generate_graded_corpus(0), *(row[:2] for row in EDGE_CASE_ROWS)]
    )
    model = fit_quality_model(
        train_df, train_df.selectExpr("doc_id", "int(lang) AS grade")
    )
    assert model.grades == [1, 2, 4, 5] and model.thresholds == sorted(model.thresholds)

    held_out_df = documents(
        spark, generate_graded_corpus(1), "expected_grade", "tail_probability", "row"
    )
    assert (
        score_quality(held_out_df, model, 4)
        .selectExpr("avg(abs(expected_grade - int(lang)))")
        .first()[0]
        < 0.3
    )
    filtered_df = filter_by_quality(held_out_df, model, min_grade=3)
    assert (
        len(
            set(to_sorted_tuples(filtered_df))
            ^ set(to_sorted_tuples(held_out_df.filter("lang >= '4'")))
        )
        <= 3
    )

    edge_case_df = documents(spark, EDGE_CASE_ROWS)
    for min_grade, expected_probability in ((1, 1.0), (6, 0.0)):
        scored_rows = to_sorted_tuples(
            score_quality(edge_case_df, model, min_grade),
            "expected_grade",
            "tail_probability",
        )
        assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
            1 <= grade <= 5 and p == expected_probability for grade, p in scored_rows
        )
    assert filter_by_quality(documents(spark, []), model, 3).collect() == []


@pytest.mark.parametrize(
    ("ratings", "n_kept"),
    [
        ([], len(EDGE_CASE_ROWS)),
        ([(9002, 5)], len(EDGE_CASE_ROWS)),
        ([(9005, 1)] * 2, 0),
    ],
)
def test_fewer_than_two_grades_keeps_all_rows_or_none(spark, ratings, n_kept):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert (
        filter_by_quality(
            docs_df,
            fit_quality_model(docs_df, spark.createDataFrame(ratings, RATING_SCHEMA)),
            3,
        ).count()
        == n_kept
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_to_grades(labels_df.filter(~held_out(3, 0)))
    )
    held_out_df = score_quality(docs_df, model, READABLE).join(
        labels_df.filter(held_out(3, 0)), "doc_id"
    )
    assert (
        held_out_df.selectExpr(
            "avg(int(int(tail_probability >= 0.5) = quality))"
        ).first()[0]
        >= 0.95
    )
    assert (
        quality_scores(spark, sample_dir).filter("kept IS NOT NULL").count()
        == docs_df.count()
    )
