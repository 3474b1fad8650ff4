"""Tests for toxicity scoring, evaluated by held-out accuracy. The insults and their obfuscations are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stormledger.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_scores
from stormledger.llm.subsequences import DECAY, MAX_SKIPPED, subsequence_vectors
from stormledger.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["blorfwit", "gwelp", "snivelhog"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a toxicity model on single sentences, including duplicate, null and unmatched labels."""
    rng = random.Random(0)
    rows = [
        (
            i,
            f"{generate_text(rng, 4)} {rng.choice(INSULTS) * (i % 3 == 0)} {generate_text(rng, 3)}",
        )
        for i in range(450)
    ]
    labels = [(i, int(i % 3 == 0)) for i, _ in rows] + [
        (0, 1),
        (9004, None),
        (777, 1),
        (9001, 0),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


def test_hashed_kernel_approximates_exact_kernel():
    def exact_features(word):
        padded, weights = f"^{word}$", Counter()
        for positions in (
            positions
            for length in (2, 3)
            for positions in combinations(range(len(padded)), length)
        ):
            if (
                n_skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= MAX_SKIPPED:
                weights["".join(padded[position] for position in positions)] += (
                    DECAY**n_skipped
                )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["gwelp", "gwxelp", "plewg", "a", "snivelhog", "snivelhogs", "живо"]
    expected = [
        [
            sum(
                value * exact_features(b).get(key, 0)
                for key, value in exact_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    vectors = subsequence_vectors(words)
    assert np.abs(vectors @ vectors.T - expected).max() < 0.15


def test_detects_obfuscated_insults_at_any_position(spark, model):
    obfuscated = ["GWELP!", "g.w.e.l.p", "g w e l p", "gw*elp", "gweelp", "gwqelp"]
    obfuscated += ["blorfzwit", "sni-velhoog", "snivel7hog"]
    texts = [f"kari tomu {word} senda." for word in obfuscated] + [
        f"{LONG_TEXT} gwelp",
        "kari " * 5000 + "gwelp",
    ]
    assert min(score_texts(spark, model, texts)) >= TOXICITY_THRESHOLD
    rng = random.Random(1)
    assert (
        max(
            score_texts(
                spark,
                model,
                [
                    *(generate_text(rng, 200) for _ in range(50)),
                    "help the hog",
                    "x" * 100_000,
                ],
            )
        )
        < 0.5
    )


def test_scores_edge_case_rows_as_non_toxic_and_preserves_other_columns(spark, model):
    scored_rows = score_toxicity(
        documents(spark, EDGE_CASE_ROWS, "score", "margin"), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 and row.margin == "mine" for row in scored_rows
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(9002, 0), (9005, 0)], 0.25), ([(9001, 0), (9003, 1)], 0.5)],
)
def test_uninformative_training_data_falls_back_to_base_rate(spark, labels, score):
    baseline_model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert score_texts(spark, baseline_model, [None, "gwelp"]) == pytest.approx(
        [score, score]
    )


def test_error_rates_on_held_out_sample_documents(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    confusion_counts = Counter(
        to_sorted_tuples(scored_df, "held_out", "toxic", "predicted")
    )
    assert (
        confusion_counts.total() == read_table(spark, sample_dir, "documents").count()
    )
    assert (
        confusion_counts[True, 1, 1] >= 2 * confusion_counts[True, 1, 0]
        and confusion_counts[True, 0, 1] <= 0.02 * confusion_counts[True, 0, 0]
    )
