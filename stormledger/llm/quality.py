"""Document quality scoring with ordinal cumulative-link regression (McCullagh, 1980).

All grades share one weight vector over hashed text features and are separated by ordered thresholds:
P(grade >= g) = sigmoid(weights . features - threshold of g). Each document gets an expected grade for
ranking and a tail probability for filtering. Scoring takes a single pass over the texts, with no shuffle.
"""

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit, struct

from stormledger.llm.grams import Characters, hellinger_normalize
from stormledger.llm.texts import as_bytes, apply_text_udf
from stormledger.llm.training import (
    collect_examples,
    sample_labelled_docs,
    minimize,
    sigmoid,
)

TRIGRAM_BITS = 10
SHAPE_BITS = 10
N_FEATURES = (1 << TRIGRAM_BITS) + (1 << SHAPE_BITS) + 2

# Shape lookup for the first 256 code points: letters and digits map to their class, other characters to themselves.
_CHAR_SHAPES = np.array(
    [
        ord("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c)
        for c in map(chr, range(256))
    ],
    np.uint32,
)


class QualityModel(NamedTuple):
    """An ordinal model where ``thresholds[i]`` separates ``grades[i]`` from ``grades[i + 1]``. Both are sorted ascending."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rows: int = 6000, penalty: float = 1e-4
) -> QualityModel:
    """Train on at most ``max_rows`` rated documents. ``ratings`` has ``doc_id`` and a numeric ``grade``.

    Supports any number of grades and ignores nulls. With fewer than two distinct grades, the model is constant.
    """
    sample = sample_labelled_docs(
        docs,
        ratings.select("doc_id", col("grade").cast("double").alias("label")),
        max_rows,
    )
    grades, levels, features = collect_examples(sample, _extract_features, np.float16)
    if len(grades) < 2:
        return QualityModel(grades, [], np.zeros(N_FEATURES))
    thresholds, weights = fit_cumulative_link(
        features.astype(np.float32), levels, penalty
    )
    return QualityModel(grades, thresholds.tolist(), weights)


def score_quality(docs: DataFrame, model: QualityModel, min_grade: float) -> DataFrame:
    """Add or replace ``expected_grade`` and ``tail_probability``, defined as P(grade >= ``min_grade``).

    Texts are scored independently and without truncation, so duplicates get identical scores. Null text is
    treated as empty. Empty input produces empty output, and other columns are preserved, including nulls.
    A model trained on no ratings returns a null expected grade and a probability of 1, so it rejects nothing.
    """
    if not model.grades:
        return docs.withColumns(
            {"expected_grade": lit(None).cast("double"), "tail_probability": lit(1.0)}
        )
    latent_df = docs.withColumn(
        "expected_grade",
        apply_text_udf(
            lambda t: pa.array(_extract_features(t) @ model.weights), "double"
        ),
    )
    tail_probs = [
        lit(1.0),
        *(
            1 / (1 + exp(threshold - col("expected_grade")))
            for threshold in model.thresholds
        ),
    ]
    increments = np.diff(model.grades, prepend=0).tolist()
    expected_grade = sum(
        prob * increment for prob, increment in zip(tail_probs, increments, strict=True)
    )
    tail_probability = [*tail_probs, lit(0.0)][np.searchsorted(model.grades, min_grade)]
    return latent_df.withColumns(
        {"expected_grade": expected_grade, "tail_probability": tail_probability}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the original rows for which P(grade >= ``min_grade``) is at least ``min_probability``."""
    scored_df = score_quality(
        docs.select("text", struct("*").alias("row")), model, min_grade
    )
    return scored_df.filter(col("tail_probability") >= min_probability).select("row.*")


def fit_cumulative_link(
    features: np.ndarray, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. Levels must be 0, 1, 2 ... with none missing.

    Thresholds are parameterised as the first threshold followed by log gaps, which keeps them ordered.
    """
    n_thresholds = levels.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.cumsum(np.r_[params[0], np.exp(params[1:n_thresholds])]),
            params[n_thresholds:],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack_params(params)
        scores = features @ weights.astype(features.dtype)
        bounds = np.r_[-np.inf, thresholds, np.inf]
        p_at_least = sigmoid(scores - bounds[levels])
        p_above = sigmoid(scores - bounds[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower, upper = (
            prob * (1 - prob) / likelihood / len(levels)
            for prob in (p_at_least, p_above)
        )
        threshold_grad = (
            np.bincount(levels, lower)[1:] - np.bincount(levels, upper)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.r_[1, np.diff(thresholds)]
        weight_grad = (upper - lower).astype(
            features.dtype
        ) @ features + penalty * weights
        return (
            penalty / 2 * weights @ weights - np.log(likelihood).mean(),
            np.r_[gap_grad, weight_grad],
        )

    return unpack_params(
        minimize(objective, np.zeros(n_thresholds + features.shape[1]))
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract hashed character and shape trigrams, plus repetition rates for trigrams and adjacent words."""
    characters = Characters.of(texts, longest=3)
    trigrams = characters.counts(TRIGRAM_BITS)
    shapes = characters._replace(
        symbols=_CHAR_SHAPES.take(characters.symbols, mode="clip")
    ).counts(SHAPE_BITS)
    trigram_repetition = (
        8 * np.sqrt((trigrams * (trigrams - 1)).sum(axis=1)) / trigrams.sum(axis=1)
    )
    word_repetition = [
        2 * sum(map(eq, words, words[1:])) / (len(words) + 8)
        for words in map(bytes.split, as_bytes(texts))
    ]
    return np.column_stack(
        [
            hellinger_normalize(trigrams),
            hellinger_normalize(shapes),
            trigram_repetition,
            np.float32(word_repetition),
        ]
    )
