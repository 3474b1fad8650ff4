"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the character n-grams of length 1 to 4 that two texts share,
normalized to 1 for identical texts. N-grams are hashed, so a text of any length maps to a fixed-size bitmap. A
subset of the training texts serves as Nyström landmarks for one-vs-rest kernel ridge regression.
Scoring takes a single pass with no shuffle, and one matrix multiplication per batch of texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stormledger.llm.grams import Characters
from stormledger.llm.texts import apply_text_udf
from stormledger.llm.training import collect_examples, sample_labelled_docs, nystrom_map

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 16
BATCH_ROWS = 32
LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    """A fitted language classifier with one column of ``weights`` per language.

    ``weights`` is the product of the landmark bitmaps and their coefficients. Precomputing it gives the same
    scores as multiplying kernel values by coefficients, at lower cost.
    """

    languages: list[str]
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    n_landmarks: int = 256,
    penalty: float = 0.1,
) -> LanguageModel:
    """Fit a model on up to ``max_rows`` documents, roughly balanced by language, using 8 kB per document.

    ``labels`` must have ``doc_id`` and ``lang`` columns. Null languages and texts without letters are ignored.
    """
    doc_labels = labels.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_docs(docs, doc_labels, max_rows, balanced=True).filter(
        col("text").rlike(LETTER_PATTERN)
    )
    languages, classes, bitmaps = collect_examples(
        sample, lambda texts: np.packbits(presence(texts), axis=1), np.uint8
    )
    if not languages:
        return LanguageModel([], np.zeros((1 << NGRAM_BITS, 0), np.float32))

    landmarks = _to_unit_vectors(bitmaps[_round_robin_order(classes)[:n_landmarks]])
    feature_map = nystrom_map(landmarks @ landmarks.T)
    features = (
        np.concatenate(
            [_to_unit_vectors(batch) @ landmarks.T for batch in _iter_batches(bitmaps)]
        )
        @ feature_map
    )
    targets = classes[:, None] == np.arange(len(languages))
    coefficients = np.linalg.solve(
        features.T @ features + penalty * np.eye(features.shape[1]),
        features.T @ targets,
    )
    return LanguageModel(
        languages, landmarks.T @ (feature_map @ coefficients).astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

    Only ``text`` is read, and it is never truncated. If it is null or has no letters, or the model has no
    languages, the prediction is ``und`` with a score of 0. Ties go to the language that sorts first. Duplicate
    rows are preserved, empty input produces empty output, and other columns pass through, including nulls.
    """

    def predict(texts: pa.Array) -> pa.Array:
        ngram_presence = presence(texts)
        scores = (
            ngram_presence.astype(np.float32)
            @ model.weights
            / np.sqrt([[np.count_nonzero(row)] for row in ngram_presence])
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack([scores, np.where(has_letter, -np.inf, np.inf)])
        languages = pa.array([*model.languages, UNDETERMINED]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [languages, scores.max(axis=1).clip(0, 1) * has_letter], ["lang", "score"]
        )

    predictions = docs.withColumn(
        "lang_pred",
        apply_text_udf(predict, "lang string, score double", max_rows=BATCH_ROWS),
    )
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
    )


def presence(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams present in each lowercased text."""
    return Characters.of(pc.utf8_lower(texts), MAX_NGRAM_LENGTH).presence(NGRAM_BITS)


def _to_unit_vectors(bitmaps: np.ndarray) -> np.ndarray:
    vectors = np.unpackbits(bitmaps, axis=1).astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + BATCH_ROWS] for start in range(0, len(rows), BATCH_ROWS)
    )


def _round_robin_order(classes: np.ndarray) -> np.ndarray:
    """Return row indices that interleave the classes in round-robin order."""
    by_class = np.argsort(classes, kind="stable")
    rank_in_class = np.arange(len(classes)) - np.searchsorted(
        classes[by_class], classes[by_class]
    )
    return by_class[np.argsort(rank_in_class, kind="stable")]
