"""Shared classifier utilities: bounded sampling of labelled documents, an L-BFGS optimiser and the Nyström map."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from stormledger.llm.texts import apply_text_udf, sanitize_text
from stormledger.sources.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def deterministic_uniform(salt: str, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that a retried task produces the same values."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``. Null labels and labels with no matching document are ignored, and
    ids are deduplicated by taking the maximum label and text. A balanced sample has roughly the same number
    of rows per label, and all rows of rare labels. Only ids are shuffled to select the sample.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    stratum = col("label") if balanced else lit(0)
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi").withColumn(
            "stratum", stratum
        )
    )
    stratum_sizes = materialize(matched_labels.groupBy("stratum").count())
    ranked = matched_labels.join(stratum_sizes, "stratum").withColumn(
        "rank", deterministic_uniform("sample", "doc_id") * col("count")
    )
    sampled_ids = (
        ranked.filter(col("rank") < max_rows).orderBy("rank", "doc_id").limit(max_rows)
    )
    sampled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def collect_examples(
    sample: DataFrame, featurize: Callable[[pa.Array], np.ndarray], dtype: type
) -> tuple[list, np.ndarray, np.ndarray]:
    """Collect the sorted distinct labels and each row's label index and features, in deterministic hash order.

    ``featurize`` runs on the executors, so each collected row is a few kilobytes of ``dtype`` regardless of text length.
    """
    packed = apply_text_udf(
        lambda texts: pa.array(
            [row.tobytes() for row in featurize(texts).astype(dtype)]
        ),
        "binary",
    )
    rows = sorted(
        sample.select(xxhash64("doc_id"), "label", packed.alias("features")).collect()
    )
    labels, label_indices = np.unique([row.label for row in rows], return_inverse=True)
    return (
        labels.tolist(),
        label_indices,
        np.array([np.frombuffer(row.features, dtype) for row in rows]),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def nystrom_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that maps kernel values against the landmarks to features (Williams and Seeger, 2001).

    Components with near-zero eigenvalues, which come from duplicate landmarks, are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    keep_mask = eigenvalues > 1e-5 * eigenvalues.max()
    return eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])


def minimize(
    objective: Objective, params: np.ndarray, max_steps: int = 200
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS, starting at ``params``. ``objective`` returns its value and gradient."""
    value, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction = _descent_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return params
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = value - new_value
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-7 * abs(value):
            break
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
