"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on a labelled table predicts each document's domain posteriors. A document with t tokens
sampled at rate r contributes r * t * posterior tokens to each domain. Projected gradient descent finds the
sampling rates that minimise the weighted squared error between the per-domain totals and their targets.

Each gradient step is a single aggregation over a narrow table and returns one value per domain. Rates are
recomputed from the posteriors and the step history, so they are never stored or shuffled between steps.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zip_with,
)

from stormledger.llm.grams import Characters, hellinger_normalize
from stormledger.llm.texts import as_bytes, to_arrow_lists, apply_text_udf
from stormledger.llm.training import (
    collect_examples,
    sample_labelled_docs,
    minimize,
    softmax,
    deterministic_uniform,
)
from stormledger.sources.scratch import materialize

TRIGRAM_BITS = 11


class DomainModel(NamedTuple):
    """A softmax regression model over hashed trigrams, with one ``weights`` column per domain."""

    domains: list[str]
    weights: np.ndarray


class MixtureConfig(NamedTuple):
    """Target mixture: relative domain weights, and output size as a multiple of the input token count.

    ``max_rate`` caps the expected number of copies of a document; 1 samples without replacement.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, penalty: float = 1e-5
) -> DomainModel:
    """Train on at most ``max_rows`` documents. ``labels`` has ``doc_id`` and ``domain`` (null if unknown)."""
    sample = sample_labelled_docs(
        docs,
        labels.select("doc_id", col("domain").cast("string").alias("label")),
        max_rows,
    )
    domains, classes, features = collect_examples(sample, _extract_features, np.float16)
    if not domains:
        return DomainModel(["unknown"], np.zeros((1 << TRIGRAM_BITS, 1)))
    features, one_hot = features.astype(np.float32), classes[:, None] == np.arange(
        len(domains)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        posteriors = softmax(
            features @ params.reshape(-1, len(domains)).astype(np.float32)
        )
        loss = penalty / 2 * params @ params - np.log(posteriors[one_hot] + 1e-30).mean(
            dtype=np.float64
        )
        return (
            loss,
            (features.T @ (posteriors - one_hot)).ravel() / len(one_hot)
            + penalty * params,
        )

    weights = minimize(
        objective, np.zeros(features.shape[1] * len(domains)), max_steps=60
    )
    return DomainModel(domains, weights.reshape(-1, len(domains)))


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (whitespace-delimited words) and ``posteriors`` in ``model.domains`` order."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        n_tokens = pa.array([len(text.split()) for text in as_bytes(texts)], pa.int64())
        posteriors = to_arrow_lists(softmax(_extract_features(texts) @ model.weights))
        return pa.StructArray.from_arrays(
            [n_tokens, posteriors], ["n_tokens", "posteriors"]
        )

    prediction = apply_text_udf(
        predict_batch, "n_tokens long, posteriors array<double>"
    )
    return docs.select("doc_id", prediction.alias("measured")).select(
        "doc_id", "measured.*"
    )


def fit_sampling_rates(
    posteriors_df: DataFrame,
    domains: list[str],
    mixture: MixtureConfig,
    max_steps: int = 50,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``rate`` and ``copies`` to the output of :func:`predict_domain_posteriors`.

    ``copies`` is the rate after stochastic rounding, seeded by ``doc_id``. Weights are renormalised over the
    model's domains, and a domain with no weight has a target of zero. If no weight remains, rates are uniform.
    Targets that are infeasible under ``max_rate`` are approximated as closely as possible. Documents with no
    tokens get a rate of zero. Optimisation stops once a step changes every domain's total by at most
    ``tolerance`` times that domain's token count.
    """
    if min([mixture.size, mixture.max_rate, *mixture.weights.values()]) < 0:
        raise ValueError("weights, size and rates can't be negative")
    posteriors_df = materialize(posteriors_df)
    available = _sum_tokens_by_domain(posteriors_df, lit(1.0), len(domains))
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    steps = []
    if weights.any() and available.any():
        targets = mixture.size * available.sum() * weights / weights.sum()
        steps = _run_gradient_descent(
            posteriors_df, available, targets, mixture, max_steps, tolerance
        )
    rates_df = posteriors_df.withColumn("rate", _sampling_rate(steps, mixture))
    return rates_df.withColumn(
        "copies",
        floor(col("rate") + deterministic_uniform("mixing", "doc_id")).cast("int"),
    )


def sample_mixture(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    """Resample ``docs``, dropping or repeating unchanged rows according to their fitted sampling rates.

    Texts are never truncated, and null or empty texts are never sampled. Identical texts get identical rates.
    Rows with the same id, including null, all use the highest copy count among them. Empty input produces
    empty output, and other columns are preserved regardless of their names.
    """
    rates_df = fit_sampling_rates(
        predict_domain_posteriors(docs, model), model.domains, mixture
    )
    copy_counts = materialize(
        rates_df.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
    )
    # Force a sort-merge join: with one row per sampled document, this table is too large to broadcast.
    joined_df = docs.select(struct("*").alias("row")).join(
        copy_counts.hint("merge"), expr("row.doc_id <=> doc_id")
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _extract_features(texts: pa.Array) -> np.ndarray:
    return hellinger_normalize(Characters.of(texts, longest=3).counts(TRIGRAM_BITS))


def _run_gradient_descent(
    posteriors_df: DataFrame,
    available: np.ndarray,
    targets: np.ndarray,
    mixture: MixtureConfig,
    max_steps: int,
    tolerance: float,
) -> list[list[float]]:
    """Return the accepted gradient steps, each with one value per domain.

    Weighting each domain's error by its inverse size bounds the curvature by 1, so a step size of 1 always descends.
    If the previous step saw lower curvature (e.g. many rates are clipped), a larger step size is tried first.
    """
    scale = 1 / np.maximum(available, 1)
    steps = []
    step_size = 1.0
    totals = available * min(mixture.size, mixture.max_rate)
    for _ in range(max_steps):
        step = step_size * (targets - totals) * scale
        new_totals = _sum_tokens_by_domain(
            posteriors_df,
            _sampling_rate([*steps, step.tolist()], mixture),
            len(targets),
        )
        if (
            step_size > 1
            and (targets - new_totals) ** 2 @ scale > (targets - totals) ** 2 @ scale
        ):
            step_size = 1.0
            continue
        steps.append(step.tolist())
        delta, totals = new_totals - totals, new_totals
        if (np.abs(delta) * scale).max() <= tolerance:
            break
        step_size = min(step**2 @ available / (delta @ step), 4 * step_size)
    return steps


def _sampling_rate(steps: list[list[float]], mixture: MixtureConfig) -> Column:
    """Compute each row's rate by replaying the gradient steps, clipping to [0, ``max_rate``] after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = aggregate(
            zip_with("posteriors", step, lambda p, s: p * s),
            rate,
            lambda acc, x: acc + x,
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(mixture.max_rate)))

    initial_rate = lit(float(min(mixture.size, mixture.max_rate)))
    rate = aggregate(lit(steps), initial_rate, apply_step) if steps else initial_rate
    return when(col("n_tokens") > 0, rate).otherwise(0.0)


def _sum_tokens_by_domain(
    posteriors_df: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    weighted_df = posteriors_df.select(
        "posteriors", (rate * col("n_tokens")).alias("tokens")
    )
    return np.array(
        weighted_df.selectExpr(
            *(f"nvl(sum(tokens * posteriors[{i}]), 0)" for i in range(n_domains))
        ).first()
    )
