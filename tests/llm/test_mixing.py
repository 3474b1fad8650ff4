"""Tests for fitted sampling rates against target weights and a reference projected gradient descent."""

from collections import Counter

import numpy as np
import pytest

from stormledger.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    predict_domain_posteriors,
    sample_mixture,
)
from stormledger.llm.queries import (
    LANGUAGE_WEIGHTS,
    fit_language_domain_model,
    mixing_rates,
    read_table,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_multilingual_corpus


def test_token_shares_by_true_language_match_target_weights(spark, sample_dir):
    rows = (
        mixing_rates(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    total_tokens = sum(row.n_tokens for row in rows)
    token_shares = Counter()
    for row in rows:
        token_shares[row.lang] += row.rate * row.n_tokens / total_tokens
    assert dict(token_shares) == pytest.approx(LANGUAGE_WEIGHTS, abs=0.005)


@pytest.mark.parametrize("max_rate", [9.0, 1.2], ids=["within reach", "out of reach"])
def test_soft_membership_fit_matches_projected_gradient_descent(spark, max_rate):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 300)
    rows = zip(range(300), token_counts.tolist(), posteriors.tolist(), strict=True)
    posteriors_df = spark.createDataFrame(
        rows, "doc_id long, n_tokens long, posteriors array<double>"
    )
    rates_df = fit_sampling_rates(
        posteriors_df,
        ["a", "b", "c"],
        MixtureConfig({"a": 2, "b": 1, "c": 1, "absent": 5}, max_rate=max_rate),
    )
    rates = np.array([row.rate for row in sorted(rates_df.collect())])

    available_tokens = token_counts @ posteriors
    target_tokens = token_counts.sum() * np.array([0.5, 0.25, 0.25])
    reference_rates = np.ones(300)
    for _ in range(5000):
        reference_rates = np.clip(
            reference_rates
            + posteriors
            @ (
                (target_tokens - reference_rates * token_counts @ posteriors)
                / available_tokens
            ),
            0,
            max_rate,
        )
    assert 0 <= rates.min() and rates.max() <= max_rate
    assert rates * token_counts @ posteriors == pytest.approx(
        reference_rates * token_counts @ posteriors, rel=0.01
    )
    assert (
        rates * token_counts @ posteriors == pytest.approx(target_tokens, rel=0.01)
    ) == (max_rate > 2)


def test_sample_matches_target_weights_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        generate_multilingual_corpus({"aa": 7, "bb": 2, "cc": 1}, 1500),
        "rate",
        "copies",
        "row",
    )
    model = fit_language_domain_model(docs_df)
    mixture = MixtureConfig({"aa": 1, "bb": 1})
    sampled_df = sample_mixture(docs_df, model, mixture)
    token_counts = Counter(
        lang
        for text, lang in to_sorted_tuples(sampled_df, "text", "lang")
        for _ in text.split()
    )
    assert token_counts["cc"] < 0.005 * token_counts.total() and token_counts[
        "bb"
    ] / token_counts.total() == pytest.approx(0.5, abs=0.03)
    assert set(to_sorted_tuples(sampled_df)) < set(
        to_sorted_tuples(docs_df)
    ) and to_sorted_tuples(
        sample_mixture(docs_df.repartition(3), model, mixture)
    ) == to_sorted_tuples(
        sampled_df
    )


def test_handles_edge_case_rows_unknown_domains_and_empty_input(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    model = fit_language_domain_model(empty_df)
    oversample_config = MixtureConfig({"zz": 1}, size=2)
    rates_df = fit_sampling_rates(
        predict_domain_posteriors(docs_df, model), model.domains, oversample_config
    )
    assert [copies for _, copies in to_sorted_tuples(rates_df, "doc_id", "copies")] == [
        0,
        0,
        0,
        2,
        2,
        2,
        2,
    ]
    assert Counter(
        to_sorted_tuples(sample_mixture(docs_df, model, oversample_config), "doc_id")
    ) == {(9004,): 2, (9005,): 4, (None,): 2}
    assert (
        sample_mixture(
            empty_df, fit_language_domain_model(docs_df), MixtureConfig({"aa": 1})
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        sample_mixture(docs_df, model, MixtureConfig({"aa": -1}))
