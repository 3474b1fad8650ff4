"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from itertools import accumulate

import pytest

import corpus_pipeline
from stormledger.llm.queries import read_table
from stormledger.sources.scratch import materialize
from tests.comparing import read_input_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, run_reference_sql


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df.collect()


def test_each_stage_transforms_input_and_full_run_matches_staged_output(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    filtered, deduplicated, decontaminated, sampled, tokenized = iter_stage_outputs(
        spark, docs_df, sample_dir
    )
    assert (
        set(docs_df.collect())
        > set(filtered)
        > set(deduplicated)
        > set(decontaminated)
        > set(sampled)
    )

    retained_ids = {row.doc_id for row in filtered}
    matches_label = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_input_rows(sample_dir, "labels")
    ]
    assert sum(matches_label) >= 0.97 * len(matches_label)
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    contaminated_ids = {
        doc_id
        for doc_id, *_, contaminated in run_reference_sql(
            sample_dir, "benchmark_overlap"
        )
        if contaminated
    }
    assert set(decontaminated) == {
        row for row in deduplicated if row.doc_id not in contaminated_ids
    }
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (decontaminated, sampled)
    )
    assert words_after / words_before == pytest.approx(
        corpus_pipeline.TARGET_MIXTURE.size, abs=0.08
    )

    tokenized.sort()
    assert [row.doc_id for row in tokenized] == sorted(row.doc_id for row in sampled)
    assert [row.start for row in tokenized] == list(
        accumulate((row.n_tokens for row in tokenized[:-1]), initial=0)
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == tokenized


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_stages_preserve_columns_for_edge_case_and_empty_input(spark, tiny_dir, rows):
    docs_df = documents(
        spark,
        rows,
        "row",
        "tail_probability",
        "component_id",
        "contamination",
        "copies",
        "a.b",
    )
    filtered, deduplicated, decontaminated, sampled, tokenized = iter_stage_outputs(
        spark, docs_df, tiny_dir
    )
    assert len(filtered) == len(rows) and set(docs_df.collect()) >= set(
        filtered
    ) >= set(deduplicated) == set(decontaminated) >= set(sampled)
    assert {row.doc_id for row in deduplicated} == (
        {9001, 9004, 9005} if rows else set()
    )
    assert sorted(row.doc_id for row in tokenized) == sorted(
        row.doc_id for row in sampled
    )
