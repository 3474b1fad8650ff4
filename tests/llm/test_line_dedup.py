"""Tests for line deduplication against exact reference counts, including index inserts and deletes."""

import random
from collections import defaultdict

import numpy as np
import pytest

from stormledger.llm.cuckoo import CuckooFilter, FilterFullError
from stormledger.llm.line_dedup import LineIndex, LineDedupRule
from stormledger.llm.queries import repeated_lines
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, run_reference_sql

RULE = LineDedupRule(min_length=6, min_docs=3, n_shards=2)


def reference_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[line].add(doc_id)
    duplicate_lines = (
        line
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= RULE.min_docs and len(line) >= RULE.min_length
    )
    canonical_id_by_line = {
        line: max(doc_ids_by_line[line]) for line in duplicate_lines
    }
    return [
        (
            i,
            "\n".join(
                line
                for line in text.split("\n")
                if canonical_id_by_line.get(line, i) == i
            ),
        )
        for i, text in rows
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "gappy_dir"])
def test_repeated_lines_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = repeated_lines(spark, data_dir).collect()
    assert_same_rows(actual, run_reference_sql(data_dir, "repeated_lines"))
    assert any(row.n_dropped for row in actual)


def test_cuckoo_filter_supports_deletes_without_false_negatives():
    keys = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 60_000)
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(keys[:5000])))
    cuckoo_filter.insert(keys[5000:7000])
    cuckoo_filter.delete(keys[:3000])
    assert cuckoo_filter.contains(keys[3000:7000]).all()
    assert cuckoo_filter.contains(np.r_[keys[:3000], keys[7000:]]).mean() < 5e-4
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(keys[7000:])


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(3)
    lines = [f"line {number}" for number in range(300)]
    rows = [
        (i, "\n".join(["all of them", "short", *rng.choices(lines, k=8)]))
        for i in range(120)
    ]

    def assert_matches_reference(index, indexed_rows):
        deduplicated_df = index.deduplicate(documents(spark, indexed_rows))
        assert_same_rows(
            to_sorted_tuples(deduplicated_df, "doc_id", "text"),
            reference_line_dedup(indexed_rows),
        )

    initial_index = LineIndex.empty(spark, RULE).insert(documents(spark, rows[:20]))
    initial_index.insert(documents(spark, rows[10:])).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_matches_reference(full_index, rows)
    reverted_index = full_index.delete(documents(spark, [*rows[20:], (999, "")]))
    assert_matches_reference(reverted_index, rows[:20])
    assert to_sorted_tuples(reverted_index.counts) == to_sorted_tuples(
        initial_index.counts
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.slots, "<u2"))
        for row in reverted_index.filters.collect()
    )
    assert (
        n_fingerprints
        == initial_index.counts.filter(f"n_docs >= {RULE.min_docs}").count()
    )


def test_key_normalization_thresholds_retention_and_edge_case_rows(spark):
    rows = [
        (1, " Éabcde\r\nfive!\nÉABCDE\ntwo docs"),
        (2, "Éabcde\nfive!\n\néabcde\ntwo docs"),
    ]
    rows.append((3, "Éabcde\nfive!\nÉabcde\n"))
    docs_df = documents(
        spark, [*rows, (None, "Éabcde"), *EDGE_CASE_ROWS], "row", "high", "n_lines"
    )
    deduplicated_df = LineIndex.empty(spark, RULE).insert(docs_df).deduplicate(docs_df)
    assert to_sorted_tuples(
        deduplicated_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (1, "five!\ntwo docs", 4, 2),
        (2, "five!\n\néabcde\ntwo docs", 5, 1),
        (3, rows[2][1], 4, 0),
        (9001, "", 1, 0),
        (9002, "", 1, 0),
        (9003, " \t\n", 2, 0),
        (9004, LONG_TEXT, 40_001, 0),
        *[(9005, "dani koto", 1, 0)] * 2,
        (None, "musen rika", 1, 0),
        (None, "Éabcde", 1, 0),
    ]
    assert set(to_sorted_tuples(deduplicated_df, "row", "high")) == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        LineIndex.empty(spark)
        .insert(empty_df)
        .delete(empty_df)
        .deduplicate(empty_df)
        .collect()
        == []
    )
