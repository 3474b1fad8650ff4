"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random
from unittest.mock import patch

import pytest

from stormledger.llm import decontamination
from stormledger.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from stormledger.llm.queries import benchmark_overlap
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, run_reference_sql

ITEM_SCHEMA = "item_id long, text string"


def collect_contamination(df):
    return to_sorted_tuples(
        df.select("doc_id", "contamination.*"), "doc_id", "n_words", "n_hit", "item_ids"
    )


def reference_contamination(text, items, ngram_size):
    words = text.split()
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        size = min(ngram_size, len(item_text.split()))
        for start in range(len(words) - size + 1):
            if f" {' '.join(words[start : start + size])} " in f" {item_text} ":
                matched_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("folder", ["sample_dir", "gappy_dir"])
def test_job_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = benchmark_overlap(spark, data_dir).collect()
    assert_same_rows(actual, run_reference_sql(data_dir, "benchmark_overlap"))
    assert any(row.contaminated for row in actual)


@pytest.mark.parametrize(
    "trouble", ["none", "several broadcasts", "all hashes collide"]
)
def test_matches_brute_force_on_random_texts(spark, trouble):
    rng = random.Random(5)
    items = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(3, 9)))) for i in range(5, 17)
    ]
    rows = [
        (i, " ".join(rng.choices("abcdef", k=rng.randint(0, 90)))) for i in range(200)
    ]
    hash_fn = (
        (lambda state, _: state)
        if trouble == "all hashes collide"
        else decontamination.extend_hash
    )
    with patch.object(decontamination, "extend_hash", hash_fn):
        broadcast_limit = 60 if trouble == "several broadcasts" else 1000
        actual = find_contamination(
            documents(spark, rows),
            spark.createDataFrame(items, ITEM_SCHEMA),
            4,
            broadcast_limit,
        )
    assert_same_rows(
        collect_contamination(actual),
        [(i, *reference_contamination(text, items, 4)) for i, text in rows],
    )


def test_detection_and_both_removal_modes_handle_edge_cases(spark):
    items = [
        (10, "Où est-ce?"),
        (10, "Où est-ce?"),
        (9, "où  EST ce"),
        (None, "nameless one"),
        (1, None),
        (2, "?!"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "¡é! OÙ est ce; Où est_ce, where? oÙ, où est ce."),
        (2, "où est"),
        (3, "ce nameless, ONE"),
    ]
    docs = documents(
        spark, [*rows, (4, LONG_TEXT + "où est ce")], "contamination", "row", "spans"
    )
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    assert collect_contamination(find_contamination(docs, benchmark))[:7] == [
        (1, 12, 6, ["10", "9"]),
        (2, 2, 0, []),
        (3, 3, 2, []),
        (4, 200_003, 3, ["10", "9"]),
        *[(doc_id, 0, 0, []) for doc_id in (9001, 9002, 9003)],
    ]
    assert to_sorted_tuples(drop_contaminated(docs, benchmark)) == to_sorted_tuples(
        docs.filter("nvl(doc_id, 0) NOT IN (1, 3, 4)")
    )
    cleaned_rows = [
        *EDGE_CASE_ROWS,
        (1, "¡é! OÙ est ce; , where? oÙ, ."),
        (2, "où est"),
        (3, "ce "),
        (4, LONG_TEXT),
    ]
    assert to_sorted_tuples(
        remove_contaminated_spans(docs, benchmark)
    ) == to_sorted_tuples(documents(spark, cleaned_rows, "a", "b", "c"))


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert collect_contamination(find_contamination(docs, benchmark.limit(0))) == [
        (1, 2, 0, [])
    ]
    assert drop_contaminated(documents(spark, []), benchmark).collect() == []
