"""Tests for shared helpers: text chunking, the word cache, training data sampling and bucket tiling."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc

from stormledger.llm.buckets import tile_buckets
from stormledger.llm.texts import WordCache, iter_text_chunks, apply_text_udf
from stormledger.llm.training import sample_labelled_docs
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import documents, generate_multilingual_corpus


def test_chunking_does_not_split_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "", "", "d"])
    assert [chunk.to_pylist() for chunk in iter_text_chunks(texts, 4, 3)] == [
        ["aa", "bb"],
        ["c" * 9],
        ["", "", ""],
        ["d"],
    ]


def test_text_udf_replaces_invalid_utf8(spark):
    # The bytes are deliberately invalid.
    malformed = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        malformed.select(apply_text_udf(lambda texts: texts, "string")).first()[0]
        == "a�b"
    )


def test_word_cache_avoids_recomputation_and_is_correct_after_eviction():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_upper(words),
        max_bytes=40,
    )
    for text in ("a b a", "b c", "d e f g h i j k l", "l a"):
        assert cache(pa.array(text.split())).to_pylist() == text.upper().split()
    assert cache_misses == list("abcdefghijkll")


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = documents(
        spark, generate_multilingual_corpus({"aa": 80, "bb": 19, "cc": 1}, 1000)
    )
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = to_sorted_tuples(sample_labelled_docs(docs, labels, 200, balanced=True))
    label_counts = Counter(label for _, label, _ in sample)
    assert (
        label_counts.total() == 200
        and label_counts["cc"] == docs.filter("lang = 'cc'").count()
        and label_counts["bb"] > 70
    )
    assert (
        to_sorted_tuples(
            sample_labelled_docs(docs.repartition(3), labels, 200, balanced=True)
        )
        == sample
    )


def test_oversized_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    rows = tile_buckets(
        spark.range(200).selectExpr("id", "0 AS key"), ["key"], "id", capacity=20
    ).collect()
    tiles = [
        [row for row in rows if row.tile == tile] for tile in {row.tile for row in rows}
    ]
    pairs = [
        sorted((a.id, b.id))
        for tile in tiles
        for a, b in combinations(tile, 2)
        if a.side + b.side == 0
    ]
    assert (
        sorted(pairs) == list(map(list, combinations(range(200), 2)))
        and max(map(len, tiles)) < 70
    )
