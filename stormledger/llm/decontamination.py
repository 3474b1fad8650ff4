"""Detect and remove benchmark passages in training text using a broadcast hash set of their n-grams.

A word is a sequence of digits, a-z and non-ASCII characters, after lowercasing A-Z. A window is an n-gram of
``window_words`` words from a benchmark item, or the whole item if it is shorter. Each task hashes every window
of its documents, probes the hash set, and verifies each candidate word by word, so hash collisions cannot
cause false matches. The corpus is never shuffled.
"""

import string
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    col,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    zip_with,
)

from stormledger.llm.grams import extend_hash
from stormledger.llm.texts import (
    as_bytes,
    apply_text_udf,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
)
from stormledger.operators.ordering import running_aggregate
from stormledger.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SPAN_FIELDS = ["first_word", "end_word", "first_byte", "end_byte"]
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_CONTAMINATION_SCHEMA = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add or replace the ``contamination`` struct column, given a benchmark with ``item_id`` and ``text`` columns.

    The struct contains:

    - ``n_words``: the document's word count.
    - ``spans``: the maximal runs of words covered by matching windows, as half-open word and UTF-8 byte ranges.
    - ``item_ids``: the distinct IDs of the matched items, sorted as strings.
    - ``n_hit``: the number of words in the spans.

    Texts are never truncated, and null or empty texts have zero words. Items with a null ID still match but are
    omitted from ``item_ids``, and duplicate items count once. Duplicate documents are preserved, empty input
    gives empty output, an empty benchmark matches nothing, and other columns pass through.

    Each broadcast index is built from at most ``broadcast_bytes`` of benchmark text plus one item. A larger
    benchmark is split into chunks and the documents are scanned once per chunk, with the same result.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    empty_result = struct(lit(0), array(), array()).cast(
        f"struct<{_CONTAMINATION_SCHEMA}>"
    )
    result_df = docs.withColumn("contamination", empty_result)
    for index, items in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        result_df = materialize(result_df) if index else result_df
        result_pair = struct(
            col("contamination").alias("old"),
            _build_contamination_column(items, window_words).alias("new"),
        )
        result_df = result_df.withColumn("contamination", result_pair).withColumn(
            "contamination", _merge_contamination(col("contamination"))
        )
    n_hit = aggregate(
        "contamination.spans",
        lit(0).cast("long"),
        lambda acc, s: acc + s.end_word - s.first_word,
    )
    return result_df.withColumn(
        "contamination", col("contamination").withField("n_hit", n_hit)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows that contain any benchmark window, leaving the remaining rows unchanged."""
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window_words
    )
    return annotated_df.filter("contamination.n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows, the text outside the spans, and nulls."""
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window_words
    )
    encoded_df = annotated_df.select(
        "row", "contamination.spans", sanitize_text().cast("binary").alias("utf8")
    )
    starts = concat(array(lit(0)), "spans.end_byte")
    ends = concat("spans.first_byte", array(length("utf8")))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring("utf8", start + 1, end - start).cast("string"),
    )
    clean_text = when(F.size("spans") > 0, array_join(segments, "")).otherwise(
        col("row.text")
    )
    return encoded_df.select(
        col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Split the distinct benchmark items into one or more chunks by cumulative byte size."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    size = octet_length(concat_ws(" ", "item_id", "text")).cast("long")
    offsets_df = running_aggregate(
        items.withColumn("end", size), [], ["item_id", "text"], "end", F.sum
    )
    chunked_df = materialize(
        offsets_df.select(
            "item_id", "text", floor((col("end") - size) / max_bytes).alias("portion")
        )
    )
    chunk_ids = sorted(
        row.portion for row in chunked_df.select("portion").distinct().collect()
    )
    return (
        chunked_df.filter(col("portion") == chunk_id) for chunk_id in chunk_ids or [0]
    )


def _build_contamination_column(items: DataFrame, window_words: int) -> Column:
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(items.toArrow(), window_words)
    )
    return apply_text_udf(
        lambda texts: _scan(texts, **broadcast_index.value),
        _CONTAMINATION_SCHEMA,
        max_rows=4096,
    )


def _merge_contamination(result_pair: Column) -> Column:
    """Merge the ``old`` and ``new`` contamination results. The spans within each must be sorted and disjoint."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_span = last.withField("end_word", span.end_word).withField(
            "end_byte", span.end_byte
        )
        return (
            when(span.end_word <= last.end_word, acc)
            .when(
                span.first_word <= last.end_word,
                array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span),
            )
            .otherwise(array_append(acc, span))
        )

    old, new = result_pair["old"], result_pair["new"]
    merged_spans = aggregate(
        sort_array(concat(old.spans, new.spans)),
        array().cast(_SPANS_SCHEMA),
        merge_span,
    )
    return struct(
        new.n_words.alias("n_words"),
        when(F.size(old.spans) == 0, new.spans).otherwise(merged_spans).alias("spans"),
        sort_array(array_union(old.item_ids, new.item_ids)).alias("item_ids"),
    )


def _build_ngrams(word_ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return np.column_stack([word_ids[starts + offset] for offset in range(width)])


def _encode_words(
    texts: list[list[bytes]], vocabulary: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's vocabulary ID (0 if unknown), text index, and count of words left in its text (inclusive)."""
    lengths = np.array([len(words) for words in texts], np.int64)
    word_ids = np.fromiter(
        map(vocabulary.get, chain.from_iterable(texts), repeat(0)),
        np.uint32,
        lengths.sum(),
    )
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    return (
        word_ids,
        text_indices,
        np.cumsum(lengths)[text_indices] - np.arange(len(word_ids)),
    )


def _build_benchmark_index(items: pa.Table, window_words: int) -> dict:
    """Build the benchmark vocabulary and one hash set per window width, as plain values for broadcasting."""
    texts = [
        text.translate(_NORMALISATION_TABLE).split() for text in as_bytes(items["text"])
    ]
    vocabulary = {
        word: word_id
        for word_id, word in enumerate(
            dict.fromkeys(chain.from_iterable(texts)), start=1
        )
    }
    word_ids, item_indices, remaining_words = _encode_words(texts, vocabulary)
    widths = np.minimum(np.bincount(item_indices), window_words)[item_indices]
    sets = {}
    for width in np.unique(widths).tolist():
        starts = np.flatnonzero((widths == width) & (remaining_words >= width))
        sets[width] = _build_hash_set(
            _build_ngrams(word_ids, starts, width), item_indices[starts]
        )
    return {
        "vocabulary": vocabulary,
        "sets": sets,
        "item_ids": items["item_id"].to_pylist(),
    }


def _build_hash_set(windows: np.ndarray, items: np.ndarray) -> dict:
    """Build a chained hash set of distinct windows, bucketed by top hash bits, with the items containing each."""
    unique_windows, window_ids = np.unique(windows, axis=0, return_inverse=True)
    hashes = np.zeros(len(unique_windows), np.uint32)
    for column in unique_windows.T:
        hashes = extend_hash(hashes, column)
    bits = len(unique_windows).bit_length() + 2
    slots = hashes >> (32 - bits)
    return {
        "windows": unique_windows,
        "hashes": hashes,
        "shift": 32 - bits,
        "chains": np.argsort(slots).astype(np.int32),
        "chain_offsets": lengths_to_offsets(
            np.bincount(slots, minlength=1 << bits)
        ).astype(np.int32),
        "items": items[np.argsort(window_ids)].astype(np.int32),
        "item_offsets": lengths_to_offsets(np.bincount(window_ids)).astype(np.int32),
    }


def _gather_list_values(
    keys: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists selected by ``keys`` into two parallel arrays: positions in ``keys`` and list values."""
    lengths = offsets[keys + 1] - offsets[keys]
    return (
        np.repeat(np.arange(len(keys)), lengths),
        values[concat_ranges(offsets[keys], lengths)],
    )


def _scan(
    texts: pa.Array, vocabulary: dict[bytes, int], sets: dict[int, dict], item_ids: list
) -> pa.Array:
    normalised_texts = [
        text.translate(_NORMALISATION_TABLE) for text in as_bytes(texts)
    ]
    word_ids, doc_indices, remaining_words = _encode_words(
        [text.split() for text in normalised_texts], vocabulary
    )
    match_mask = np.zeros(len(word_ids), bool)
    hashes = np.zeros(len(word_ids), np.uint32)
    items_by_doc = [set() for _ in normalised_texts]
    for width in range(1, min(max(sets, default=0), len(word_ids)) + 1):
        hashes = extend_hash(hashes[: len(word_ids) - width + 1], word_ids[width - 1 :])
        if (hash_set := sets.get(width)) is None:
            continue
        starts, window_ids = _gather_list_values(
            hashes >> hash_set["shift"], hash_set["chain_offsets"], hash_set["chains"]
        )
        is_candidate = (hashes[starts] == hash_set["hashes"][window_ids]) & (
            remaining_words[starts] >= width
        )
        starts = starts[is_candidate]
        window_ids = window_ids[is_candidate]
        is_match = (
            _build_ngrams(word_ids, starts, width) == hash_set["windows"][window_ids]
        ).all(axis=1)
        match_mask[starts[is_match, None] + np.arange(width)] = True
        matched_docs, window_ids = np.divmod(
            np.unique(doc_indices[starts[is_match]] << 32 | window_ids[is_match]),
            1 << 32,
        )
        offsets = hash_set["item_offsets"]
        for doc_index, start, end in zip(
            matched_docs.tolist(),
            offsets[window_ids].tolist(),
            offsets[window_ids + 1].tolist(),
        ):
            items_by_doc[doc_index].update(hash_set["items"][start:end].tolist())

    n_words = np.bincount(doc_indices, minlength=len(normalised_texts))
    doc_masks = np.split(match_mask, np.cumsum(n_words)[:-1])
    spans = [
        _find_matched_spans(text, mask) if items else []
        for text, mask, items in zip(
            normalised_texts, doc_masks, items_by_doc, strict=True
        )
    ]
    matched_item_ids = [
        list({item_ids[item] for item in items} - {None}) for items in items_by_doc
    ]
    span_type = pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
    columns = [
        pa.array(n_words),
        pa.array(spans, span_type),
        pa.array(matched_item_ids, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _find_matched_spans(normalised_text: bytes, match_mask: np.ndarray) -> list[tuple]:
    starts, ends = _find_true_runs(match_mask)
    word_starts, word_ends = _find_true_runs(
        np.frombuffer(normalised_text, np.uint8) != ord(" ")
    )
    return list(
        zip(starts, ends, word_starts[starts], word_ends[ends - 1], strict=True)
    )
