"""Round-trip tests comparing token store contents with direct tokenizer output."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormledger.llm.grammar import compress
from stormledger.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, token_checksums
from stormledger.llm.token_store import (
    pack,
    read_documents,
    read_range,
    resolve_tokenizer_path,
    unpack,
    write_tokens,
)
from stormledger.llm.tokenizing import build_text_encoder
from tests.comparing import assert_same_rows, read_input_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_multilingual_corpus

# Whitespace variants, punctuation, letters with special case mappings, combining characters, and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85\xa0\u2000.,!'<|>=1sSÉİΣß\u0301\u0338\u1100\u1161\u0958😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "Word"]) | st.text(max_size=2), max_size=25
).map("".join)
PHRASES = st.lists(st.sampled_from([0, 1, 2, 65_535, 70_000]), max_size=5)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def by_word(tokenizer):
    return build_text_encoder(tokenizer.to_str(), by_word=True)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_by_word_encoding_matches_full_text_encoding(tokenizer, by_word, texts):
    assert by_word(pa.array(texts)).to_pylist() == [
        reference_token_ids(tokenizer, text)[:-1] for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(PHRASES, st.integers(1, 30))), st.data())
def test_grammar_compression_round_trips_any_range(runs, data):
    token_ids = [token for phrase, n_repeats in runs for token in phrase * n_repeats]
    grammar = compress(np.array(token_ids))
    start, stop = (data.draw(st.integers(0, len(token_ids) + 1)) for _ in range(2))
    assert (
        grammar.decode().tolist() == token_ids
        and grammar.decode(start, stop).tolist() == token_ids[start:stop]
    )
    assert unpack(pack(grammar.sequence)).tolist() == grammar.sequence.tolist()


def test_compresses_repeated_sequences_and_long_runs():
    grammar = compress(np.r_[np.tile(np.arange(500), 40), np.zeros(10_000, int)])
    assert (
        len(grammar.sequence) < 60
        and len(grammar.rules) < 600
        and grammar.lengths.max() >= 500
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "gappy_dir"])
def test_token_checksums_matches_reference_tokenizer(
    spark, request, tmp_path, tokenizer, folder
):
    data_dir = request.getfixturevalue(folder)
    encoded = sorted(
        (row["doc_id"], reference_token_ids(tokenizer, row["text"]))
        for row in read_input_rows(data_dir, "documents")
    )
    offsets = list(accumulate((len(ids) for _, ids in encoded), initial=0))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, offsets)
    ]
    assert_same_rows(
        token_checksums(spark, data_dir, str(tmp_path / "store")).collect(), expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * offsets[-1]
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_and_support_range_reads(spark, tmp_path, name):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_multilingual_corpus({"aa": 1, "cc": 1}, 200)[::-1],
    ]
    path = str(tmp_path / "store")
    docs_df = documents(spark, rows, "part", "start")
    write_tokens(
        docs_df,
        path,
        resolve_tokenizer_path(name),
        EOS_TOKEN_ID,
        by_word=name == TOKENIZER_FILE,
        shard_ids=2000,
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    expected = [
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text, _ in sorted_rows
    ]
    stored_rows = sorted(
        read_documents(spark, path).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in stored_rows] == expected

    token_stream = list(chain.from_iterable(ids for _, ids in expected))
    for start, stop in (
        (0, 1),
        (1234, 15_000),
        (len(token_stream) - 50_000, len(token_stream) + 9),
        (70, 70),
    ):
        chunks = sorted(read_range(spark, path, start, stop).collect())
        assert (
            list(chain.from_iterable(chunk.ids for chunk in chunks))
            == token_stream[start:stop]
        )


def test_by_word_rejects_whitespace_preserving_tokenizer_and_empty_input_writes_empty_store(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="by word"):
        write_tokens(
            documents(spark, []),
            str(tmp_path),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            EOS_TOKEN_ID,
            by_word=True,
        )
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
