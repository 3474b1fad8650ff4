"""Tests for language identification, evaluated by held-out accuracy."""

import zlib

import pyarrow as pa

from stormledger.llm.language import fit_language_model, identify_languages, presence
from stormledger.llm.queries import language_predictions, read_table
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_multilingual_corpus


def test_bitmap_dot_products_count_shared_ngrams():
    def char_ngrams(text):
        padded = f"   {text.lower()}   "
        return {
            padded[start : start + n]
            for start in range(len(text) + 3)
            for n in range(1, 5)
        }

    texts = ["Banana", "", "an Ananas", "живо"]
    bitmaps = presence(pa.array(texts)).astype(int)
    assert (bitmaps @ bitmaps.T).tolist() == [
        [len(char_ngrams(a) & char_ngrams(b)) for b in texts] for a in texts
    ]


def test_identifies_rare_language_and_marks_text_without_letters_undetermined(spark):
    train_df = documents(
        spark,
        generate_multilingual_corpus({"aa": 90, "bb": 9, "cc": 1}, 600)
        + EDGE_CASE_ROWS,
    )
    model = fit_language_model(train_df, train_df, max_rows=60, n_landmarks=30)
    held_out_df = documents(
        spark,
        generate_multilingual_corpus({"aa": 1, "bb": 1, "cc": 1}, 90, seed=1),
        "score",
        "lang_pred",
    )
    assert (
        identify_languages(held_out_df, model)
        .filter("lang_pred = lang AND score BETWEEN 0.5 AND 1")
        .count()
        == 90
    )

    edge_case_df = documents(
        spark,
        [
            (1, "12 + 3 = ½ 🌪"),
            (2, "1 " * 100_000 + "schung verlich eiach"),
            *EDGE_CASE_ROWS,
        ],
    )
    predictions = to_sorted_tuples(
        identify_languages(edge_case_df, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions] == [
        "und",
        "bb",
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "aa",
        "aa",
    ]
    assert all((lang == "und") == (score == 0) for _, lang, score in predictions)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df, empty_df)
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "kari")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert identify_languages(empty_df, model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    rows = (
        language_predictions(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
