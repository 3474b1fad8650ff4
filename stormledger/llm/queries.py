"""Jobs that run the operators on a data directory of ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    element_at,
    length,
    lit,
    lower,
    lpad,
    sha2,
    when,
)

from stormledger.llm.decontamination import find_contamination
from stormledger.llm.embedding_dedup import cluster_embeddings
from stormledger.llm.html_text import extract_main_text
from stormledger.llm.language import fit_language_model, identify_languages
from stormledger.llm.line_dedup import LineIndex
from stormledger.llm.mixing import (
    DomainModel,
    MixtureConfig,
    fit_domain_model,
    fit_sampling_rates,
    predict_domain_posteriors,
)
from stormledger.llm.quality import fit_quality_model, score_quality
from stormledger.llm.simhash import cluster_by_simhash
from stormledger.llm.token_store import (
    read_checksums,
    resolve_tokenizer_path,
    write_tokens,
)
from stormledger.llm.toxicity import fit_toxicity, score_toxicity
from stormledger.sources.scratch import scratch_folder

# Document quality grades, from worst to best.
JUNK, READABLE, CLEAN = 0, 1, 2
MIN_QUALITY_PROBABILITY = 0.5
TOXICITY_THRESHOLD = 0.7
# Target share of training tokens per language.
LANGUAGE_WEIGHTS = {"de": 0.20, "en": 0.45, "es": 0.15, "fr": 0.20}
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Return a predicate that is true for documents in the fold held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Grade low-quality text as ``JUNK``, and high-quality text as ``READABLE`` if toxic or ``CLEAN`` otherwise."""
    passing_grade = when(col("toxic") == 1, READABLE).otherwise(CLEAN)
    return labels.select(
        "doc_id",
        when(col("quality") == 0, JUNK)
        .when(col("quality") == 1, passing_grade)
        .alias("grade"),
    )


def fit_language_domain_model(docs: DataFrame) -> DomainModel:
    """Train a domain classifier using the language labels in ``docs`` as domains."""
    return fit_domain_model(docs, docs.selectExpr("doc_id", "lang AS domain"))


def write_and_summarize_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write the token store, then read back each document's offset, token count and checksum."""
    path = output_dir or scratch_folder(docs.sparkSession, "tokens")
    write_tokens(
        docs, path, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, by_word=True
    )
    return read_checksums(docs.sparkSession, path)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that match the target language mix while preserving corpus size."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_domain_model(docs)
    rates_df = fit_sampling_rates(
        predict_domain_posteriors(docs, model),
        model.domains,
        MixtureConfig(LANGUAGE_WEIGHTS),
    )
    top_domain_index = array_position("posteriors", array_max("posteriors")).cast("int")
    return rates_df.withColumn(
        "domain", element_at(lit(model.domains), top_domain_index)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's same-label matches at cosine similarity >= 0.98, and the resulting cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of grading above ``JUNK``, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs,
        fit_quality_model(
            docs, labels_to_grades(read_table(spark, data_dir, "labels"))
        ),
        READABLE,
    )
    passes_filter = col("tail_probability") >= MIN_QUALITY_PROBABILITY
    return scored_df.select(
        "doc_id", "expected_grade", "tail_probability", passes_filter.alias("kept")
    )


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and return per-document summaries from the written files."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), output_dir
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and the SHA-256 of its remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = LineIndex.empty(spark).insert(docs).deduplicate(docs)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs, docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster at Hamming distance <= 4."""
    clusters_df = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
