"""Corpus pipeline: quality filtering, near-deduplication, decontamination, language mixing and tokenization.

Every stage takes the session, the previous stage's output, and the data directory. All but the last return
a subset of their input rows, unchanged. Null text is treated as empty, and an empty input produces an empty
output. See each operator's docstring for how it handles duplicate rows and missing ids.
"""

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm import queries
from stormledger.llm.decontamination import drop_contaminated
from stormledger.llm.mixing import MixtureConfig, sample_mixture
from stormledger.llm.quality import fit_quality_model, filter_by_quality
from stormledger.llm.simhash import drop_near_duplicates
from stormledger.sources.scratch import materialize

# Sample half of the tokens so that the rarest language can reach its target share without oversampling.
TARGET_MIXTURE = MixtureConfig(queries.LANGUAGE_WEIGHTS, size=0.5, max_rate=1.0)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that meet the quality probability threshold, or all documents if none is labeled."""
    model = fit_quality_model(
        docs, queries.labels_to_grades(queries.read_table(spark, data_dir, "labels"))
    )
    return filter_by_quality(
        docs, model, queries.READABLE, queries.MIN_QUALITY_PROBABILITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that the expected token count per language matches ``TARGET_MIXTURE``."""
    return sample_mixture(docs, queries.fit_language_domain_model(docs), TARGET_MIXTURE)


def store_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store to ``output_dir`` (default: a new scratch directory) and return its document listing."""
    return queries.write_and_summarize_tokens(docs, output_dir)


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (_, output_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(output_stage(spark, docs, sf_dir, output_dir))
