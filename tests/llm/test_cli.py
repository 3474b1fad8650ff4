"""Tests for the corpus job CLI."""

import pytest
from pyspark.errors import AnalysisException

from stormledger.llm.cli import main
from stormledger.llm.token_store import read_checksums
from tests.comparing import assert_same_rows, read_input_rows
from tests.llm.corpora import run_reference_sql


def test_job_writes_output_and_refuses_to_overwrite(spark, tiny_dir, tmp_path):
    argv = ["benchmark_overlap", tiny_dir, f"{tmp_path}/overlap"]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv, spark)
    assert_same_rows(
        spark.read.parquet(argv[-1]).collect(),
        run_reference_sql(tiny_dir, "benchmark_overlap"),
    )


def test_writes_token_store_to_given_directory(spark, tiny_dir, tmp_path):
    main(
        ["token_checksums", tiny_dir, f"{tmp_path}/listing", f"{tmp_path}/tokens"],
        spark,
    )
    checksums = spark.read.parquet(f"{tmp_path}/listing").collect()
    assert len(checksums) == len(read_input_rows(tiny_dir, "documents"))
    assert_same_rows(checksums, read_checksums(spark, f"{tmp_path}/tokens").collect())
