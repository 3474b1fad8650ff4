"""Command-line interface for the corpus jobs. See ``python -m stormledger.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stormledger.llm import queries
from stormledger.session import build_session

JOBS = (
    queries.page_texts,
    queries.language_predictions,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.repeated_lines,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_overlap,
    queries.mixing_rates,
    queries.token_checksums,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stormledger.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the submitted master",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("input", help="the data folder")
        job_parser.add_argument(
            "output", help="a new folder for the result, as Parquet"
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "store", help="a new folder for the files that the job writes"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result as Parquet. Fails if the output directory already exists."""
    args = _build_parser().parse_args(argv)
    options = {"output_dir": args.store} if "store" in args else {}
    args.job(spark or build_session(args.cores), args.input, **options).write.parquet(
        args.output
    )
