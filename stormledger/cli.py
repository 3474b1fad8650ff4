"""Command-line interface. See ``python -m stormledger --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stormledger.errors import Refusal
from stormledger.ingest.baseline import BaselineExtract
from stormledger.ingest.confirmed import raw_confirmed
from stormledger.ingest.landed import parse_confirmed_records
from stormledger.jobs import discover_jobs
from stormledger.plans.daily import refresh
from stormledger.plans.downloads import Downloads, publish_downloads
from stormledger.plans.landing import land
from stormledger.publishing.audit import validate_site
from stormledger.session import build_session
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.csv_files import FolderFiles
from stormledger.sources.inputs import Feeds, read_input, read_inputs
from stormledger.warehouse.intensity import build_default_ratings
from stormledger.warehouse.seeds import RatingSeed, apply_seed, write_seed
from stormledger.warehouse.store import Warehouse


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
    )


def _build_downloads(spark: SparkSession, args: argparse.Namespace) -> Downloads:
    reports = (
        FolderFiles.at(spark, args.reports) if args.reports else FolderFiles(spark, [])
    )
    ratings = (
        RatingSeed(spark, args.ratings).sound_dimension() if args.ratings else None
    )
    return Downloads(FolderFiles.at(spark, args.input), reports, ratings)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest downloaded CSV files into a data directory, skipping files that have already landed."""
    confirmed, reports, ratings = _build_downloads(spark, args)
    print(
        f"landed {land(spark, confirmed, reports, args.output, _build_settings(args), ratings)} files in {args.output}"
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all tables, run data quality checks, and publish the site if they pass."""
    feeds = Feeds.read(spark, args.input)
    extract = args.baseline and BaselineExtract(spark, args.baseline)
    result = refresh(
        feeds,
        Warehouse(spark, args.output),
        _build_settings(args),
        strict=not args.allow_gaps,
        extract=extract,
    )
    if result.held_back:
        raise Refusal(f"the tables were rebuilt, but not published: {result.held_back}")
    print(f"published {result.site.live().path}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the daily downloads, quarantine invalid events, and publish and audit the valid ones."""
    events = publish_downloads(
        spark,
        _build_downloads(spark, args),
        args.output,
        args.site,
        _build_settings(args),
    )
    print(
        f"published {events.sound().count()} events and held back {events.held().count()}"
    )


def _baseline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the historical extract, or append years to it."""
    extract = BaselineExtract(spark, args.output)
    write = extract.append if args.append else extract.build
    listing, details = read_inputs(spark, args.input, "bulk_files", "storm_details")
    write(
        listing,
        details,
        args.first_year,
        args.last_year,
        _build_settings(args),
        strict=not args.allow_gaps,
    )
    print(f"the extract holds {extract.manifest()['eventCount']} events")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a CSV file or a directory of CSV files into the warehouse's raw confirmed table."""
    table = Warehouse(spark, args.output).raw_confirmed
    write = table.append if args.append else table.replace
    write(
        raw_confirmed(
            parse_confirmed_records(FolderFiles.at(spark, args.input)),
            _build_settings(args),
        )
    )
    print(f"the raw confirmed table holds {table.read().count()} rows")


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the default ratings to an editable CSV seed file."""
    write_seed(build_default_ratings(spark), args.output)
    print(f"wrote the ratings to {args.output}")


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rating dimension from a CSV seed file and restate the stored events against it."""
    events = read_input(spark, args.input, "stored_events")
    restated_events = apply_seed(
        Warehouse(spark, args.output), events, args.seed, strict=not args.allow_faults
    )
    print(f"the seed changed {restated_events.filter('is_changed').count()} events")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a published site directory from a consumer's perspective."""
    validate_site(spark, args.input, args.shard_budget)
    print("the release is sound")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job by name, and show or save its result."""
    job = discover_jobs()[args.job]
    available_kwargs = {"settings": _build_settings(args), "output_dir": args.output}
    result = job(
        spark,
        args.input,
        **{
            name: available_kwargs[name]
            for name in inspect.signature(job).parameters
            if name in available_kwargs
        },
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _byte_limit(text: str) -> int | None:
    return int(text) or None


def _utc_clock(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).isoformat(timespec="seconds")
    argument_specs = {
        "job": {
            "choices": discover_jobs(),
            "metavar": "job",
            "help": "a name from the jobs command",
        },
        "input": {"help": "the folder to read"},
        "output": {"help": "the folder to write to"},
        "site": {"help": "the folder that consumers read"},
        "seed": {"help": "a CSV file of ratings"},
        "--output": {
            "help": "where the job stores its tables or files (default: new scratch space)"
        },
        "--clock": {
            "type": _utc_clock,
            "default": now,
            "help": "the run's time, ISO 8601 (default: now)",
        },
        "--reports": {
            "help": "the folder of report files, whose names sort in their order of arrival"
        },
        "--ratings": {"help": "a CSV file of ratings to use from now on"},
        "--confirmed-url": {
            "default": DEFAULTS.confirmed_url,
            "help": "the address stamped on confirmed events",
        },
        "--reports-url": {
            "default": DEFAULTS.reports_url,
            "help": "the address stamped on reports",
        },
        "--listing-url": {
            "help": "where the confirmed files are listed, for manifests (default: --confirmed-url)"
        },
        "--report-start": {
            "type": _utc_clock,
            "help": "take reports after this time (default: the confirmed cutoff)",
        },
        "--report-end": {
            "type": _utc_clock,
            "help": "take reports up to this time (default: the clock)",
        },
        "--allow-faults": {
            "action": "store_true",
            "help": "go on although the seed fails its tests",
        },
        "--baseline": {
            "help": "an extract written by the baseline command, to take its years from"
        },
        "--allow-gaps": {
            "action": "store_true",
            "help": "go on although a past year has no file",
        },
        "--append": {
            "action": "store_true",
            "help": "add to what is stored instead of replacing it",
        },
        "--first-year": {"type": int, "default": DEFAULTS.first_year},
        "--last-year": {"type": int, "default": DEFAULTS.last_baseline_year},
        "--shard-budget": {
            "type": _byte_limit,
            "default": DEFAULTS.shard_budget,
            "help": "bytes per year document; 0 for no limit",
        },
        "--save": {"help": "write the whole result as Parquet to this new folder"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    }
    run_options = ("--clock", "--confirmed-url", "--reports-url", "--listing-url")
    download_options = ("--reports", "--ratings")
    window_options = ("--report-start", "--report-end")
    commands = {
        _land: ("input", "output", *run_options, *download_options),
        _refresh: (
            "input",
            "output",
            *run_options,
            *window_options,
            "--baseline",
            "--allow-gaps",
            "--shard-budget",
        ),
        _publish: (
            "input",
            "output",
            "site",
            *run_options,
            *download_options,
            *window_options,
            "--shard-budget",
        ),
        _baseline: (
            "input",
            "output",
            *run_options,
            "--allow-gaps",
            "--append",
            "--first-year",
            "--last-year",
        ),
        _load: ("input", "output", "--clock", "--confirmed-url", "--append"),
        _seed: ("output",),
        _restate: ("seed", "input", "output", "--allow-faults"),
        _audit: ("input", "--shard-budget"),
        _run: (
            "job",
            "input",
            "--output",
            *run_options,
            *window_options,
            "--save",
            "--rows",
        ),
    }
    parser = argparse.ArgumentParser(
        prog="stormledger", description="Tornado event analytics on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the submitted master",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that run accepts.").set_defaults(
        action=None
    )
    for handler, argument_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(action=handler)
        for name in argument_names:
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a job rejected its input or a check failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in discover_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        args.action(spark or build_session(args.cores), args)
    except Refusal as error:
        print(error, file=sys.stderr)
        return 1
    return 0
