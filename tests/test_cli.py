"""Tests for the CLI commands and their exit codes."""

import gzip
import json

import pytest

from stormledger.cli import main
from stormledger.ingest.baseline import BaselineExtract
from stormledger.warehouse.store import Warehouse
from tests.builders import detail, event, file_name, report, write_inputs
from tests.comparing import to_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main(list(map(str, args)), spark)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def data_dir(tmp_path):
    return write_inputs(
        tmp_path / "data", storm_details=[detail()], storm_reports=[report()]
    )


def test_refresh_then_audit(run, data_dir, tmp_path):
    refresh_args = (
        "refresh",
        data_dir,
        tmp_path / "out",
        "--clock",
        "2027-01-04T18:00-06:00",
    )
    exit_code, output = run(*refresh_args)
    assert exit_code == 1 and "no source file for 1950" in output
    exit_code, output = run(*refresh_args, "--allow-gaps")
    assert exit_code == 0
    release_dir = tmp_path / "out" / "site"
    assert output.split()[-1].endswith(str(release_dir))
    assert run("audit", release_dir) == (0, "the release is sound\n")
    exit_code, output = run("audit", release_dir, "--shard-budget", 100)
    assert exit_code == 1 and "oversized" in output


def test_refresh_combines_new_downloads_with_baseline_extract(spark, run, tmp_path):
    def write_gzip_file(folder, name, text):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_bytes(gzip.compress(text.encode()))

    header = "EVENT_ID,EVENT_TYPE,STATE,BEGIN_DATE_TIME,TOR_F_SCALE\n"
    write_gzip_file(
        "old", file_name(1974), header + "1,Tornado,ALABAMA,03-APR-74 20:50:00,F5\n"
    )
    write_gzip_file(
        "new", file_name(2026), header + "2,Tornado,KANSAS,01-JUN-26 18:00:00,EF5\n"
    )
    write_gzip_file(
        "reports",
        "1.csv.gz",
        "VALID,TYPETEXT,STATE,SOURCE\n202607010000,TORNADO,AL,first\n",
    )
    write_gzip_file(
        "reports",
        "2.csv.gz",
        "SOURCE,STATE,TYPETEXT,VALID\nsecond,AL,TORNADO,202607010000\n",
    )
    for command, *folders_and_options in (
        ("land", "old", "old data"),
        ("baseline", "old data", "extract", "--allow-gaps"),
        ("land", "new", "new data", "--reports", "reports"),
        ("refresh", "new data", "out", "--baseline", "extract", "--allow-gaps"),
    ):
        args = (
            arg if arg.startswith("--") else tmp_path / arg
            for arg in folders_and_options
        )
        assert run(command, *args, "--clock", "2027-01-05")[0] == 0
    events_df = Warehouse(spark, str(tmp_path / "out")).fct_events.read()
    assert to_sorted_tuples(
        events_df,
        "rating_code",
        "wind_estimate_low_mph",
        "wind_estimate_high_mph",
        "source_attribution",
    ) == [
        ("EF5", 201, None, None),
        ("F5", 260, 318, None),
        (None, None, None, "second"),
    ]


def test_refresh_and_publish_apply_custom_ratings_source_urls_and_report_window(
    run, tmp_path
):
    assert run("seed", tmp_path / "seed")[0] == 0
    (default_seed_path,) = (tmp_path / "seed").glob("*.csv")
    (tmp_path / "edited.csv").write_text(
        default_seed_path.read_text().replace('"86"', '"87"')
    )
    yearly_dir = tmp_path / "yearly"
    daily_dir = tmp_path / "daily"
    yearly_dir.mkdir()
    daily_dir.mkdir()
    events_csv = "EVENT_ID,EVENT_TYPE,STATE,BEGIN_DATE_TIME,TOR_F_SCALE\n1,Tornado,AL,01-JUN-26 18:00:00,EF1\n"
    (yearly_dir / file_name(2026)).write_bytes(gzip.compress(events_csv.encode()))
    input_args = ("--reports", daily_dir, "--ratings", tmp_path / "edited.csv")
    for day, months, new_file_count in ((1, ("07", "08"), 2), (2, ("09", "10"), 1)):
        lines = [
            "VALID,TYPETEXT,STATE",
            *(f"2026{month}010000,TORNADO,AL" for month in months),
        ]
        (daily_dir / f"{day}.csv").write_text("\n".join(lines))
        assert (
            f"landed {new_file_count} files"
            in run("land", yearly_dir, tmp_path / "data", *input_args)[1]
        )

    options = [
        "--clock",
        "2027-01-05",
        "--report-start",
        "2026-07-01",
        "--report-end",
        "2026-09-01",
    ]
    options += [
        "--confirmed-url",
        "https://a.example/",
        "--reports-url",
        "https://b.example/",
    ]
    assert (
        run("refresh", tmp_path / "data", tmp_path / "out", "--allow-gaps", *options)[0]
        == 0
    )
    publish_result = run(
        "publish",
        yearly_dir,
        tmp_path / "store",
        tmp_path / "site",
        *input_args,
        *options,
    )
    assert publish_result == (0, "published 3 events and held back 0\n")
    for site in ("out/site", "site"):
        published = json.loads((tmp_path / site / "events/2026.json").read_text())[
            "events"
        ]
        assert [
            (e["occurredAt"][:7], e["sourceUrl"], e["windEstimateLowMph"])
            for e in published
        ] == [
            ("2026-09", "https://b.example/", None),
            ("2026-08", "https://b.example/", None),
            ("2026-06", "https://a.example/", 87),
        ]


def test_restate_rejects_invalid_seed_unless_allow_faults_is_set(run, tmp_path):
    (tmp_path / "seed.csv").write_text("rating_code,scale_system\nEF1,EF\n")
    data_dir = write_inputs(tmp_path / "data", stored_events=[event()])
    exit_code, output = run(
        "restate", tmp_path / "seed.csv", data_dir, tmp_path / "out"
    )
    assert exit_code == 1 and "missing_code" in output
    assert (
        "changed 1 events"
        in run(
            "restate",
            tmp_path / "seed.csv",
            data_dir,
            tmp_path / "out",
            "--allow-faults",
        )[1]
    )


def test_baseline_builds_extract_and_rejects_overlapping_append(
    spark, run, data_dir, tmp_path
):
    baseline_args = (
        "baseline",
        data_dir,
        tmp_path / "out",
        "--first-year",
        2020,
        "--last-year",
        2020,
    )
    assert run(*baseline_args, "--listing-url", "https://a.example/files/") == (
        0,
        "the extract holds 1 events\n",
    )
    assert (
        BaselineExtract(spark, str(tmp_path / "out")).manifest()["sourceIndex"]
        == "https://a.example/files/"
    )
    assert run(*baseline_args, "--append") == (1, "the extract already holds 2020\n")


def test_load_overwrites_or_appends(run, tmp_path):
    (tmp_path / "events.csv").write_text(
        "EVENT_ID,EVENT_TYPE,STATE\n1,Tornado,Kansas\n2,Hail,Kansas\n"
    )
    load_args = ("load", tmp_path / "events.csv", tmp_path / "out")
    row_counts = [
        run(*load_args, *mode)[1].split()[-2]
        for mode in (["--append"], ["--append"], [])
    ]
    assert row_counts == ["1", "2", "1"]


def test_jobs_can_be_listed_shown_and_saved(spark, run, data_dir, tmp_path):
    assert "dedupe_reports" in run("jobs")[1]
    assert "iem_lsr_" in run("run", "dedupe_reports", data_dir)[1]
    run(
        "run",
        "event_fact",
        data_dir,
        "--clock",
        "2026-01-01",
        "--save",
        tmp_path / "fact",
    )
    assert spark.read.parquet(str(tmp_path / "fact")).count() == 1
