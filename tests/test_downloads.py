"""Tests for incrementally landing and publishing downloads, using synthetic files."""

import json

import pytest

from stormledger.errors import Refusal
from stormledger.plans.downloads import Downloads, publish_downloads
from stormledger.plans.landing import land, read_manifest
from stormledger.settings import DEFAULTS, Settings
from stormledger.sources.csv_files import FolderFiles
from stormledger.sources.inputs import read_input
from tests.builders import CLOCK, write_inputs
from tests.comparing import to_sorted_tuples
from tests.stopping import stopped_before_commit, stopped_before_move

EVENT_HEADER = "EVENT_ID,EVENT_TYPE,STATE,BEGIN_DATE_TIME\n"
REPORT_HEADER = "VALID,TYPETEXT,STATE,SOURCE\n"


@pytest.fixture
def download(spark, tmp_path):
    """Return a helper that writes one file per feed and returns all downloads so far."""

    def add_files(name, events_csv, reports_csv):
        for feed, text in (
            ("yearly", EVENT_HEADER + events_csv),
            ("daily", REPORT_HEADER + reports_csv),
        ):
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / name).write_text(text)
        return Downloads(
            *(
                FolderFiles.at(spark, str(tmp_path / feed))
                for feed in ("yearly", "daily")
            )
        )

    return add_files


def test_files_land_exactly_once_across_interrupted_runs(spark, tmp_path, download):
    data_dir = str(tmp_path / "data")
    settings = Settings(listing_url="https://listing.example/")
    initial_downloads = download("b.csv", "1,Tornado,AL,\n2,Hail,AL,\n", "")
    assert land(spark, *initial_downloads[:2], data_dir, settings) == 2
    initial_files = set(read_input(spark, data_dir, "storm_details").inputFiles())

    all_downloads = download("a.csv", "3,Tornado,AL,\n", "202610010000,TORNADO,AL,x\n")
    with stopped_before_commit("_history"):
        land(spark, *all_downloads[:2], data_dir, settings)
    with stopped_before_move("bulk_files"):
        land(spark, *all_downloads[:2], data_dir, settings)
    assert land(spark, *all_downloads[:2], data_dir, settings) == 0

    details_df = read_input(spark, data_dir, "storm_details")
    assert [row.event_id for row in sorted(details_df.collect())] == ["1", "2", "3"]
    assert initial_files < set(details_df.inputFiles())
    assert to_sorted_tuples(
        read_manifest(spark, data_dir),
        "feed",
        "file_name",
        "sourceIndex",
        "retrievedAt",
        "count",
    ) == [
        ("confirmed", "a.csv", "https://listing.example/", CLOCK, 1),
        ("confirmed", "b.csv", "https://listing.example/", CLOCK, 2),
        ("preliminary", "a.csv", DEFAULTS.reports_url, CLOCK, 1),
        ("preliminary", "b.csv", DEFAULTS.reports_url, CLOCK, 0),
    ]


def test_land_rejects_externally_written_tables(spark, tmp_path, download):
    with pytest.raises(Refusal, match="not landed by delivery"):
        land(
            spark,
            *download("a.csv", "", "")[:2],
            write_inputs(tmp_path / "data"),
            DEFAULTS
        )


def test_publish_updates_site_and_quarantines_invalid_events(spark, tmp_path, download):
    def publish(downloads):
        events = publish_downloads(
            spark, downloads, str(tmp_path / "store"), str(tmp_path / "site"), DEFAULTS
        )
        documents = [
            json.loads(path.read_text())
            for path in (tmp_path / "site" / "events").glob("*.json")
        ]
        published = {
            doc["year"]: [e["sourceAttribution"] or e["eventId"] for e in doc["events"]]
            for doc in documents
        }
        return published, to_sorted_tuples(events.held(), "event_id", "reasons")

    reports_csv = "202512300000,TORNADO,AL,overtaken\n202607010000,TORNADO,AL,first\n"
    initial_downloads = download(
        "z.csv", "1,Tornado,AL,01-MAY-24 10:00:00\n2,Tornado,AL,never\n", reports_csv
    )
    quarantined = [("2", "missing_value,outside_domain,unpublishable")]
    assert publish(initial_downloads) == (
        {2024: ["1"], 2025: ["overtaken"], 2026: ["first"]},
        quarantined,
    )
    all_downloads = download(
        "a.csv", "3,Tornado,AL,01-FEB-26 10:00:00\n", "202607010000,TORNADO,AL,resent\n"
    )
    assert (
        publish(all_downloads)
        == publish(all_downloads)
        == ({2024: ["1"], 2026: ["resent", "3"]}, quarantined)
    )
