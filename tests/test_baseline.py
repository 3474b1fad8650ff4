"""Tests for the historical baseline extract and its manifest."""

import csv
import gzip
import shutil
from itertools import product

import pytest

from stormledger.errors import (
    MissingSourceYearsError,
    DataNotFoundError,
    OverlappingYearsError,
)
from stormledger.ingest.baseline import HEADERS, BaselineExtract
from stormledger.settings import DEFAULTS
from tests.builders import detail, file_name, make_input_df, make_file_listing
from tests.comparing import to_sorted_tuples
from tests.stopping import stopped_before_commit

EDGE_CASE_NARRATIVE = ' a "quoted" \\" story,\r\nover\rthree\nlines \x00🌪\\'


@pytest.fixture
def feed(spark):
    details = [
        detail(
            file_name=file_name(2000),
            event_id="a",
            state="al",
            event_narrative=EDGE_CASE_NARRATIVE,
        ),
        detail(file_name=file_name(2000), event_id="hail", event_type="Hail"),
        detail(file_name=file_name(2000, "20010101"), event_id="superseded"),
        detail(file_name=file_name(2002), event_id="b"),
        detail(file_name=file_name(2002), event_id="b"),
    ]
    return make_input_df(
        spark, "bulk_files", make_file_listing(details, file_name(2001))
    ), make_input_df(spark, "storm_details", details)


@pytest.fixture
def extract(spark, tmp_path):
    return BaselineExtract(spark, str(tmp_path / "extract"))


def test_build_writes_standard_gzip_csv_and_preserves_values(extract, feed, tmp_path):
    extract.build(*feed, 2000, 2000, DEFAULTS)
    (path,) = tmp_path.rglob("part-*.csv.gz")
    with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
        (record,) = csv.DictReader(file)
    assert (list(record), record["STATE"], record["EVENT_NARRATIVE"]) == (
        HEADERS,
        "al",
        EDGE_CASE_NARRATIVE,
    )
    assert to_sorted_tuples(extract.read(), "state", "event_narrative") == [
        ("al", EDGE_CASE_NARRATIVE)
    ]


def test_special_characters_round_trip(spark, extract):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('"\\,\n\r\0 #a\ufeff', repeat=length)
    ]
    details = [detail(event_id=text, event_narrative=text) for text in texts]
    source_df = make_input_df(spark, "storm_details", details)
    extract.build(
        make_input_df(spark, "bulk_files", make_file_listing(details)),
        source_df,
        2020,
        2020,
        DEFAULTS,
    )
    assert to_sorted_tuples(
        extract.read(), "event_id", "event_narrative"
    ) == to_sorted_tuples(source_df, "event_id", "event_narrative")


def test_manifest_records_empty_and_missing_years(extract, feed):
    extract.build(*feed, 2000, 2001, DEFAULTS)
    initial_files = set(extract.read().inputFiles())
    extract.append(*feed, 2002, 2003, DEFAULTS)
    manifest = extract.manifest()
    assert manifest["eventsByYear"] == {"2000": 1, "2001": 0, "2002": 2, "2003": 0}
    assert manifest["filesByYear"] == {
        str(year): file_name(year) for year in (2000, 2001, 2002)
    }
    assert manifest["eventCount"] == extract.read().count() == 3
    assert manifest["retrievedAt"] == "2027-01-05T00:00:00+00:00"
    assert initial_files < set(extract.read().inputFiles())


def test_rejected_writes_leave_manifest_unchanged(extract, feed):
    with pytest.raises(DataNotFoundError):
        extract.append(*feed, 2000, 2001, DEFAULTS)
    extract.build(*feed, 2000, 2001, DEFAULTS, strict=True)
    initial_manifest = extract.manifest()
    with pytest.raises(ValueError, match="reversed"):
        extract.build(*feed, 2001, 2000, DEFAULTS)
    with pytest.raises(MissingSourceYearsError, match="2003, 2004"):
        extract.build(*feed, 2000, 2004, DEFAULTS, strict=True)
    with pytest.raises(OverlappingYearsError, match="2001"):
        extract.append(*feed, 2001, 2002, DEFAULTS)
    assert extract.manifest() == initial_manifest


def test_append_fails_when_data_files_are_missing(spark, extract, feed, tmp_path):
    extract.build(*feed, 2000, 2001, DEFAULTS)
    shutil.copytree(tmp_path / "extract" / "commits", tmp_path / "partial" / "commits")
    with pytest.raises(DataNotFoundError, match="lacks files"):
        BaselineExtract(spark, str(tmp_path / "partial")).append(
            *feed, 2002, 2002, DEFAULTS
        )


def test_interrupted_append_can_be_retried(extract, feed):
    extract.build(*feed, 2000, 2001, DEFAULTS)
    with stopped_before_commit("extract"):
        extract.append(*feed, 2002, 2002, DEFAULTS)
    assert to_sorted_tuples(extract.read(), "event_id") == [("a",)]
    extract.append(*feed, 2002, 2002, DEFAULTS)
    assert to_sorted_tuples(extract.read(), "file_year", "event_id") == [
        (2000, "a"),
        (2002, "b"),
        (2002, "b"),
    ]
