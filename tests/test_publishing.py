"""Test published site output by reading it back with a standard JSON parser."""

import json
import math
from datetime import timedelta
from pathlib import Path

import pytest

from stormledger.errors import CheckFailedError, DataNotFoundError, ReleaseRejectedError
from stormledger.publishing import queries
from stormledger.publishing.audit import (
    audit_releases,
    find_index_mismatches,
    validate_site,
)
from stormledger.publishing.documents import parse_published_events, read_release_folder
from stormledger.publishing.index import build_index_document
from stormledger.publishing.payloads import IS_PUBLISHABLE
from stormledger.publishing.shards import EVENTS_PER_CHUNK
from stormledger.publishing.site import Site
from stormledger.sources.inputs import read_input
from stormledger.statements import build_statement
from tests.builders import CLOCK, at, event, make_input_df, write_inputs
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    read_input_rows,
    to_sorted_tuples,
)
from tests.stopping import stopped_before_commit, stopped_before_move

REGION_BY_FLAG = {
    "is_alabama": "alabama",
    "is_dixie_cohort": "dixie",
    "is_tornado_cohort": "tornado",
}


def reference_payload(row):
    iso_time = row["occurred_at"] and row["occurred_at"].isoformat() + (
        row["occurred_at_utc_offset"] or ""
    )
    regions = [region for flag, region in REGION_BY_FLAG.items() if row[flag]]
    record = {
        "eventKey": row["event_key"],
        "eventId": row["event_id"],
        "regionIds": regions,
        "occurredAt": iso_time,
    }
    for name, value in list(row.items())[list(row).index("state") :]:
        if name not in (*REGION_BY_FLAG, "intensity_class"):
            key = name[0] + name.title().replace("_", "")[1:]
            record[key] = (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
    return record


def read_visible_files(folder):
    files = {
        str(path.relative_to(folder)): path
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in files.items()
        if not name.startswith("_history")
    }


def read_live_files(site):
    folder = Path(site.live().path.removeprefix("file:"))
    return read_visible_files(folder)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, str(tmp_path / "public site"))


@pytest.fixture
def events(spark):
    return lambda *rows: make_input_df(spark, "stored_events", rows)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_payloads_match_source_rows_and_are_partitioned_by_year(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = queries.event_payloads(spark, data_dir, str(tmp_path / "export")).collect()
    expected = [
        reference_payload(row) for row in read_input_rows(data_dir, "stored_events")
    ]
    assert len(expected[0]) == 31
    assert_same_rows(
        [(*row[:3], json.dumps(json.loads(row.payload))) for row in actual],
        [
            (
                record["eventKey"],
                ",".join(record["regionIds"]),
                record["occurredAt"],
                json.dumps(record),
            )
            for record in expected
        ],
    )
    lines = [
        (path.parent.name, line.decode())
        for path in tmp_path.rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert_same_rows(
        lines,
        [
            (
                f"year={row.occurred_at[:4] if row.occurred_at else 'undated'}",
                row.payload,
            )
            for row in actual
        ],
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_shards_match_computed_sizes_and_reference_sql_order(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    site = Site(spark, str(tmp_path / "my site"))
    publishable_df = read_input(spark, data_dir, "stored_events").filter(IS_PUBLISHABLE)
    ordered_df = site.release(publishable_df, CLOCK, budget=None)

    files = {
        name: content
        for name, content in read_live_files(site).items()
        if name != "index.json"
    }
    sizes = queries.check_shard_budget(spark, data_dir).collect()
    assert {name: len(content) for name, content in files.items()} == {
        f"events/{row.year}.json": row.shard_bytes for row in sizes
    }
    documents = [json.loads(content) for content in files.values()]
    assert all(
        list(document) == ["schemaVersion", "year", "events"] for document in documents
    )
    written = [
        (doc["year"], position, record)
        for doc in documents
        for position, record in enumerate(doc["events"], 1)
    ]
    expected = query_duckdb(
        data_dir, build_statement("publish_year_shards")
    ).to_pylist()
    assert_same_rows(
        [(*sort_key, record["eventKey"]) for *sort_key, record in written],
        (row.values() for row in expected),
    )
    payloads = [
        json.dumps(reference_payload(row.asDict())) for row in publishable_df.collect()
    ]
    assert sorted(json.dumps(record) for *_, record in written) == sorted(payloads)
    assert_matches_sql(
        ordered_df.select("year", "position", "event_key"),
        data_dir,
        build_statement("publish_year_shards"),
    )


def test_release_passes_audit_and_round_trips(spark, site, events):
    events_df = events(
        event("2019-12-31 23:30", narrative='"é"\n\\'),
        event("2021-03-14 02:30:00.250", path_length_miles=1e-7),
    )
    site.release(events_df, CLOCK)
    files_df = read_release_folder(spark, site.live().path)
    assert to_sorted_tuples(files_df, "file_path") == [
        ("events/2019.json",),
        ("events/2021.json",),
        ("index.json",),
    ]
    assert (
        audit_releases(files_df).isEmpty() and find_index_mismatches(files_df).isEmpty()
    )
    assert (
        to_sorted_tuples(audit_releases(files_df, budget=10), "rule")
        == [("oversized",)] * 2
    )
    columns = (
        "event_key",
        "occurred_at",
        "occurred_at_utc",
        "narrative",
        "path_length_miles",
    )
    assert to_sorted_tuples(
        parse_published_events(files_df), *columns
    ) == to_sorted_tuples(events_df, *columns)


@pytest.mark.usefixtures("many_tasks")
def test_skewed_year_is_published_in_order_on_hadoop_viewfs(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sites.link./all", tmp_path.as_uri()
    )
    times = (
        at("2020-01-01") + timedelta(minutes=i // 3)
        for i in range(3 * EVENTS_PER_CHUNK + 5)
    )
    rows = [event(str(time), narrative="é}") for time in times]
    data_dir = write_inputs(
        tmp_path / "data",
        stored_events=[event("2019-05-01"), *rows, event("2021-05-01")],
    )
    queries.publish_year_shards(spark, data_dir, "viewfs://sites/all/site")
    written = json.loads((tmp_path / "site/events/2020.json").read_text())["events"]
    newest_first = sorted(
        rows, key=lambda row: (CLOCK - row["occurred_at_utc"], row["event_key"])
    )
    assert [record["eventKey"] for record in written] == [
        row["event_key"] for row in newest_first
    ]
    validate_site(spark, "viewfs://sites/all/site", budget=None)


@pytest.mark.parametrize(
    "job", [queries.publish_index, queries.event_payloads, queries.publish_year_shards]
)
def test_republishing_overwrites_previous_output(spark, tmp_path, empty_dir, job):
    def publish_and_read(data_dir):
        job(spark, data_dir, str(tmp_path / "out"))
        return repr(read_visible_files(tmp_path / "out"))

    assert "1974" in publish_and_read(
        write_inputs(tmp_path / "first", stored_events=[event("1974-04-03")])
    )
    second_output = publish_and_read(
        write_inputs(tmp_path / "second", stored_events=[event("2011-04-27")])
    )
    assert "2011-04-27" in second_output and "1974-04-03" not in second_output
    assert "2011" not in publish_and_read(empty_dir) and not list(
        tmp_path.rglob("*.tmp")
    )


def test_json_like_narratives_are_preserved_when_years_share_a_task(site, events):
    narratives = [
        'say,"state":"AL"',
        "two\nlines,",
        '{"eventKey":}',
        "back\\",
        "",
        None,
    ]
    rows = [
        event(f"{2000 + i % 5}-05-01", narrative=narratives[i % 6]) for i in range(3000)
    ]
    site.release(events(*rows), CLOCK, budget=None)
    documents = [
        content
        for name, content in sorted(read_live_files(site).items())
        if name != "index.json"
    ]
    sorted_rows = sorted(rows, key=lambda row: (row["occurred_at"], row["event_key"]))
    written = [
        (e["eventKey"], e["narrative"])
        for content in documents
        for e in json.loads(content)["events"]
    ]
    assert written == [(row["event_key"], row["narrative"]) for row in sorted_rows]


def test_shard_size_budget_is_inclusive(site, events):
    events_df = events(event(narrative="é"), event())
    site.release(events_df, CLOCK)
    shard_bytes = len(read_live_files(site)["events/2020.json"])
    site.release(events_df, CLOCK, budget=shard_bytes)
    with pytest.raises(ReleaseRejectedError, match=r"over_budget.*2020"):
        site.release(events_df, CLOCK, budget=shard_bytes - 1)


def test_rejected_and_interrupted_runs_preserve_previous_release(site, events):
    with pytest.raises(DataNotFoundError):
        site.live()
    site.release(events(event("2019-05-01"), event("2020-05-01")), CLOCK)
    before = read_live_files(site)
    for reason, rows in (
        ("no_events", []),
        ("invalid_events", [event(), event(event_id="")]),
    ):
        with pytest.raises(ReleaseRejectedError, match=reason):
            site.release(events(*rows), CLOCK)
    with stopped_before_commit("site/_history"):
        site.release(events(event("2021-05-01")), CLOCK)
    assert read_live_files(site) == before

    site.release(events(event("2021-05-01")), CLOCK)
    assert read_live_files(site).keys() == {"index.json", "events/2021.json"}


@pytest.mark.parametrize("entry", ["events", "index.json"])
def test_interrupted_swap_exposes_no_partial_release_and_recovers_on_rejected_run(
    spark, site, events, entry
):
    site.release(events(event("2019-05-01")), CLOCK)
    with stopped_before_move(entry):
        site.release(events(event("2021-05-01")), CLOCK)
    assert not site.has_release()
    with pytest.raises(ReleaseRejectedError):
        site.release(events(), CLOCK)
    assert read_live_files(site).keys() == {"index.json", "events/2021.json"}
    validate_site(spark, site.folder.path)


def test_index_serializes_nulls_and_rejects_count_mismatch(events):
    events_df = events(
        event("2019-12-31 23:30"), event("2011-04-27"), event("2011-04-28")
    )
    index = json.loads(build_index_document(events_df, {2011: 2, 2019: 1}, CLOCK))
    assert index.pop("sourceCoverage") and index == {
        "schemaVersion": "2.0",
        "sourceMode": "pipeline",
        "generatedAt": "2027-01-05T00:00:00+00:00",
        "eventCoverage": {
            "confirmedThrough": "2019-12-31T23:30:00-06:00",
            "preliminaryFrom": None,
            "preliminaryThrough": None,
            "preliminaryCount": 0,
        },
        "eventYearIndex": [{"year": 2019, "count": 1}, {"year": 2011, "count": 2}],
    }
    with pytest.raises(ReleaseRejectedError, match="index_mismatch"):
        build_index_document(events_df, {2011: 2}, CLOCK)


def test_strict_mode_raises_on_failed_checks(spark, odd_dir):
    with pytest.raises(ReleaseRejectedError, match="invalid_events"):
        queries.publish_year_shards(spark, odd_dir, strict=True)
    with pytest.raises(CheckFailedError, match="audit"):
        queries.audit_published_output(spark, odd_dir, strict=True)
    with pytest.raises(CheckFailedError, match="budget"):
        queries.check_shard_budget(spark, odd_dir, budget=1000, strict=True)
    assert not queries.check_shard_budget(spark, odd_dir, strict=True).isEmpty()
