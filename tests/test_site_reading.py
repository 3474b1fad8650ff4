"""Per-event reads of a site must match whole-file reads. All documents, including corrupt ones, are synthetic."""

import json

import pytest

from stormledger.publishing.audit import (
    audit_releases,
    audit_site,
    find_index_mismatches,
    validate_site,
)
from stormledger.publishing.documents import (
    parse_published_payloads,
    read_release_folder,
    read_site_payloads,
)
from tests.comparing import to_sorted_tuples

EVENT_TIME = "2020-05-01T10:00:00-06:00"


def entry(key, **overrides):
    return {"eventKey": key, "occurredAt": EVENT_TIME} | overrides


def make_year_document(year, events, **overrides):
    return json.dumps(
        {"schemaVersion": "2.0", "year": year, "events": events} | overrides,
        separators=(",", ":"),
    )


def write_site(site_dir, documents, counts_by_year):
    index = dict.fromkeys(
        (
            "schemaVersion",
            "sourceMode",
            "generatedAt",
            "sourceCoverage",
            "eventCoverage",
        ),
        "2.0",
    )
    index["eventYearIndex"] = [
        {"year": year, "count": count} for year, count in counts_by_year.items()
    ]
    (site_dir / "events").mkdir(parents=True)
    (site_dir / "index.json").write_text(json.dumps(index))
    for name, text in documents.items():
        (site_dir / "events" / f"{name}.json").write_text(text)
    return str(site_dir)


def test_large_document_is_split_across_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "256k",
            "spark.sql.sources.binaryFile.maxLength": "100000",
        }
    )
    text = make_year_document(
        2020, [entry(f"k{i}", narrative="x" * 900) for i in range(4000)]
    )
    site_dir = write_site(tmp_path, {2020: text}, {2020: 4000})
    validate_site(spark, site_dir, budget=None)
    actual = to_sorted_tuples(
        read_site_payloads(spark, site_dir, ("event_key",)), "position", "event_key"
    )
    assert sorted(actual) == [(i + 1, f"k{i}") for i in range(4000)]


@pytest.mark.parametrize("split", ["97", "128m"])
def test_split_reads_match_whole_file_reads_for_edge_case_and_corrupt_documents(
    spark, tmp_path, configure, split
):
    events = [
        entry("a", narrative='é,{"eventKey":"b"}]}'),
        entry("", occurredAt="noon"),
        entry(None, injuries=2),
    ]
    documents = {
        2000: make_year_document(2000, events),
        2001: make_year_document(2001, events[:1]),
        2002: make_year_document(2002, []),
        2003: make_year_document(2003, events)[:-2],
        2004: make_year_document(2004, events) + ',{"eventKey":',
        2005: make_year_document(2005, events) + ',{"eventKey":"c"}]}',
        2006: make_year_document(2006, events, others=events),
        2007: make_year_document(2007, events, schemaVersion="1.0"),
        2008: make_year_document(
            2008, [entry("a", parts=events), entry("b", injuries="many")]
        ),
        2009: json.dumps(json.loads(make_year_document(2009, events)), indent=1),
        2010: "\ufeff" + make_year_document(2010, events),
        2011: make_year_document(1999, events),
        2012: "",
        "old [copy]": make_year_document(2000, events),
    }
    site_dir = write_site(
        tmp_path / "my site", documents, {2000: 3, 2001: 2, 2006: 6, 2030: 1}
    )
    files = read_release_folder(spark, site_dir)
    columns = ("event_key", "narrative", "injuries")
    whole_file_dfs = (
        audit_releases(files, 200),
        find_index_mismatches(files),
        parse_published_payloads(files, columns),
    )
    expected = [to_sorted_tuples(df) for df in whole_file_dfs]
    configure({"spark.sql.files.maxPartitionBytes": split})
    actual = [
        to_sorted_tuples(df)
        for df in (
            *audit_site(spark, site_dir, 200),
            read_site_payloads(spark, site_dir, columns),
        )
    ]
    assert all(expected) and actual == expected
