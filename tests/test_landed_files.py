"""Tests for parsing landed CSV files. The malformed inputs are synthetic."""

import csv
import gzip
import io
from collections import Counter

import pytest

from stormledger.ingest import queries
from stormledger.ingest.landed import parse_confirmed_records
from stormledger.schemas import CONFIRMED_FIELDS, REPORT_FIELDS
from stormledger.sources.csv_files import BLOCK_CHARACTERS, FolderFiles, StoredFiles
from stormledger.statements import build_statement
from tests.builders import detail, make_input_df, report, write_inputs
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    to_sorted_tuples,
)


def reference_records(data_dir, feed, fields, table="landed_files"):
    for file in sorted(
        read_input_rows(data_dir, table), key=lambda row: row["file_id"]
    ):
        if file["feed"] == feed:
            content = (
                gzip.decompress(file["file_bytes"])
                if file["file_name"].endswith(".gz")
                else file["file_bytes"]
            )
            for record in csv.DictReader(
                io.StringIO(content.decode(errors="replace"), newline="")
            ):
                values = {
                    field: record.get(field.upper()) or record.get(field) or None
                    for field in (*fields, "qualify")
                }
                values["qualifier"] = values.get("qualifier") or values["qualify"]
                yield file["file_id"], *(values[field] for field in fields)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_records_match_reference_csv_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        queries.csv_scan(spark, data_dir).collect(),
        reference_records(data_dir, "confirmed", CONFIRMED_FIELDS),
    )
    reports = queries.resolve_source_fields(spark, data_dir).collect()
    assert_same_rows(reports, reference_records(data_dir, "preliminary", REPORT_FIELDS))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_landed_rows_are_numbered_in_file_and_line_order(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    details = sorted(queries.land_confirmed_files(spark, data_dir).collect())
    assert len({row.row_id for row in details}) == len(details)
    assert [row[2:] for row in details] == [
        row[1:] for row in reference_records(data_dir, "confirmed", CONFIRMED_FIELDS)
    ]

    records = reference_records(data_dir, "preliminary", REPORT_FIELDS)
    reports = [
        report(**dict(zip(REPORT_FIELDS, record[1:], strict=True)))
        for record in records
    ]
    early_cutoff_details = [detail(begin_date_time="01/01/0100 00:00:00")]
    reference_dir = write_inputs(
        tmp_path, storm_reports=reports, storm_details=early_cutoff_details
    )
    assert_matches_sql(
        queries.ingest_landed_reports(spark, data_dir),
        reference_dir,
        build_statement("ingest_preliminary"),
    )


def test_handles_quotes_invalid_utf8_and_conflicting_headers(spark, odd_dir):
    records_df = queries.csv_scan(spark, odd_dir).filter("file_id = 2")
    expected = [("GA", None, "��!"), ("MS", None, 'a "b",\r\nc\\')]
    assert (
        to_sorted_tuples(records_df, "state", "event_id", "event_narrative") == expected
    )
    assert to_sorted_tuples(
        queries.resolve_source_fields(spark, odd_dir), "valid", "qualifier"
    ) == [("1", "E"), ("3", " ")]


def test_header_drift(spark, odd_dir):
    drift = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(queries.source_header_drift(spark, odd_dir))
    }
    assert {key: stats for key, stats in drift.items() if key[1] == "ignored"} == {
        ("confirmed", "ignored", "Event_Id"): (1, 2),
        ("confirmed", "ignored", "X"): (1, 2),
        ("preliminary", "ignored", " LAT"): (1, 5),
    }
    assert drift["confirmed", "missing", "EVENT_ID"] == (2, 2)
    assert drift["confirmed", "missing", "STATE"] == (1, 3)
    assert drift["confirmed", "missing", "CZ_NAME"] == (5, 0)
    assert (
        Counter(key[:2] for key in drift)["preliminary", "missing"]
        == len(REPORT_FIELDS) - 2
    )


@pytest.fixture(params=["in a table", "in a folder"])
def records_of(request, spark, tmp_path):
    """Return a helper that parses a mapping of file names to bytes using ``StoredFiles`` or ``FolderFiles``."""

    def parse_files(files):
        if request.param == "in a table":
            rows = [
                {"file_id": i, "file_name": name, "file_bytes": files[name]}
                for i, name in enumerate(files)
            ]
            return parse_confirmed_records(
                StoredFiles(make_input_df(spark, "landed_files", rows))
            )
        for name, content in (files | {"unfinished.csv.tmp": b"EVENT_ID\n8\n"}).items():
            (tmp_path / name).write_bytes(content)
        return parse_confirmed_records(FolderFiles.at(spark, str(tmp_path)))

    return parse_files


def test_handles_ragged_rows_multi_member_gzip_line_endings_and_invalid_utf8(
    records_of,
):
    files = {
        "ragged [1] +%.csv": b'EVENT_ID,STATE,EVENT_NARRATIVE\n1\n\n2, AL ,#a\\,surplus\n,,\n3,"",5" hail',
        "members.csv.gz": gzip.compress(b"state,event_id\nGA,4\nM")
        + gzip.compress(b"S,5\n"),
        "windows.csv": b'"EVENT_NARRATIVE",EVENT_ID\r\n"a ""b"",\r\nc\rd\ne",6\r\n\xff\xfe\xc3\xa9,7\r\n',
        "carriage.csv": b"EVENT_ID,event_id\r,8\r9,x\r",
        "header.csv": b"EVENT_ID\n",
        "empty.csv": b"",
    }
    assert to_sorted_tuples(
        records_of(files), "event_id", "state", "event_narrative"
    ) == [
        ("1", None, None),
        ("2", " AL ", "#a\\"),
        ("3", None, '5" hail'),
        ("4", "GA", None),
        ("5", "MS", None),
        ("6", None, 'a "b",\r\nc\rd\ne'),
        ("7", None, "\ufffd\ufffdé"),
        ("8", None, None),
        ("9", None, None),
        (None, None, None),
    ]


def test_parses_records_and_large_field_across_block_boundaries(records_of):
    row_count = BLOCK_CHARACTERS // 40
    narrative = 'wind,\n"' * (BLOCK_CHARACTERS // 3)
    many_rows_csv = "EVENT_ID,EVENT_NARRATIVE\n" + f'7,"{"x" * 90}\n"\n' * row_count
    large_field_csv = 'event_narrative\n"' + narrative.replace('"', '""') + '"\n'
    records_df = records_of(
        {
            "many.csv.gz": gzip.compress(many_rows_csv.encode()),
            "long.csv": large_field_csv.encode(),
        }
    )
    assert Counter(to_sorted_tuples(records_df, "event_id", "event_narrative")) == {
        ("7", "x" * 90 + "\n"): row_count,
        (None, narrative): 1,
    }


@pytest.mark.parametrize(
    "content",
    [b"EVENT_ID\n1\n", gzip.compress(b"EVENT_ID\n" + b"1\n" * 99_999)[:-9]],
    ids=["plain", "cut"],
)
def test_corrupt_gzip_file_raises(records_of, content):
    with pytest.raises(Exception, match="broken.csv.gz"):
        records_of({"broken.csv.gz": content}).collect()


def test_folder_reader_matches_reference_on_sample_files(spark, tmp_path, sample_dir):
    for file in read_input_rows(sample_dir, "landed_files"):
        if file["feed"] == "confirmed":
            (tmp_path / f"{file['file_id']}-{file['file_name']}").write_bytes(
                file["file_bytes"]
            )
    records = parse_confirmed_records(FolderFiles.at(spark, str(tmp_path))).collect()
    records_with_file_id = [
        (int(name.partition("-")[0]), *values) for name, *values in records
    ]
    assert_same_rows(
        records_with_file_id,
        reference_records(sample_dir, "confirmed", CONFIRMED_FIELDS),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_raw_table_contains_first_file_twice_and_others_once(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    records = list(reference_records(data_dir, "confirmed", CONFIRMED_FIELDS))
    first_file_id = min(
        file["file_id"]
        for file in read_input_rows(data_dir, "landed_files")
        if file["feed"] == "confirmed"
    )
    expected_records = records + [
        record for record in records if record[0] == first_file_id
    ]
    details = [
        detail(**dict(zip(CONFIRMED_FIELDS, record[1:], strict=True)))
        for record in expected_records
    ]
    summary_sql = f"""
        SELECT state, count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids,
            count(*) - count(occurred_at) AS undated_rows, sum(property_damage_usd) AS property_damage_usd
        FROM ({build_statement("ingest_confirmed")}) GROUP BY state
    """
    assert_matches_sql(
        queries.raw_table_load(spark, data_dir),
        write_inputs(tmp_path, storm_details=details),
        summary_sql,
    )
