"""Version history and merges for events that are updated, deleted and reinserted across yearly file revisions."""

import re
from itertools import groupby, product

import pytest
from pyspark.sql.functions import input_file_name

from stormledger.revisions.history import (
    MAX_REVISIONS_PER_SHUFFLE,
    VALUE_FIELDS,
    diff_latest_revisions,
    build_version_history,
)
from stormledger.revisions.merge import MergedEvents, merged
from tests.builders import detail, file_name, make_input_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.stopping import stopped_before_commit

JAN, FEB, MAR, APR, MAY = (f"20210{month}01" for month in range(1, 6))


@pytest.fixture
def details(spark):
    ratings = [(JAN, "EF1"), (FEB, "EF0"), (FEB, "EF1"), (APR, "EF1"), (MAY, "EF2")]
    rows = [
        detail(file_name=file_name(2020, revision), event_id="7", tor_f_scale=code)
        for revision, code in ratings
    ]
    return make_input_df(
        spark,
        "storm_details",
        [*rows, detail(file_name=file_name(2019, JAN), event_id="7")],
    )


@pytest.fixture
def listing(spark):
    def make_listing(*revisions):
        names = [
            file_name(2019, JAN),
            *(file_name(2020, revision) for revision in revisions),
        ]
        return make_input_df(
            spark, "bulk_files", [{"file_name": name} for name in names]
        )

    return make_listing


@pytest.fixture
def odd_details(spark):
    """Synthetic edge cases: missing IDs, blank fields, duplicates, and rows from unlisted files."""

    def make_row(revision, event_id, **overrides):
        return detail(
            file_name=file_name(2020, revision), event_id=event_id, **overrides
        )

    duplicate_row = make_row(FEB, "copied", event_narrative="Twice.")
    rows = [
        *(
            make_row(revision, missing_id)
            for revision in (JAN, FEB)
            for missing_id in (None, "")
        ),
        make_row(JAN, "blank", **dict.fromkeys(VALUE_FIELDS, "")),
        make_row(FEB, "blank", **dict.fromkeys(VALUE_FIELDS)),
        make_row(JAN, "padded", event_narrative="Hail."),
        make_row(FEB, "padded", event_narrative="Hail. "),
        make_row(JAN, "repeated", event_narrative="Last."),
        make_row(FEB, "repeated", event_narrative="Last.", row_id=-1),
        make_row(FEB, "repeated", event_narrative="First.", row_id=-2),
        make_row(JAN, "withdrawn"),
        duplicate_row,
        duplicate_row,
        make_row(MAR, "unlisted"),
        detail(file_name=None),
    ]
    return make_input_df(spark, "storm_details", rows)


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr("stormledger.revisions.merge.ROWS_PER_PIECE", 100)


def test_reinserted_event_starts_new_version(listing, details):
    history = build_version_history(listing(JAN, FEB, MAR, APR, MAY), details).filter(
        "file_year = 2020"
    )
    expected = [(1, JAN, MAR, "EF1"), (2, APR, MAY, "EF1"), (3, MAY, None, "EF2")]
    assert (
        to_sorted_tuples(history, "version", "valid_from", "valid_to", "tor_f_scale")
        == expected
    )


@pytest.mark.parametrize("empty_releases", [0, MAX_REVISIONS_PER_SHUFFLE])
def test_version_history_handles_all_change_sequences(spark, listing, empty_releases):
    empty_revisions = [str(20201201 + day) for day in range(empty_releases)]
    revisions = (JAN, FEB, MAR, APR, MAY)
    rows, expected = [], []
    for sequence in map("".join, product("AB-", repeat=len(revisions))):
        states = list(zip(revisions, sequence, strict=True))
        present = [
            (file_name(2020, revision), state)
            for revision, state in states
            if state != "-"
        ]
        rows += [
            detail(file_name=name, event_id=sequence, state=state)
            for name, state in present
        ]
        starts = [next(run) for _, run in groupby(states, key=lambda pair: pair[1])]
        ends = [*(revision for revision, _ in starts[1:]), None]
        runs = [
            (start, end, state)
            for (start, state), end in zip(starts, ends, strict=True)
            if state != "-"
        ]
        expected += [(sequence, version, *run) for version, run in enumerate(runs, 1)]
    history = build_version_history(
        listing(*empty_revisions, *revisions),
        make_input_df(spark, "storm_details", rows),
    )
    assert_same_rows(
        to_sorted_tuples(
            history, "event_id", "version", "valid_from", "valid_to", "state"
        ),
        expected,
    )


def test_version_history_handles_edge_cases(listing, odd_details):
    history = build_version_history(listing(JAN, FEB, FEB), odd_details)
    assert to_sorted_tuples(
        history, "event_id", "version", "valid_from", "valid_to", "event_narrative"
    ) == [
        ("blank", 1, JAN, None, None),
        ("copied", 1, FEB, None, "Twice."),
        ("padded", 1, JAN, FEB, "Hail."),
        ("padded", 2, FEB, None, "Hail. "),
        ("repeated", 1, JAN, None, "Last."),
        ("withdrawn", 1, JAN, FEB, None),
    ]


@pytest.mark.parametrize(
    ("revisions", "expected"),
    [
        ((JAN, FEB), []),
        ((JAN, FEB, MAR), [("removed", None, "EF1", None)]),
        ((MAR, APR), [("added", None, None, "EF1")]),
        ((APR, MAY), [("changed", "tor_f_scale", "EF1", "EF2")]),
    ],
)
def test_diffs_latest_two_revisions(listing, details, revisions, expected):
    assert (
        to_sorted_tuples(
            diff_latest_revisions(listing(*revisions), details).drop(
                "file_year", "event_id"
            )
        )
        == expected
    )


def test_merge_is_idempotent_and_does_not_rewrite_other_years(
    spark, tmp_path, listing, details
):
    events = MergedEvents(spark, str(tmp_path / "merged"))
    events.catch_up(listing(JAN, FEB), details)
    assert to_sorted_tuples(events.table.read([2020]), "inserted_in", "changed_in") == [
        (JAN, JAN)
    ]
    other_year_files = events.table.read([2019]).inputFiles()

    with stopped_before_commit("merged", after=1):
        events.catch_up(listing(MAR, APR, MAY), details)
    assert (
        events.applied_revisions() == {"2019": JAN, "2020": MAR}
        and events.table.read([2020]).isEmpty()
    )
    events.catch_up(listing(MAR, APR, MAY), details)
    assert to_sorted_tuples(
        events.table.read([2020]), "inserted_in", "changed_in", "tor_f_scale"
    ) == [(APR, MAY, "EF2")]
    assert events.table.read([2019]).inputFiles() == other_year_files
    assert events.merge_next(listing(JAN, MAY), details) == []


def test_merge_handles_edge_cases(spark, tmp_path, listing, odd_details):
    events = MergedEvents(spark, str(tmp_path / "merged"))
    events.catch_up(listing("20201201", JAN, FEB, FEB), odd_details)
    assert to_sorted_tuples(
        events.table.read(), "event_id", "inserted_in", "changed_in", "event_narrative"
    ) == [
        ("blank", JAN, JAN, None),
        ("copied", FEB, FEB, "Twice."),
        ("padded", JAN, FEB, "Hail. "),
        ("repeated", JAN, JAN, "Last."),
    ]
    assert (
        events.applied_revisions() == {"2019": JAN, "2020": FEB}
        and events.table.version() == 3
    )


@pytest.mark.usefixtures("many_tasks", "small_pieces")
def test_output_file_count_scales_with_rows_per_year(spark, tmp_path, listing):
    def make_rows(year, revision, num_rows):
        return [
            detail(file_name=file_name(year, revision), event_id=str(i))
            for i in range(num_rows)
        ]

    events = MergedEvents(spark, str(tmp_path / "merged"))
    events.catch_up(
        listing(JAN),
        make_input_df(
            spark, "storm_details", make_rows(2019, JAN, 60) + make_rows(2020, JAN, 400)
        ),
    )
    assert [len(events.table.read([year]).inputFiles()) for year in (2019, 2020)] == [
        1,
        4,
    ]
    assert max(
        to_sorted_tuples(
            events.table.read().groupBy(input_file_name()).count(), "count"
        )
    ) < (150,)

    merged_df = merged(
        events.table.read([2020]),
        make_input_df(spark, "storm_details", make_rows(2020, FEB, 50)),
    )
    assert merged_df.rdd.getNumPartitions() == 5
    assert to_sorted_tuples(merged_df, "inserted_in", "changed_in") == [(JAN, JAN)] * 50


@pytest.mark.usefixtures("small_pieces")
def test_hot_key_is_deduplicated_before_shuffle(
    spark, tmp_path, capsys, listing, details
):
    events = MergedEvents(spark, str(tmp_path / "merged"))
    events.catch_up(listing(JAN), details)
    ratings = [
        *[(2020, "7", "EF0")] * 300,
        (2020, "7", "EF1"),
        (2020, "8", "EF2"),
        (2019, "7", "EF3"),
    ]
    rows = [
        detail(file_name=file_name(year, FEB), event_id=event_id, tor_f_scale=code)
        for year, event_id, code in ratings
    ]
    merged_df = merged(events.table.read(), make_input_df(spark, "storm_details", rows))

    merged_df.explain()
    assert re.search(
        r"Exchange hashpartitioning\(file_name.*\n.*partial_max_by",
        capsys.readouterr().out,
    )
    assert to_sorted_tuples(
        merged_df, "file_year", "event_id", "inserted_in", "changed_in", "tor_f_scale"
    ) == [
        (2019, "7", JAN, FEB, "EF3"),
        (2020, "7", JAN, JAN, "EF1"),
        (2020, "8", FEB, FEB, "EF2"),
    ]
