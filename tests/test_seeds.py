"""Validating and applying manually edited rating seeds. The invalid rows are synthetic."""

import pytest

from stormledger.errors import CheckFailedError
from stormledger.schemas import EVENTS, INTENSITIES
from stormledger.warehouse.seeds import RatingSeed, apply_seed, write_seed
from stormledger.warehouse.store import Warehouse
from tests.builders import RATINGS, event, make_input_df
from tests.comparing import to_sorted_tuples


@pytest.fixture
def faulty_seed(tmp_path):
    lines = [
        ",".join(str(row.get(name, "")) for name in INTENSITIES.names)
        for row in RATINGS[1:]
    ]
    lines += ["EF1,EF,1,Weak,86,many, as edited ", ",X,,,,,", "F9,F,9,,20,10,"]
    (tmp_path / "seed.csv").write_text("\n".join([",".join(INTENSITIES.names), *lines]))
    return str(tmp_path / "seed.csv")


def test_seed_round_trip_preserves_values(spark, tmp_path):
    ratings = make_input_df(
        spark,
        "intensity_ratings",
        [*RATINGS[1:], RATINGS[0] | {"wind_estimate_note": ' "a", b\\\n'}],
    )
    write_seed(ratings, str(tmp_path / "seed"))
    assert to_sorted_tuples(
        RatingSeed(spark, str(tmp_path / "seed")).sound_dimension()
    ) == to_sorted_tuples(ratings)


def test_seed_validation_reports_all_errors(spark, faulty_seed):
    assert to_sorted_tuples(RatingSeed(spark, faulty_seed).faults()) == [
        ("EF1", "repeated_code"),
        ("EF1", "unreadable_number"),
        ("F0", "missing_code"),
        ("F9", "reversed_winds"),
        ("F9", "value_off_scale"),
        (None, "null_code"),
        (None, "unknown_scale"),
    ]


def test_seed_updates_only_confirmed_events_and_strict_mode_fails_before_writing(
    spark, faulty_seed
):
    rows = [
        event(event_key="edited"),
        event(event_key="gone", code="F0"),
        event(event_key="same", code="Unknown"),
    ]
    rows += [
        event(event_key="padded", code="F2", rating_code=" f2"),
        event(event_key="report", record_status=None),
    ]
    warehouse = Warehouse(spark)
    events = make_input_df(spark, "stored_events", rows)
    with pytest.raises(CheckFailedError, match="rating seed"):
        apply_seed(warehouse, events, faulty_seed, strict=True)
    assert warehouse.dim_intensities.version() == 0

    updated_df = apply_seed(warehouse, events, faulty_seed)
    assert to_sorted_tuples(
        updated_df,
        "event_key",
        "rating_code",
        "wind_estimate_low_mph",
        "wind_estimate_note",
        "is_changed",
    ) == [
        ("edited", "EF1", 86, " as edited ", True),
        ("gone", None, None, None, True),
        ("padded", "F2", 120, "Inferred from damage.", True),
        ("report", "EF1", 90, "Inferred from damage.", False),
        ("same", "Unknown", None, "No estimate.", False),
    ]
    non_rating_columns = [
        name for name in EVENTS.names if name not in INTENSITIES.names
    ]
    assert to_sorted_tuples(updated_df, *non_rating_columns) == to_sorted_tuples(
        events, *non_rating_columns
    )
