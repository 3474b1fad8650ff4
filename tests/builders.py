"""Test data builders with valid, overridable defaults. All names, places and texts are fictional."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stormledger.sources.inputs import INPUT_SCHEMAS
from stormledger.sources.literals import literal_table

CLOCK = datetime(2027, 1, 5)

_id_counter = count(1)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def file_name(year, revision="20270101"):
    return f"StormEvents_details-ftp_v1.0_d{year}_c{revision}.csv.gz"


def rating(code):
    if code == "Unknown":
        return {
            "rating_code": code,
            "scale_system": code,
            "intensity_class": code,
            "wind_estimate_note": "No estimate.",
        }
    value = int(code[-1])
    return {
        "rating_code": code,
        "scale_system": code[:-1],
        "rating_value": value,
        "intensity_class": ("Weak", "Strong", "Violent")[value // 2],
        "wind_estimate_low_mph": 60 + 30 * value,
        "wind_estimate_high_mph": 89 + 30 * value,
        "wind_estimate_note": "Inferred from damage.",
    }


RATINGS = [rating(f"{scale}{value}") for scale in ("F", "EF") for value in range(6)] + [
    rating("Unknown")
]


def detail(**changes):
    """Build a confirmed feed row."""
    row_id = next(_id_counter)
    return {
        "row_id": row_id,
        "file_name": file_name(2020),
        "event_id": str(row_id),
        "event_type": "Tornado",
        "state": "ALABAMA",
        "cz_name": "ASHGROVE",
        "begin_date_time": "12-APR-20 14:30:00",
        "cz_timezone": "CST-6",
        "tor_f_scale": "EF1",
        "tor_length": "2.5",
        "tor_width": "100",
        "begin_lat": "32.5",
        "begin_lon": "-86.5",
        "injuries_direct": "0",
        "deaths_direct": "0",
        "damage_property": "10K",
    } | changes


def report(**changes):
    """Build a preliminary feed row."""
    return {
        "arrival_seq": next(_id_counter),
        "fetched_at": at("2026-10-02 06:00"),
        "valid": "202610011530",
        "typetext": "TORNADO",
        "state": "AL",
        "county": "Ashgrove",
        "city": "2 N Millbeck",
        "source": "Public",
        "remark": "Funnel on the ground.",
        "lat": "32.50",
        "lon": "-86.50",
        "wfo": "QAA",
    } | changes


def event(local="2020-04-12 14:30", code="EF1", **changes):
    """Build a confirmed row for the event table."""
    event_id = next(_id_counter)
    return {
        "event_key": f"ncei_storm_events:{event_id}",
        "event_id": str(event_id),
        "occurred_at": at(local),
        "occurred_at_utc": at(local) + timedelta(hours=6),
        "occurred_at_utc_offset": "-06:00",
        "state": "AL",
        "county": "ASHGROVE",
        **rating(code),
        "begin_latitude": 32.5,
        "begin_longitude": -86.5,
        "injuries": 0,
        "fatalities": 0,
        "is_alabama": True,
        "is_dixie_cohort": True,
        "is_tornado_cohort": False,
        "record_status": "confirmed",
        "source_system": "ncei_storm_events",
        "is_surveyed_track": False,
    } | changes


def make_file_listing(details, *extra_names):
    return [
        {"file_name": name}
        for name in (*dict.fromkeys(row["file_name"] for row in details), *extra_names)
    ]


def make_input_df(spark, table, rows):
    """Build a DataFrame with an input table's schema. Missing columns default to null."""
    schema = INPUT_SCHEMAS[table]
    return literal_table(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def write_inputs(data_dir, **tables):
    """Write the input tables as Parquet, defaulting to all ratings and a file listing derived from ``storm_details``."""
    data_dir.mkdir(exist_ok=True)
    defaults = {
        "intensity_ratings": RATINGS,
        "bulk_files": make_file_listing(tables.get("storm_details", [])),
    }
    for name, schema in INPUT_SCHEMAS.items():
        arrow_schema = to_arrow_schema(schema)
        if name == "storm_details":
            arrow_schema = arrow_schema.append(pa.field("episode_id", pa.string()))
        pq.write_table(
            pa.Table.from_pylist((defaults | tables).get(name, []), arrow_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
