"""Generate a small test dataset of mostly edge-case rows. All data, including the corrupt files, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values occur frequently.
"""

import gzip
import json
import math
import random
from datetime import timedelta

from stormledger.schemas import CONFIRMED_FIELDS, EVENTS, REPORT_FIELDS
from tests.builders import RATINGS, at, detail, event, file_name, report

NUMBER_STRINGS = [
    "12.5",
    "-12.5",
    " 7 ",
    "\t8\xa0",
    ".5",
    "5.",
    "+3",
    "1e2",
    "1E400",
    "NaN",
    "inf",
    "1d",
    "1_0",
    "1,200",
    "3e9",
    "-",
    "٣",
]
AMOUNT_STRINGS = [
    "1,250k",
    "2.5 K",
    " 4.10M\n",
    "1.3B",
    "0",
    "-5K",
    "UNK",
    "K",
    "5H",
    "$900",
    "5KK",
    "1e308B",
    "NaN",
    ", 5",
    "1e3",
]

DETAIL_VALUES = {
    "event_type": ["Hail", "tornado", "Tornado "],
    "state": [
        "AL",
        "al",
        "Alabama",
        "ALABAMA ",
        "south dakota",
        "TX",
        "Georgia",
        "OHIO",
    ],
    "cz_name": ["Ashgrove", " ASHGROVE", "ÉTANG", "  "],
    "begin_location": ["MILLBECK", " millbeck ", "Oxley"],
    "begin_date_time": [
        "07-APR-68 14:05:00",
        "7-apr-69 4:5:6",
        "01-JAN-28 00:00:00 utc",
        "31-DEC-19\xa0 23:30:00\tGMT",
        "14-MAR-21 02:30:00",
        " 4/7/2068 14:05:00\n",
        "29-FEB-00 10:00:00",
        "29-FEB-01 10:00:00",
        "29-FEB-68 10:00:00",
        "02/29/2400 10:00:00",
        "01-XYZ-20 10:00:00",
        "01-JAN-20 24:00:00",
        "01-JAN-20 10:00:60",
        "01/01/2020 10:00:00 GMT",
        "01-JAN-2020 10:00:00",
        "01-JAN-20 10:00:00 CST",
    ],
    "cz_timezone": [
        "CST",
        " edt\n",
        "AKST",
        "gst+10",
        "GST10",
        "GMT",
        "X+99",
        "CST-0",
        "CST-123",
        "-6",
    ],
    "tor_f_scale": ["F3", "EF3", "ef2", " EF5 ", "EF4\t", "EFU", "F6"],
    **dict.fromkeys(
        [
            "tor_length",
            "tor_width",
            "end_lat",
            "end_lon",
            "injuries_direct",
            "deaths_direct",
        ],
        NUMBER_STRINGS,
    ),
    "begin_lat": ["95", "90", "x"],
    "begin_lon": ["-186.5", "86.5"],
    **dict.fromkeys(["damage_property", "damage_crops"], AMOUNT_STRINGS),
    "event_narrative": [
        'said "roof", twice',
        "a\\",
        'a\\"b',
        "one\r\ntwo\nthree\r",
        " padded ",
        "naïve 🌪",
        "#1",
        '""',
        "\n",
    ],
}

REPORT_VALUES = {
    "valid": [
        "2026/9/2 3:04",
        "2026/09/02 03:04:05",
        "2026-9-2 3:4:5",
        "2026-09-02",
        "20260902",
        "2026-09-02T03",
        "20260902T0304-0530",
        "2026-09-02 030405.1234567+05",
        "\xa02026-03-08T02:30:00Z\t",
        "2026-09-02T03:04:05+24:00",
        "2026-09-02T24:00",
        "2026-09-02T03:04:60",
        "2026-02-30",
        "2026-9-2 3:04",
        "2026-W36-3",
        "2026",
        "12:30",
        "202701050000",
        "202701050001",
        "206209020304",
    ],
    "typetext": ["Tornado", "TORNADO ", "HAIL"],
    "state": ["al", "TX", "ms", " AL", "OH"],
    "city": ["a|b", "\t2 N Millbeck\xa0"],
    "source": ["public", " Spotter ", "  "],
    "remark": ["Corrected.", "Corrected again.", "Funnel on the ground. "],
    "lat": ["95", " 32.50", "north", "1e999"],
    "lon": ["-181"],
    "wfo": ["qaa", "\xa0QAA", "QBB", " "],
    "qualifier": ["E", "M"],
}

MEASURE_VALUES = [0.0, -1.0, 0.5, 2.0, 2.0, 40.0, 1500.0, math.nan, math.inf]
EVENT_VALUES = {
    "event_key": ["", " ", "ncei_storm_events:1", "NCEI_STORM_EVENTS:1", "é", "z"],
    "event_id": ["", " "],
    "occurred_at": [
        at("2019-12-31 23:30"),
        at("2024-02-29 12:00"),
        at("2021-03-14 02:30:00.250"),
        at("1958-06-01"),
    ],
    "occurred_at_utc_offset": ["+05:30", "-00:30", "-6", "", "-06:00\n", "Z"],
    "state": ["al", " AL", "TX", "OH", ""],
    "county": ["Ashgrove", "ASHGROVE ", "Roofton", " ", "étang"],
    "begin_location": ["MILLBECK", " millbeck", ""],
    "rating_code": ["F3", "ef1", "F9"],
    "rating_value": [-1, 3, 9],
    "wind_estimate_high_mph": [10],
    **dict.fromkeys(
        ["path_length_miles", "property_damage_usd", "crop_damage_usd"], MEASURE_VALUES
    ),
    **dict.fromkeys(
        ["path_width_yards", "injuries", "fatalities"], [-3, 0, 1, 2, 2**31 - 1]
    ),
    **dict.fromkeys(["begin_latitude", "end_latitude"], [90.0, -0.1, 90.5, math.nan]),
    **dict.fromkeys(
        ["begin_longitude", "end_longitude"], [180.0, -180.0, -181.0, math.inf]
    ),
    "narrative": ["The ROOF came off.", 'a "barn"\\\n🌪', "\xa0 ", "?!"],
    **dict.fromkeys(
        ["is_alabama", "is_dixie_cohort", "is_tornado_cohort", "is_surveyed_track"],
        [True, False],
    ),
    "record_status": ["preliminary", "Confirmed", ""],
    "source_system": ["iem_lsr", "other"],
}


def _perturb_row(rng, row, values_by_column, columns, missing_values, probability):
    for column in columns:
        if rng.random() < probability:
            row[column] = rng.choice(
                [*values_by_column.get(column, []), *missing_values]
            )
    return row


def _generate_details(rng):
    file_names = [
        file_name(2026, revision)
        for revision in ("20260301", "20260915", "20261001", "20261201")
    ]
    file_names += [
        file_name(1968, "20200101"),
        file_name(1968, "20250601"),
        file_name(1990),
        file_name(2001, "20100101"),
    ]
    file_names += [
        file_name(1949),
        file_name(2028),
        file_name(2026) + ".tmp",
        file_name(2005, "unlisted"),
    ]
    for _ in range(900):
        name = rng.choice(file_names)
        local_time = at("2026-09-01 09:00") + timedelta(
            minutes=10 * rng.randrange(12 if "c202612" in name else 6)
        )
        row = detail(
            file_name=name,
            event_id=str(rng.randrange(70)),
            begin_date_time=f"{local_time:%m/%d/%Y %H:%M:%S}",
            begin_lat=f"{32.5 + 0.07 * rng.randrange(6):.2f}",
        )
        if rng.random() < 0.4:
            yield row | {"begin_date_time": "01-MAY-25 12:00:00", "begin_lat": "32.5"}
        else:
            yield _perturb_row(
                rng, row, DETAIL_VALUES, CONFIRMED_FIELDS, ["", None], 0.25
            )


def _generate_file_listing(details):
    file_names = sorted(
        {row["file_name"] for row in details if "unlisted" not in row["file_name"]}
    )
    empty_file_names = [file_name(1968, "20230101"), file_name(2001, "20260101")]
    malformed_names = [
        file_name(1990, "99999999") + "\n",
        file_name(1990, "99999999").lower(),
        file_name(1990, "9999999"),
    ]
    return [
        {"file_name": name}
        for name in (*file_names, *file_names[:3], *empty_file_names, *malformed_names)
    ]


def _generate_reports(rng):
    rows = []
    for _ in range(900):
        event_time = at("2026-09-01 14:00") + timedelta(
            minutes=10 * rng.choice([*range(24), 27, 31, 300, 4000, 9000])
        )
        row = report(
            valid=f"{event_time:%Y%m%d%H%M}",
            lat=f"{32.3 + 0.04 * rng.randrange(30):.2f}",
            fetched_at=event_time + timedelta(days=rng.choice([-1, 0, 1, 2, 3, 40])),
        )
        if rows and rng.random() < 0.4:
            row |= {
                name: value
                for name, value in rng.choice(rows).items()
                if name in REPORT_FIELDS
            }
        rows.append(
            _perturb_row(rng, row, REPORT_VALUES, REPORT_FIELDS, ["", None], 0.1)
        )
    return rows + [
        report(valid=raw_timestamp) for raw_timestamp in REPORT_VALUES["valid"]
    ]


def _generate_events(rng):
    rows = []
    for _ in range(900):
        base_time = at(
            rng.choice(
                [
                    "1969-12-31 12:00",
                    "1996-02-29",
                    "2011-04-27",
                    "2020-01-01",
                    "2026-03-01",
                ]
            )
        )
        local_time = base_time + timedelta(
            minutes=rng.choice([*range(0, 300, 30), 630, 991, 1351])
        )
        row = event(
            local_time.isoformat(),
            rng.choice(RATINGS)["rating_code"],
            begin_latitude=32.5 + 0.25 * int(rng.expovariate(0.04)),
            end_latitude=32.5 + 0.25 * rng.randrange(60),
            end_longitude=-86.5,
            path_length_miles=rng.choice([0.5, 3.0, 17.0, 60.0]),
            narrative=rng.choice([None, "Trees down.", "A roof was lifted."]),
        )
        if rng.random() < 0.15:
            row |= {"record_status": "preliminary", "source_system": "iem_lsr"}
        rows.append(_perturb_row(rng, row, EVENT_VALUES, EVENTS.names, [None], 0.06))
    return [*rows, *rng.sample(rows, 40), {}, {}]


def _generate_landed_files():
    confirmed_header = b"EVENT_ID,EVENT_TYPE,STATE,BEGIN_DATE_TIME,DAMAGE_PROPERTY\n"
    files = [
        (
            "confirmed",
            "a.csv",
            confirmed_header
            + b"1,Tornado,AL,01-JAN-20 10:00:00,1K\n\n1,Tornado,Texas\n,Tornado,TX,x,2M,more\n",
        ),
        (
            "confirmed",
            "b.csv.gz",
            gzip.compress(confirmed_header)
            + gzip.compress(b"2,Tornado,al\r\n3,Tornado,GA"),
        ),
        (
            "confirmed",
            "c.csv",
            b'state,STATE,Event_Id,event_narrative,X,X\r\nMS,,4,"a ""b"",\r\nc\\"\r\nTN,GA,5,\xff\xe2\x82!\r\n',
        ),
        ("confirmed", "d.csv", b""),
        ("confirmed", "e.csv", confirmed_header),
        ("preliminary", "f.csv", b"VALID,QUALIFIER,qualify, LAT\n1,,E,2\n3, ,M,4\n"),
        ("other", "g.csv.gz", b"not gzip"),
    ]
    return [
        dict(
            zip(
                ("file_id", "feed", "file_name", "file_bytes"),
                (file_id, *row),
                strict=True,
            )
        )
        for file_id, row in enumerate(files)
    ]


def _generate_published_files(rng):
    timestamps = [
        "2020-01-01T10:00:00-06:00",
        "2020-01-01T10:00:00.25Z",
        "2020-01-01T10:00:00",
        "2020-02-30T10:00:00Z",
        "noon",
        None,
    ]

    def generate_shard():
        events = [
            {
                "eventKey": rng.choice(["k", "", None]),
                "occurredAt": rng.choice(timestamps),
                "regionIds": ["alabama", "dixie"],
            }
            | rng.choice(
                [
                    {},
                    {"injuries": 3, "narrative": 'a "b"\n🌪', "new": [1]},
                    {"injuries": "many", "pathLengthMiles": 2},
                ]
            )
            for _ in range(rng.randrange(4))
        ]
        return {
            "year": 1,
            "events": rng.choice(
                [events, events, events, [*events, None, 7], None, {"eventKey": "k"}]
            ),
        }

    def generate_index():
        entries = [
            rng.choice(
                [
                    {"year": year, "count": rng.randrange(3)},
                    {"year": year},
                    {"count": 1},
                ]
            )
            for year in (2019, 2020, 2020)
        ]
        metadata = dict.fromkeys(
            rng.sample(
                ["sourceMode", "generatedAt", "sourceCoverage", "eventCoverage"],
                rng.choice([2, 4]),
            )
        )
        return metadata | rng.choice(
            [{"eventYearIndex": entries}] * 4 + [{"eventYearIndex": []}, {}]
        )

    for release_id in range(60):
        for path in rng.sample(
            [
                "index.json",
                "events/2019.json",
                "events/2020.json",
                "events/x.json",
                "events/2020.json.tmp",
            ],
            rng.choice([1, 4, 5]),
        ):
            version_field = rng.choice(
                [{"schemaVersion": "2.0"}] * 6
                + [{"schemaVersion": 2.0}, {"schemaVersion": None}, {}]
            )
            payload = json.dumps(
                version_field
                | (generate_index() if path == "index.json" else generate_shard())
            )
            corrupt_payloads = [
                payload[:-1],
                payload[:-2],
                payload + "x",
                payload + payload,
                f"[{payload}]",
                payload.replace('"', "'"),
                "",
                "null",
                "{}",
            ]
            yield {
                "release_id": release_id,
                "file_path": path,
                "file_text": rng.choice(
                    [payload, f" {payload}\n", payload, rng.choice(corrupt_payloads)]
                ),
            }


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    details = list(_generate_details(rng))
    invalid_ratings = [
        RATINGS[1] | {"rating_value": 7},
        {"rating_code": "F9", "scale_system": "f"},
        {"rating_code": "ef1"},
    ]
    return {
        "storm_details": details,
        "bulk_files": _generate_file_listing(details),
        "storm_reports": _generate_reports(rng),
        "intensity_ratings": [*RATINGS[4:], RATINGS[2], *invalid_ratings],
        "stored_events": _generate_events(rng),
        "landed_files": _generate_landed_files(),
        "published_files": list(_generate_published_files(rng)),
    }
