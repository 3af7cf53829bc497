"""Small datasets with unusual values, boundary cases and a skewed key holding a third of the rows.

All data, including the corrupted payloads, is synthetic.
"""

import json
import random

from farelane.schema import CORRECTION_TOPIC, HEADER, TRIP_COLUMNS
from tests import plain
from tests.builders import (
    AIRPORT,
    MIDTOWN,
    START_TIME,
    make_timestamp,
    line,
    make_message,
    make_payload,
)

EDGE_CASE_FARES = [
    *(
        "",
        " ",
        "NaN",
        "Infinity",
        "$7",
        "7d",
        "0x10",
        "7.5.0",
        "\u0667",
        "1e20",
        "1e14",
    ),
    *(
        "7.50",
        " 7.5\t",
        "+7.5",
        "7.",
        "-.5",
        "0",
        "1.25e+01",
        "0.00005",
        "-0.00005",
        "9000",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2012-02-30 10:00:00 UTC",
        "2012-03-04 24:00:00",
        "2012-03-04 07:08:60",
        "2012-03-04 7:08",
    ),
    *("2012-02-29 23:59:59", "2012-03-11 02:30:00 UTC", "2012-11-04 01:30:00.250 EST"),
    *(
        "1969-12-31 23:59:58",
        "1970-01-01 00:00:01",
        "2088-01-01 00:00:00",
        "1500-01-01 00:00:00",
    ),
    *(
        "06/17/2013 07:39:47",
        " 2013-06-11 12:37:44",
        "2013-02-15  18:33:41",
        "0012 07",
        " ",
    ),
    "20\x0012 07",
    *(
        "1e5 07",
        "a=b%2F 07",
        "*?[{\\ 07",
        "_hid 07",
        "..  .. 07",
        "\u8def\u00e9\U0001f695 07",
    ),
]
EDGE_CASE_COORDINATES = [
    *(
        ("0", "0"),
        ("", ""),
        ("40.755", "-73.985"),
        ("-75", "42"),
        ("-75.0001", "41"),
        ("x", "41"),
    ),
    *(("-73.99", "40.73"), (" -73.990", "4.073e1"), ("-73.98", "40.729999999999997")),
    *(("-72", "42.000000000000000001"), ("1e15", "41"), ("-73.991", "40.730")),
]
EDGE_CASE_KEYS = [
    "",
    "k",
    "K",
    "k ",
    'q"uote',
    "back\\slash",
    "tab\t",
    "\u00e9",
    "e\u0301",
    "\U0001f695",
]
MALFORMED_LINES = [
    HEADER,
    HEADER + ",tip",
    "",
    "a,1",
    line("t", time="2012-03-04T07:08:09Z"),
    ",,",
]
MALFORMED_PAYLOADS = [
    *(None, b"", b"\xff\xfe", b'{"state": 1}', b'"7"', b"null"),
    line("raw").encode(),
    json.dumps(line("once")).encode(),
    make_payload(line("cut"))[:-3],
    make_payload(line("trailing")) + b"x",
]


def build_datasets():
    rng = random.Random(7)
    typical_lines = _build_typical_lines(rng)
    edge_case_lines = _build_edge_case_lines()
    hot_key_lines = [line("hot", 5 + n % 9, passengers=n) for n in range(200)]
    updated_lines = [line(f"o{n}", 99, make_timestamp(days=n)) for n in range(5)]
    corrupt_lines = [
        line("d", passengers=count) for count in ("1", "1n", "n", "ten", "2N", " 1n")
    ]
    stored = [
        plain.parse_trip(text)
        for text in typical_lines
        + edge_case_lines
        + hot_key_lines
        + updated_lines
        + corrupt_lines
    ]
    stored.append(
        {**plain.parse_trip(line("blank")), "pickup_year": "", "pickup_year_month": ""}
    )

    staged_lines = [
        *typical_lines[:20],
        *typical_lines[:3],
        *MALFORMED_LINES,
        *(line("hot", n % 11, passengers=3 * n) for n in range(90)),
        *(line(f"n{n}", 8, make_timestamp(days=40 * n)) for n in range(15)),
        line("o7", 99),
        None,
    ]
    staged = [plain.parse_trip(text) for text in staged_lines]
    staged += [{**plain.parse_trip(line(name)), name: None} for name in TRIP_COLUMNS]

    source_lines = (
        typical_lines
        + edge_case_lines
        + MALFORMED_LINES
        + [typical_lines[0] + ",extra"]
        + [typical_lines[1]] * 200
    )
    rng.shuffle(source_lines)
    line_rows = [
        {"file_id": n % 3, "line_no": n // 3 + 1, "line": text}
        for n, text in enumerate(source_lines)
    ]
    return {
        "stored_trips": stored,
        "staged_trips": staged,
        "trip_lines": line_rows,
        "trip_messages": _build_messages(rng, source_lines),
    }


def _build_typical_lines(rng):
    def sample_point():
        return f"{rng.gauss(-73.98, 0.004):.5f}", f"{rng.gauss(40.75, 0.004):.5f}"

    lines = []
    for n in range(300):
        time = make_timestamp(
            days=rng.choice([0, 1, 7, 14, 30, 365]), minutes=rng.randrange(600)
        )
        endpoints = (
            (MIDTOWN, AIRPORT) if n % 3 == 0 else (sample_point(), sample_point())
        )
        lines.append(line(f"o{n}", rng.randrange(30, 200) / 10, time, *endpoints))
    return lines


def _build_edge_case_lines():
    midnight_offset = {"hours": 16, "minutes": 51, "seconds": 51}
    seconds_to_midnight = int(
        (make_timestamp(**midnight_offset) - START_TIME).total_seconds()
    )
    offsets = [-180, -120, -60, 0, 0, 0, 60, 121, 421, 722, 2522, 4323]
    return [
        *(line(f"f{n}", fare) for n, fare in enumerate(EDGE_CASE_FARES)),
        *(
            line(f"t{n}", "" if n % 4 == 3 else 6, time)
            for n, time in enumerate(EDGE_CASE_TIMESTAMPS)
        ),
        *(line(f"p{n}", pickup=point) for n, point in enumerate(EDGE_CASE_COORDINATES)),
        *(
            line(f"e{n}", dropoff=point)
            for n, point in enumerate(EDGE_CASE_COORDINATES)
        ),
        *(line(key, 12, make_timestamp(days=2)) for key in EDGE_CASE_KEYS),
        *(
            line(f"c{n}", 31, make_timestamp(seconds=seconds_to_midnight + offset))
            for n, offset in enumerate(offsets)
        ),
        line("long" + "\u00e9x" * 20_000),
    ]


def _build_messages(rng, lines):
    contents = (
        lines
        + MALFORMED_PAYLOADS
        + [make_payload(line("crlf"), "\r\n"), make_payload(line("bare"), "")]
    )
    messages = [
        make_message(
            n * rng.choice([1, 1, 70_001]),
            content,
            make_timestamp(hours=rng.randrange(9000)),
        )
        for n, content in enumerate(contents)
    ]
    delays = [
        {"days": 7},
        {"days": 7, "microseconds": 1},
        {},
        {"microseconds": -1},
        {"days": 5},
    ]
    for n, delay in enumerate(delays):
        messages.append(make_message(n, line(f"m{n}", 10), START_TIME, partition=1))
        messages.append(
            make_message(
                n, line(f"m{n}", 12), make_timestamp(**delay), CORRECTION_TOPIC
            )
        )
        messages.append(
            make_message(
                n, line(f"m{n}", "void"), make_timestamp(**delay), CORRECTION_TOPIC, 1
            )
        )
    messages.append(make_message(9, line("orphan"), topic=CORRECTION_TOPIC))
    messages.append(make_message(0, line("foreign"), topic="Transactions"))
    return messages + messages[:1] * 100 + messages[-30:]
