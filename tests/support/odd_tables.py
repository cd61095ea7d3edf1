"""Small source tables of edge-case rows. All values, including the corrupted text, are synthetic.

Values are sampled from short lists, so keys collide often and every boundary value is covered. A third of each
trip table consists of duplicates of a single row.
"""

import csv
import datetime as dt
import io
import json
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabrank.schemas import CSV_LAYOUTS, LOADED_AT, SOURCE_TABLES, TIP_FEATURES, Columns
from tests.support import avro

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
INSTANCES = pa.list_(
    pa.struct({name: ARROW_TYPES[dtype] for name, dtype in TIP_FEATURES.items()})
)

TIMES = [
    dt.datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2019-01-01 00:00:00",
        "2019-03-10 02:30:00.25",
        "2019-03-10 02:30:00.75",
        "2019-03-31 00:00:00",
        "2019-03-31 00:00:01",
        "2019-06-01 00:00:00",
        "2019-06-30 23:59:59.999999",
        "2019-07-01 00:00:00",
        "2019-12-31 23:59:59",
        "2020-01-01 00:00:00",
        "2020-11-01 01:30:00",
        "2020-12-31 23:59:59",
        "2021-03-14 02:15:00",
        "2021-06-15 00:00:00",
        "2021-06-16 00:00:00",
        "2088-01-24 13:19:12",
    )
]
LOAD_TIMES = [
    dt.datetime(2019, 5, 5),
    dt.datetime(2020, 7, 31, 23),
    dt.datetime(2020, 8, 1),
    dt.datetime(2021, 8, 5, 6),
]

ZONES = [
    (1, "North", 'Dock "A", West', "Boro Zone"),
    (2, "North", 'Dock "A", West', "BoroBoro boro"),
    (3, "South", "Café/Quay ", None),
    (4, "South", None, ""),
    (5, None, "No Borough", "Yellow Zone"),
    (6, "unknown", "line\nbreak \\", "N/A"),
    (7, "East", "Idle", "Airports"),
    (77, "Centre", "Hub", "Yellow Zone"),
    (142, "Centre", "hub", "Yellow Zone"),
    (264, "Unknown", "NV", "N/A"),
]
ZONE_IDS = [1, 2, 3, 4, 5, 6, 77, 77, 77, 142, 142, 264, 999, -3, None]

_VALUES_BY_COLUMN = {
    "vendorid": [1, 1, 2, 2, 4, 5, 6, 7, 2**53 + 1, None],
    "pulocationid": ZONE_IDS,
    "dolocationid": ZONE_IDS,
    "payment_type": [0, 1, 1, 2, 3, 4, 5, 6, 99, None],
    "hvfhs_license_num": ["HV0003", "HV0003", "hv0003", "HV0003 ", None],
    "dispatching_base_num": [
        "B00987",
        "B02279",
        "b02060",
        "B04200",
        "b00010 ",
        "B0A12X",
        "B",
        "",
        'a "b", c',
        None,
    ],
    LOADED_AT: LOAD_TIMES,
}
_VALUES_BY_TYPE = {
    "int": [0, 1, 1, 2, -1, None],
    "bigint": [0, 600, None],
    "double": [0.0, 0.7, 2.5, 10.31, 52.0, -4.5, None],
    "string": ["N", "Y", "n", " ", "é", None],
    "timestamp_ntz": [*TIMES, None],
}

UNREADABLE_PAYLOADS = [
    None,
    "",
    "heartbeat",
    "[]",
    "null",
    "7",
    '{"VendorID":"1","tot',
    '{"VendorID":"1"} x',
]
ILL_TYPED_FIELDS = [
    {"VendorID": 1},
    {"payment_type": 2},
    {"passenger_count": 2**31},
    {"trip_distance": "1.5"},
    {"total_amount": {"value": 3}},
    {"PULocationID": "77"},
    {"DOLocationID": 1.5},
    {"tpep_pickup_datetime": "2020-02-30 10:00:00"},
    {"tpep_dropoff_datetime": "2020-03-08T02:00:00"},
    {"vendorid": "9", "device": {"VendorID": "8"}},
]


def _generate_trip(rng: random.Random, columns: Columns) -> tuple:
    return tuple(
        rng.choice(_VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[dtype])
        for name, dtype in columns.items()
    )


def _trips(rng: random.Random, columns: Columns) -> list[tuple]:
    trips = [_generate_trip(rng, columns) for _ in range(300)]
    return rng.sample(trips + trips[:1] * 150, 450)


def csv_line(values: Sequence) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        value.replace(microsecond=0) if isinstance(value, dt.datetime) else value
        for value in values
    )
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    rows = [("green/2021/02/header_only.csv", 1, ",".join(CSV_LAYOUTS["green"]))]
    for path in (
        "yellow/2019/12/a.csv.gz",
        "yellow/2020/01/a.csv.gz",
        "yellow/2020/01/b.csv",
        "yellow/2021/03/a.csv",
        "green/2020/05/a.csv.gz",
        "fhv/2019/02/a.csv.gz",
        "fhv/2020/01/a.csv.gz",
        "fhvhv/2021/06/a.csv.gz",
    ):
        layout = CSV_LAYOUTS[path.partition("/")[0]]
        header = ",".join(layout).title()
        lines = [csv_line(_generate_trip(rng, layout)) for _ in range(20)]
        lines += [
            lines[0],
            "",
            "   ",
            "export failed " * 1500,
            f"{lines[1]},1",
            "," * (len(layout) - 1),
        ]
        if path.endswith(".gz"):
            lines.append(header)
            for malformed_value in (
                "1e3",
                " 1",
                "8.",
                "+1",
                "NaN",
                "99999999999999999999",
                "2020-02-30 10:00:00",
            ):
                values = list(_generate_trip(rng, layout))
                values[rng.randrange(5)] = malformed_value
                lines.append(csv_line(values))
        rng.shuffle(lines)
        rows += [
            (path, line_number, line)
            for line_number, line in enumerate([header, *lines], start=1)
        ]
    return rows


def _messages(rng: random.Random, count: int) -> list[tuple]:
    """Generate two bursts of out-of-order messages: one across a year boundary, one overlapping New York's DST gap."""
    rows = []
    for i in range(count):
        burst_start = (
            dt.datetime(2019, 12, 31, 23, 40)
            if i < count / 2
            else dt.datetime(2020, 3, 8, 1, 10)
        )
        sent_at = burst_start + dt.timedelta(
            seconds=5 * (900 * i // count) - rng.choice([0, 0, 5, 10, 60, 200])
        )
        event_time = str(
            sent_at - dt.timedelta(seconds=rng.choice([0, 1, 659, 660, 2400]))
        )
        fields = {
            "VendorID": rng.choice(["1", "2", "2 ", None]),
            "tpep_pickup_datetime": event_time,
            "tpep_dropoff_datetime": event_time,
            "PULocationID": rng.choice([77, 77, 1, 3, None]),
            "DOLocationID": i,
            "payment_type": rng.choice(["1", "1", "1", "2", "01", "", None]),
            "total_amount": rng.choice([9, 12.5, None]),
        }
        if i % 5 == 0:
            fields |= rng.choice(ILL_TYPED_FIELDS)
        payload = rng.choice(UNREADABLE_PAYLOADS) if i % 7 == 0 else json.dumps(fields)
        key = rng.choice(
            ["77", "77", "77", "77", "077", "77 ", "", "1", "264", "999", None]
        )
        sent_at += dt.timedelta(milliseconds=rng.choice([0, 0, 0, 1]))
        rows.append((i**3, len(key or ""), key, sent_at, payload))
    return rows


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table to `folder`; those not in `tables` are empty."""
    for name, columns in SOURCE_TABLES.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES.get(dtype, INSTANCES)
                for column, dtype in columns.items()
            }
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    instance = dict(zip(TIP_FEATURES, [1, 2.5, "77", "1", "1", 10.0, 0.0], strict=True))
    unseen_instance = instance | {
        "pulocationid": "077",
        "dolocationid": "_null",
        "trip_distance": None,
    }
    tables = {
        **{
            name: _trips(rng, columns)
            for name, columns in SOURCE_TABLES.items()
            if name.endswith("_trips")
        },
        "taxi_zones": ZONES,
        "trip_csv_lines": _generate_csv_lines(rng),
        "ride_messages": _messages(rng, 400),
        "pickup_messages": _messages(rng, 60),
        "ride_schemas": [
            (schema_id, schema_id, schema_json)
            for schema_id, schema_json in avro.SCHEMAS.items()
        ],
        "ride_avro_messages": [
            (offset, 0, None, TIMES[1], *message)
            for offset, message in enumerate(avro.generate_edge_case_messages(rng))
        ],
        "tip_requests": [
            (request_id, TIMES[1], instances)
            for request_id, instances in enumerate(
                [None, [], [instance, None, instance], [unseen_instance]]
            )
        ],
    }
    return write_tables(folder, tables)
