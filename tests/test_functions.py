"""Test column expressions against Python reference implementations. Malformed inputs are synthetic."""

import csv
import datetime as dt
import hashlib
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from cabrank.functions import times, trips
from cabrank.functions.json_values import to_payload
from cabrank.functions.text_values import parse_value_sql, split_line_sql
from cabrank.operators.user_code import python_rule
from cabrank.sources.datasets import create_small_df
from cabrank.streaming.json_messages import decode, readable
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.odd_tables import TIMES, csv_line

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, values, data_type, expression):
    return [
        row[0]
        for row in to_tuples(
            create_small_df(spark, [(v,) for v in values], f"v {data_type}").select(
                expression
            )
        )
    ]


def test_time_functions_ignore_session_time_zone(spark):
    timestamp_col = col("v")
    result_df = create_small_df(spark, [(t,) for t in TIMES], "v timestamp_ntz").select(
        times.hour_start(timestamp_col),
        times.month_start(timestamp_col),
        times.format_month(timestamp_col),
        times.epoch_seconds(timestamp_col),
        times.from_instant(times.as_instant(timestamp_col)),
    )
    assert to_tuples(result_df) == [
        (
            t.replace(minute=0, second=0, microsecond=0),
            dt.datetime(t.year, t.month, 1),
            f"{t:%Y-%m}",
            (t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1),
            t,
        )
        for t in TIMES
    ]


def test_only_known_payment_codes_have_descriptions(spark):
    descriptions = evaluate(
        spark, [*range(8), None], "int", expr(trips.payment_description_sql("v"))
    )
    assert descriptions == [
        None,
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
        None,
        None,
    ]


def test_trip_id_hashes_vendor_and_pickup_time_truncated_to_seconds(spark):
    pickup_times = [dt.datetime(2021, 3, 14, 2, 30, 0, 500), None]
    trip_ids = evaluate(
        spark, pickup_times, "timestamp_ntz", expr(trips.trip_id_sql("2", "v"))
    )
    assert trip_ids == [
        hashlib.md5(text).hexdigest() for text in (b"2-2021-03-14 02:30:00", b"2-")
    ]


@few_large_examples
@given(st.lists(st.text("B0123456789 x-٣", max_size=21), min_size=50))
def test_base_code_matches_python_reference(spark, generated_bases):
    def compute_base_code(base):
        digits = (base or "")[1:].strip(" ")
        if not re.fullmatch("[0-9]{1,18}", digits):
            return None
        number = int(digits)
        return f"{'s' if number % 7 == 0 else 'a' if number % 3 == 0 else 'e'}/{number:03x}"

    bases = [
        "B04200",
        "b00010 ",
        "B9",
        "B" + "9" * 18,
        "B" + "9" * 19,
        "B12\n",
        None,
        *generated_bases,
    ]
    expected = [compute_base_code(base) for base in bases]
    assert expected[:3] == ["s/1068", "e/00a", "a/009"]
    assert evaluate(spark, bases, "string", trips.base_code(col("v"))) == expected
    assert (
        evaluate(
            spark, bases, "string", python_rule(compute_base_code, "string")(col("v"))
        )
        == expected
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"é\\', max_size=6), min_size=2, max_size=5), min_size=50
    )
)
def test_split_line_round_trips_csv_records(spark, records):
    lines = [csv_line(fields) for fields in records]
    assert list(csv.reader(lines)) == records
    assert evaluate(spark, lines, "string", expr(split_line_sql("v"))) == records


def test_split_line_handles_malformed_quotes_and_very_long_fields(spark):
    lines = ['a,"b,c', 'a,"b""', 'a"b,c', '"a"b,c', '"' + 'x""' * 100_000 + '",z']
    expected = [
        ["a", None],
        ["a", None],
        ['a"b', "c"],
        ['"a"b', "c"],
        ['x"' * 100_000, "z"],
    ]
    assert evaluate(spark, lines, "string", expr(split_line_sql("v"))) == expected


def test_parse_value_enforces_strict_format_per_type(spark):
    cases = {
        "int": {
            "-07": -7,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "+1": None,
            " 1": None,
            "1.0": None,
        },
        "double": {
            "8": 8.0,
            ".7": 0.7,
            "-4.5": -4.5,
            "8.": None,
            "1e3": None,
            "NaN": None,
            "1d": None,
            "": None,
        },
        "timestamp_ntz": {
            "2021-03-14 02:30:00": dt.datetime(2021, 3, 14, 2, 30),
            "2021-02-29 00:00:00": None,
            "2021-01-01 24:00:00": None,
            "2021-01-01": None,
            "2021-01-01T00:00:00": None,
        },
        "string": {" ": " ", "": None},
    }
    for data_type, expected in cases.items():
        assert evaluate(
            spark, expected, "string", expr(parse_value_sql("v", data_type))
        ) == list(expected.values())


def test_payload_is_readable_iff_it_is_a_single_json_object(spark):
    valid_json = '{"Name":"a\\"b","Count":12,"Size":-1.5e2,"other":{"Name":[1,null,true]},"At":"x"}'
    payloads = {
        f"{valid_json[:position]}{inserted_char}{valid_json[position + num_deleted :]}"
        for position in range(len(valid_json) + 1)
        for num_deleted in (0, 1, 99)
        for inserted_char in (
            "",
            " ",
            "x",
            ",",
            "}",
            "]",
            '"',
            "'",
            "\\",
            "0",
            "\n",
            ":",
        )
    }
    payloads |= {
        "[]",
        "null",
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        valid_json * 2,
        "{}",
        "{}]",
    }
    payloads.add('{"Name":"a"},{"_end_of_payload":true}]}')

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    messages_df = create_small_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    for fields in (
        {},
        {"Name": "string", "Count": "int", "Size": "double", "At": "timestamp_ntz"},
    ):
        decoded_df = decode(messages_df, fields).select("payload", "readable")
        assert_same_rows(
            decoded_df, [(payload, is_json_object(payload)) for payload in payloads]
        )


def test_pathological_payloads_do_not_fail_the_job(spark):
    values = [
        b"[" * 5000 + b"]" * 5000,
        b"9" * 5000,
        b"1e999",
        b'"\\ud800"',
        b'"\xff\xfe"',
        b"\0",
        b'{"a":1,"a":2}',
    ]
    fields = {"Name": "string", "Count": "int", "Size": "double", "At": "timestamp_ntz"}
    payloads = [
        (b'{"%s":%s}' % (name.encode(), value),)
        for name in (*fields, "other")
        for value in values
    ]
    messages_df = create_small_df(spark, payloads, "raw binary").selectExpr(
        "CAST(raw AS string) AS payload"
    )
    assert len(decode(messages_df, fields).collect()) == len(payloads)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = [
        '"7"',
        "7",
        "7.5",
        "true",
        "[7]",
        '{"Count":7}',
        '""',
        '"NaN"',
        "null",
        "3000000000",
    ]
    payloads = [
        (f'{{"Name":{v},"Count":{v},"Size":{v},"name":"x","Last":1}}',) for v in values
    ]
    fields = {"Name": "string", "Count": "int", "Size": "double", "Last": "int"}
    nulled_row = (None, None, None, 1)
    assert to_tuples(
        readable(create_small_df(spark, payloads, "payload string"), fields)
    ) == [
        ("7", None, None, 1),
        (None, 7, 7.0, 1),
        (None, None, 7.5, 1),
        nulled_row,
        nulled_row,
        nulled_row,
        ("", None, None, 1),
        ("NaN", None, None, 1),
        nulled_row,
        (None, None, 3e9, 1),
    ]


def test_to_payload_preserves_field_name_case_and_explicit_nulls(spark):
    df = create_small_df(
        spark,
        [(2, dt.datetime(2021, 3, 14, 2, 30), None)],
        "id int, at timestamp_ntz, tip double",
    )
    payload = df.select(
        to_payload({"ID": "string", "At": "timestamp_ntz", "tip": "double"})
    ).first()[0]
    assert json.loads(payload) == {"ID": "2", "At": "2021-03-14 02:30:00", "tip": None}
