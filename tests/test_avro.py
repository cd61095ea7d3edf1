"""Test Avro encoding and decoding against a byte-level reference codec."""

import json

from cabrank.schemas import AVRO_MESSAGE
from cabrank.sources.datasets import read_source, create_small_df
from cabrank.streaming import avro_messages, counts, producers, queries
from cabrank.streaming.runner import StreamRun
from cabrank.streaming.topics import FolderTopic
from tests.support import avro
from tests.support.builders import NOON, get_physical_plan, create_source_df
from tests.support.compare import assert_same_rows, run_sql, to_tuples

INVALID_SCHEMAS = set(avro.SCHEMAS.values()) - set(avro.VALID_SCHEMAS.values())
READER = [
    {"name": "vendor_id", "type": "string"},
    {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "double"},
    {"name": "pu_location_id", "type": avro.OPTIONAL_LONG, "default": None},
]


def read_registry(data_dir):
    rows = to_tuples(
        run_sql("SELECT schema_id, schema_text FROM ride_schemas", data_dir)
    )
    return {
        schema_id: json.loads(text)["fields"]
        for schema_id, text in rows
        if text not in INVALID_SCHEMAS
    }


def is_compatible(writer_types, reader_types):
    writer_types, reader_types = (
        set(t) if isinstance(t, list) else {t} for t in (writer_types, reader_types)
    )
    promotable_from = {"long": {"int"}, "double": {"int", "long"}}
    return writer_types <= reader_types.union(
        *(promotable_from.get(t, ()) for t in reader_types)
    )


def blocking_field(reader, writer):
    writer_types = {field["name"]: field["type"] for field in writer}
    for field in reader:
        if not (
            is_compatible(writer_types[field["name"]], field["type"])
            if field["name"] in writer_types
            else "default" in field
        ):
            return field["name"]
    return None


def decode_payload(payload, writer):
    null_values = (None,) * len(READER)
    if payload is None:
        return "no_payload", *null_values
    if writer is None:
        return "unknown_schema", *null_values
    writer = [
        field | {"name": field["name"].replace("vendorId", "vendor_id")}
        for field in writer
    ]
    if blocking_field(READER, writer):
        return "incompatible", *null_values
    if (record := avro.decode(payload, writer)) is None:
        return "corrupt", *null_values
    record["trip_distance"] = float(record["trip_distance"])
    return "ok", *(record.get(field["name"]) for field in READER)


def decode_topic(data_dir):
    schemas = read_registry(data_dir)
    messages = to_tuples(
        run_sql(
            "SELECT log_offset, schema_id, payload FROM ride_avro_messages", data_dir
        )
    )
    return [
        (offset, schema_id, *decode_payload(payload, schemas.get(schema_id)))
        for offset, schema_id, payload in messages
    ]


def test_messages_are_decoded_with_their_writer_schema(spark, any_data_dir):
    assert sorted(to_tuples(queries.avro_rides_decode(spark, any_data_dir))) == sorted(
        decode_topic(any_data_dir)
    )


def test_vendor_totals_include_all_decoded_rides(spark, data_dir):
    rides = [row[3:6] for row in decode_topic(data_dir) if row[2] == "ok"]
    expected = []
    for vendor in {ride[0] for ride in rides}:
        _, passengers, miles = zip(
            *(ride for ride in rides if ride[0] == vendor), strict=True
        )
        expected.append(
            (
                vendor,
                len(miles),
                sum(count for count in passengers if count > 0),
                sum(miles),
            )
        )
    assert_same_rows(queries.stream_avro_vendor_totals(spark, data_dir), expected)


def test_compatibility_is_reported_for_all_valid_schema_pairs(spark, any_data_dir):
    schemas = read_registry(any_data_dir)
    message_counts = dict(
        to_tuples(
            run_sql(
                "SELECT schema_id, count(*) FROM ride_avro_messages GROUP BY 1",
                any_data_dir,
            )
        )
    )
    blocking_fields = {
        (r, w): blocking_field(schemas[r], schemas[w]) for r in schemas for w in schemas
    }
    expected = [
        (
            reader,
            writer,
            not field,
            field,
            not field and not blocking_fields[writer, reader],
            message_counts.get(writer, 0),
        )
        for (reader, writer), field in blocking_fields.items()
    ]
    assert_same_rows(queries.avro_schema_compatibility(spark, any_data_dir), expected)


def record_schema(*fields):
    return json.dumps({"type": "record", "name": "Ride", "fields": fields})


def create_registry_df(spark, *schema_texts):
    return create_small_df(
        spark, enumerate(schema_texts, start=1), "schema_id bigint, schema_text string"
    )


def test_compatibility_matrix_includes_all_pairs_for_large_registry(spark):
    registry_df = create_registry_df(spark, *[record_schema(READER[0])] * 1001)
    matrix_df = avro_messages.build_compatibility_matrix(
        registry_df, create_source_df(spark, "ride_avro_messages")
    )
    assert matrix_df.filter("can_read").count() == 1001**2


def test_wide_schema_decodes_without_growing_physical_plan(spark):
    extra_fields = [{"name": f"extra_{i}", "type": "long"} for i in range(37)]
    distances = [-0.0, 5e-324, 1.7976931348623157e308, -1.1, float("inf")]
    encoded_rides = [
        b"".join(map(avro.encode, ("2", 1, miles), ("string", "int", "double")))
        for miles in distances
    ]
    rows = [
        {"schema_id": 2, "payload": avro.encode(300, "long") * 37 + ride}
        for ride in encoded_rides
    ]
    messages_df = create_source_df(spark, "ride_avro_messages", *rows).repartition(1)
    narrow_schema = record_schema(*READER[:3])
    wide_df = avro_messages.decode(
        messages_df,
        create_registry_df(
            spark, narrow_schema, record_schema(*extra_fields, *READER[:3])
        ),
    )
    narrow_df = avro_messages.decode(
        messages_df, create_registry_df(spark, narrow_schema)
    )
    assert get_physical_plan(wide_df).count("\n") == get_physical_plan(narrow_df).count(
        "\n"
    )
    assert {
        repr(miles) for (miles,) in to_tuples(wide_df.select("trip_distance"))
    } == set(map(repr, distances))


def test_running_stream_picks_up_new_schemas_and_dead_letters_unknown_ones(
    spark, tmp_path
):
    def publish_and_process(schema_id, *values):
        avro_types = {str: "string", int: "int", float: "double"}
        payload = b"".join(
            avro.encode(value, avro_types[type(value)]) for value in values
        )
        topic.publish(
            create_source_df(
                spark,
                "ride_avro_messages",
                {"schema_id": schema_id, "payload": payload},
            )
        )
        query.processAllAvailable()

    schema_texts = [record_schema(*READER[:3])]
    output_dir = str(tmp_path / "totals")
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), AVRO_MESSAGE)
    run = StreamRun(str(tmp_path / "job"), every="0 seconds")
    query = counts.start_vendor_totals(
        topic.stream(),
        lambda: create_registry_df(spark, *schema_texts),
        output_dir,
        run,
    )
    try:
        publish_and_process(1, "2", 1, 1.5)
        schema_texts.append(record_schema(*READER[2::-1]))
        publish_and_process(2, 2.5, 3, "2")
        publish_and_process(3, "x")
    finally:
        query.stop()
    assert to_tuples(counts.vendor_total_table(spark, output_dir).read()) == [
        ("2", 2, 4, 4.0)
    ]
    expected = [
        (*message, "unknown_schema")
        for message in to_tuples(topic.read().filter("schema_id = 3"))
    ]
    assert to_tuples(counts.dead_letter_log(spark, output_dir).read()) == expected


def test_published_payloads_match_standard_avro_encoding(spark, any_data_dir):
    trips = to_tuples(
        run_sql(
            "SELECT vendorid::VARCHAR, passenger_count, trip_distance FROM yellow_trips",
            any_data_dir,
        )
    )
    expected = [
        (trip[0], b"".join(map(avro.encode, trip, ["string", "int", "double"])).hex())
        for trip in trips
        if None not in trip
    ]
    assert_same_rows(queries.publish_rides_avro(spark, any_data_dir), expected)


def test_extreme_values_are_encoded_exactly(spark):
    field_types = {"a": "string", "b": "int", "c": "long", "d": "double"}
    rows = [
        ("", -(2**31), -(2**63), -0.0),
        ("ü" * 9000, 2**31 - 1, 2**63 - 1, 5e-324),
        ("2", 64, -8193, float("-inf")),
    ]
    df = create_small_df(spark, rows, "a string, b int, c bigint, d double")
    encoded = to_tuples(df.selectExpr(avro_messages.encode_record_sql(field_types)))
    assert encoded == [
        (b"".join(map(avro.encode, row, field_types.values())),) for row in rows
    ]


def test_published_rides_can_be_decoded_as_a_stream(spark, odd_data_dir, tmp_path):
    ride = {"vendorid": 2, "passenger_count": 1, "trip_distance": 1.5}
    topic = FolderTopic.create(spark, str(tmp_path / "topic"), AVRO_MESSAGE)
    trips_df = create_source_df(
        spark, "yellow_trips", ride, ride | {"passenger_count": None}
    )
    assert producers.publish_short_rides(trips_df, topic, 1, NOON) == {
        "published": 1,
        "unfit": 1,
    }
    assert topic.read().first().payload.hex() == "023202000000000000f83f"

    rides_df = avro_messages.decode(
        topic.stream(), read_source(spark, odd_data_dir, "ride_schemas")
    )
    StreamRun(str(tmp_path / "job")).to_parquet(
        rides_df, str(tmp_path / "out")
    ).awaitTermination()
    assert [
        row[-5:] for row in to_tuples(spark.read.parquet(str(tmp_path / "out")))
    ] == [("ok", "2", 1, 1.5, None)]
