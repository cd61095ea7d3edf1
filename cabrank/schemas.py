"""Source data schemas, with columns in file order. All timestamps are wall-clock times with no time zone."""

from collections.abc import Mapping

Columns = Mapping[str, str]

YELLOW_COLUMNS: Columns = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

GREEN_COLUMNS: Columns = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "int",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "int",
    "trip_type": "int",
    "congestion_surcharge": "double",
}

FHV: Columns = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "int",
    "affiliated_base_number": "string",
}

FHVHV_SHORT_COLUMNS: Columns = {**FHV, "sr_flag": "string"}

FHVHV_COLUMNS: Columns = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
    "access_a_ride_flag": "string",
    "wav_request_flag": "string",
    "wav_match_flag": "string",
}

ZONE_LOOKUP_COLUMNS: Columns = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

TIP_FEATURES: Columns = {
    "passenger_count": "int",
    "trip_distance": "double",
    "pulocationid": "string",
    "dolocationid": "string",
    "payment_type": "string",
    "fare_amount": "double",
    "tolls_amount": "double",
}

# JSON payload fields. Names are case-sensitive and must match the messages exactly.
RIDE_PAYLOAD: Columns = {
    "VendorID": "string",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "string",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
PICKUP_PAYLOAD: Columns = {
    "PULocationID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
}

ENVELOPE: Columns = {
    "log_offset": "bigint",
    "topic_partition": "int",
    "msg_key": "string",
    "msg_time": "timestamp_ntz",
}
JSON_MESSAGE: Columns = {**ENVELOPE, "payload": "string"}
AVRO_MESSAGE: Columns = {**ENVELOPE, "schema_id": "bigint", "payload": "binary"}

LOADED_AT = "record_loaded_at"
LOADED_SOURCES = ("green_trips", "yellow_trips", "fhv_trips")


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


CSV_LAYOUTS: Mapping[str, Columns] = {
    "yellow": YELLOW_COLUMNS,
    "green": GREEN_COLUMNS,
    "fhv": FHV,
    "fhvhv": FHVHV_SHORT_COLUMNS,
}

SOURCE_TABLES: Mapping[str, Columns] = {
    "yellow_trips": {**YELLOW_COLUMNS, LOADED_AT: "timestamp_ntz"},
    "green_trips": {**GREEN_COLUMNS, LOADED_AT: "timestamp_ntz"},
    "fhv_trips": {**FHV, LOADED_AT: "timestamp_ntz"},
    "fhvhv_trips": FHVHV_COLUMNS,
    "taxi_zones": ZONE_LOOKUP_COLUMNS,
    "trip_csv_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "ride_messages": JSON_MESSAGE,
    "pickup_messages": JSON_MESSAGE,
    "ride_avro_messages": AVRO_MESSAGE,
    "ride_schemas": {
        "schema_id": "bigint",
        "schema_version": "int",
        "schema_text": "string",
    },
    "tip_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "instances": f"array<struct<{to_ddl(TIP_FEATURES)}>>",
    },
}
