"""A byte-level reference Avro codec for verifying the column expressions. All messages are synthetic."""

import io
import json
import random
import struct

OPTIONAL_LONG = ["null", "long"]


def record(*fields: tuple) -> str:
    """Build an Avro record schema as JSON from (name, type) or (name, type, default) tuples."""
    field_specs = [
        dict(zip(("name", "type", "default"), field, strict=False)) for field in fields
    ]
    return json.dumps({"type": "record", "name": "Ride", "fields": field_specs})


_VENDOR = ("vendor_id", "string")
_PASSENGERS = ("passenger_count", "int")
_DISTANCE = ("trip_distance", "double")

VALID_SCHEMAS = {
    1: record(_VENDOR, _PASSENGERS, _DISTANCE),
    2: record(
        ("vendorId", "string"),
        _PASSENGERS,
        _DISTANCE,
        ("pu_location_id", OPTIONAL_LONG, None),
    ),
    3: record(("vendor_id", "int"), _PASSENGERS, _DISTANCE),
    4: record(
        ("trip_distance", "long"),
        ("note", "string"),
        ("pu_location_id", "int"),
        _PASSENGERS,
        _VENDOR,
    ),
    5: record(_VENDOR, _DISTANCE),
    6: record(_VENDOR, _PASSENGERS, ("trip_distance", OPTIONAL_LONG)),
    7: record(
        ("pu_location_id", ["long", "null"]),
        _VENDOR,
        ("passenger_count", "int", 1),
        _DISTANCE,
    ),
}
SCHEMAS = VALID_SCHEMAS | {
    8: VALID_SCHEMAS[1][:-5],
    9: record(_VENDOR, ("stops", {"type": "array", "items": "long"})),
    10: record(_VENDOR, _VENDOR),
    11: '"string"',
}

_VALUES = {
    "string": ["", "2", "Tür", "x" * 200],
    "int": [0, -1, 63, 64, -65, 2**31 - 1, -(2**31)],
    "long": [0, 300, 2**63 - 1, -(2**63)],
    "double": [0.0, 1.5, -4.25, 0.1, 5e-324, 1.7976931348623157e308],
    "null": [None],
}


def encode(value: object, kind: str | list[str]) -> bytes:
    if isinstance(kind, list):
        branch = kind.index("null") if value is None else 1 - kind.index("null")
        return encode(branch, "int") + (
            b"" if value is None else encode(value, kind[branch])
        )
    if kind == "double":
        return struct.pack("<d", value)
    if kind == "string":
        return encode(len(value.encode()), "long") + value.encode()
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def _read_bytes(source: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(source.getvalue()) - source.tell():
        raise ValueError("too few bytes")
    return source.read(size)


def _read_value(source: io.BytesIO, kind: str | list[str]) -> object:
    if isinstance(kind, list):
        return _read_value(source, kind[[0, 2].index(_read_bytes(source, 1)[0])])
    if kind == "null":
        return None
    if kind == "double":
        return struct.unpack("<d", _read_bytes(source, 8))[0]
    if kind == "string":
        return _read_bytes(source, _read_value(source, "long")).decode()
    zigzag, shift, byte = 0, 0, 128
    while byte >= 128:
        (byte,) = _read_bytes(source, 1)
        zigzag = zigzag + (byte % 128 << shift)
        shift = shift + 7
    if zigzag >= 2 ** (32 if kind == "int" else 64):
        raise ValueError("number out of range")
    return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2


def decode(payload: bytes, fields: list[dict]) -> dict | None:
    """Decode a single record, returning None if the payload is malformed or has trailing bytes."""
    source = io.BytesIO(payload)
    try:
        values = {field["name"]: _read_value(source, field["type"]) for field in fields}
    except ValueError:
        return None
    return None if source.read() else values


def generate_edge_case_messages(rng: random.Random) -> list[tuple]:
    """Generate (schema ID, payload) pairs covering valid records, truncation, trailing bytes and random bytes."""
    messages = [
        (schema_id, payload)
        for schema_id in (None, 99, *SCHEMAS)
        for payload in (None, b"", b"\xff" * 12)
    ]
    for schema_id, schema_json in VALID_SCHEMAS.items():
        for _ in range(25):
            payload = b""
            for field in json.loads(schema_json)["fields"]:
                kind = (
                    rng.choice(field["type"])
                    if isinstance(field["type"], list)
                    else field["type"]
                )
                payload += encode(rng.choice(_VALUES[kind]), field["type"])
            truncated = payload[: rng.randrange(len(payload))]
            messages += [
                (schema_id, variant)
                for variant in (payload, truncated, payload + b"\0", rng.randbytes(11))
            ]
    return messages
