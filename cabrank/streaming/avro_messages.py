"""Avro message encoding and decoding, schema registry table parsing and schema compatibility checks.

Records are flat, with fields of type string, int, long or double, each of which may be optional.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, when

from cabrank.functions import avro_values
from cabrank.operators.sizing import broadcast_if_small

SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "double": "double"}

_TYPE_PATTERN = f'"({"|".join(SPARK_TYPES)})"'
_FIELD_TYPE_PATTERN = rf'^(?:{"|".join(SPARK_TYPES)}|\[\s*(?:"null"\s*,\s*{_TYPE_PATTERN}|{_TYPE_PATTERN}\s*,\s*"null")\s*\])\z'


@dataclass(frozen=True)
class ReaderField:
    """A field in the reader schema. An optional field is null if it is missing from the writer schema."""

    name: str
    type: str
    optional: bool = False
    aliases: tuple[str, ...] = ()


SHORT_RIDE_RECORD = {
    "vendor_id": "string",
    "passenger_count": "int",
    "trip_distance": "double",
}

SHORT_RIDE_READER = (
    ReaderField("vendor_id", "string", aliases=("vendorId",)),
    ReaderField("passenger_count", "int"),
    ReaderField("trip_distance", "double"),
    ReaderField("pu_location_id", "long", optional=True),
)


def parse_registry(schemas: DataFrame) -> DataFrame:
    """Return `schema_id` and `fields` for each registered schema that is a valid flat record.

    Each field has a `name`, `type`, `has_default` and, if it is optional, the `null_branch` byte in hex.
    """
    record = from_json("schema_text", "type string, fields array<map<string, string>>")
    is_valid = f"""
        json_array_length(concat('[', schema_text, ']')) = 1 AND record.type = 'record'
        AND forall(record.fields, f -> f.name IS NOT NULL AND f.type RLIKE r'{_FIELD_TYPE_PATTERN}')
        AND array_size(array_distinct(transform(record.fields, f -> f.name))) = array_size(record.fields)"""
    fields_sql = rf"""
        transform(record.fields, f -> named_struct(
            'name', f.name,
            'type', regexp_substr(f.type, '{"|".join(SPARK_TYPES)}'),
            'has_default', map_contains_key(f, 'default'),
            'null_branch', CASE WHEN f.type RLIKE r'^\[\s*"null"' THEN '00' WHEN f.type LIKE '[%' THEN '02' END
        )) AS fields"""
    return (
        schemas.withColumn("record", record)
        .filter(is_valid)
        .selectExpr("schema_id", fields_sql)
    )


def _is_compatible_sql(
    writer_field: str, reader_type: str, reader_is_optional: str
) -> str:
    """Build SQL that checks if a writer field is readable as `reader_type`, directly or by numeric promotion."""
    is_promotable = f"concat({writer_field}.type, '>', {reader_type}) IN ('int>long', 'int>double', 'long>double')"
    return f"(({writer_field}.type = {reader_type} OR {is_promotable}) AND ({reader_is_optional} OR {writer_field}.null_branch IS NULL))"


def _first_incompatible_field_sql(reader_fields: str, writer_fields: str) -> str:
    is_compatible = _is_compatible_sql("w", "r.type", "r.null_branch IS NOT NULL")
    has_compatible_field = (
        f"exists({writer_fields}, w -> w.name = r.name AND {is_compatible})"
    )
    is_resolvable = f"IF(array_contains({writer_fields}.name, r.name), {has_compatible_field}, r.has_default)"
    return f"get(filter({reader_fields}, r -> NOT {is_resolvable}), 0).name"


def build_compatibility_matrix(schemas: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the compatibility and affected message count for each pair of valid reader and writer schemas.

    The output size is quadratic in the registry size. Messages only contribute a count per schema id.
    """
    registry = parse_registry(schemas)
    message_counts = messages.groupBy("schema_id").count()
    writer_schemas = registry.join(message_counts, "schema_id", "left").toDF(
        "writer_id", "writer", "written"
    )
    return (
        registry.toDF("reader_id", "reader")
        .crossJoin(writer_schemas)
        .withColumn(
            "blocking_field", expr(_first_incompatible_field_sql("reader", "writer"))
        )
        .selectExpr(
            "reader_id",
            "writer_id",
            "blocking_field IS NULL AS can_read",
            "blocking_field",
            f"blocking_field IS NULL AND {_first_incompatible_field_sql('writer', 'reader')} IS NULL AS fully_compatible",
            "coalesce(written, 0) AS writer_messages",
        )
    )


def encode_record_sql(fields: Mapping[str, str]) -> str:
    """Build SQL that encodes a record of required fields as Avro binary, from the columns of the same names."""
    return f"unhex(concat({', '.join(avro_values.encode_sql(name, avro_type) for name, avro_type in fields.items())}))"


def _field_offsets_sql() -> str:
    """Build SQL for the starting byte offset of each writer field, plus the offset just past the last field.

    Offsets become null where the payload doesn't match the schema.
    """
    offset = "element_at(starts, -1)"
    branch = f"hex(substr(payload, {offset}, 1))"
    end = avro_values.value_end_sql(
        "payload", f"{offset} + int(field.null_branch IS NOT NULL)", "field.type"
    )
    next_offset = f"""CASE WHEN field.null_branch = {branch} THEN {offset} + 1
                    WHEN field.null_branch IS NULL OR {branch} IN ('00', '02') THEN {end} END"""
    return f"aggregate(fields, array(1), (starts, field) -> array_append(starts, {next_offset}))"


def _decode_field_sql(field: ReaderField) -> str:
    writer_field = f"get(fields, _at_{field.name})"
    start = f"get(_starts, _at_{field.name})"
    offset = f"{start} + int({writer_field}.null_branch IS NOT NULL)"
    value = avro_values.decode_sql("payload", offset, field.type)
    if field.type == "double":
        value = f"IF({writer_field}.type = 'double', {value}, {avro_values.decode_sql('payload', offset, 'long')})"
    is_null = f"{start} IS NULL OR {writer_field}.null_branch <=> hex(substr(payload, {start}, 1))"
    return f"IF(status <> 'ok' OR {is_null}, NULL, CAST({value} AS {SPARK_TYPES[field.type]})) AS {field.name}"


def decode(
    messages: DataFrame,
    schemas: DataFrame,
    reader: Sequence[ReaderField] = SHORT_RIDE_READER,
) -> DataFrame:
    """Decode a batch or stream of messages into the reader's fields, using each message's writer schema.

    The payload is replaced by a `status`: 'no_payload', 'unknown_schema', 'incompatible', 'corrupt' or 'ok'.
    The fields are null unless it is 'ok'; a bad message never fails the job. Field offsets are computed from
    each message's own schema, so neither the query plan nor the decoding cost depends on other registered schemas.
    """
    registry = parse_registry(schemas)
    compatibility_checks = []
    for field in reader:
        positions = ", ".join(
            f"nullif(array_position(fields.name, '{name}'), 0)"
            for name in (field.name, *field.aliases)
        )
        registry = registry.withColumn(
            f"_at_{field.name}", expr(f"int(coalesce({positions})) - 1")
        )
        is_compatible = _is_compatible_sql(
            f"get(fields, _at_{field.name})", f"'{field.type}'", str(field.optional)
        )
        compatibility_checks.append(
            f"IF(_at_{field.name} IS NULL, {field.optional}, {is_compatible})"
        )
    writer_schemas = registry.withColumn(
        "_compatible", expr(" AND ".join(compatibility_checks))
    )

    df = messages.join(broadcast_if_small(writer_schemas), "schema_id", "left")
    df = df.withColumn("_starts", when(col("_compatible"), expr(_field_offsets_sql())))
    status = """CASE WHEN payload IS NULL THEN 'no_payload' WHEN fields IS NULL THEN 'unknown_schema'
                     WHEN NOT _compatible THEN 'incompatible'
                     WHEN element_at(_starts, -1) = length(payload) + 1 THEN 'ok' ELSE 'corrupt' END"""
    envelope = [name for name in messages.columns if name != "payload"]
    return df.withColumn("status", expr(status)).selectExpr(
        *envelope, "status", *map(_decode_field_sql, reader)
    )
