"""JSON message decoding for both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from cabrank.functions.json_values import field_sql, is_object_sql, parse_payload
from cabrank.schemas import RIDE_PAYLOAD, Columns


def ride_fields(*names: str) -> Columns:
    """Return a subset of the ride schema, so the parser can skip fields a job doesn't need."""
    return {name: RIDE_PAYLOAD[name] for name in names}


def decode(messages: DataFrame, fields: Columns) -> DataFrame:
    """Parse `fields` into lowercase columns and add `readable`, true if the payload is a single JSON object."""
    # Filters and projections aren't pushed down through a generator, so each payload is parsed only once.
    parsed_df = messages.withColumn(
        "_parsed", explode(array(parse_payload(col("payload"), fields)))
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_parsed)",
        f"{is_object_sql('_parsed', 'payload')} AS readable",
        *(
            f"{field_sql('_parsed', name, data_type)} AS `{name.lower()}`"
            for name, data_type in fields.items()
        ),
    )


def readable(messages: DataFrame, fields: Columns) -> DataFrame:
    """Keep messages whose payload is a single JSON object, replacing the payload with the parsed `fields`."""
    return decode(messages, fields).filter("readable").drop("readable", "payload")


def parse_zone_key(key: Column) -> Column:
    """Parse a message key as a zone ID. Return null unless it is a canonical integer (not `077` or `77 `)."""
    zone_id = key.try_cast("bigint")
    return when(zone_id.cast("string") == key, zone_id)
