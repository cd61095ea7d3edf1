"""Batch DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from cabrank.plans.ingest.equivalent_sql import VALID_YELLOW_LINES, try_cast_sql
from cabrank.schemas import PICKUP_PAYLOAD, RIDE_PAYLOAD, Columns

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "timestamp_ntz": "'VARCHAR'",
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _json_field_sql(name: str, data_type: str) -> str:
    text = f"(body ->> '{name}')"
    value = (
        f"TRY_CAST({text} AS DOUBLE)"
        if data_type == "double"
        else try_cast_sql(text, data_type)
    )
    return f"CASE WHEN json_type(body, '$.{name}') IN ({_JSON_TYPES[data_type]}) THEN {value} END AS {name.lower()}"


def _readable_messages_sql(table: str, fields: Columns) -> str:
    return f"""(
        SELECT log_offset, topic_partition, msg_key, msg_time, {", ".join(_json_field_sql(*field) for field in fields.items())}
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS body FROM {table})
        WHERE json_type(body) = 'OBJECT')"""


_RIDES = _readable_messages_sql("ride_messages", RIDE_PAYLOAD)
_PICKUPS = _readable_messages_sql("pickup_messages", PICKUP_PAYLOAD)
_KEYED_RIDES = f"(SELECT * FROM {_RIDES} WHERE msg_key IS NOT NULL)"

PUBLISHED_RIDES = f"""
SELECT CAST(dolocationid AS VARCHAR) AS msg_key, TIMESTAMP '2021-08-01 12:00:00' AS msg_time,
       * REPLACE (CAST(vendorid AS VARCHAR) AS vendorid, CAST(payment_type AS VARCHAR) AS payment_type,
                  CAST(ratecodeid AS BIGINT) AS ratecodeid,
                  TIMESTAMP '2021-08-01 11:40:00' AS tpep_pickup_datetime,
                  TIMESTAMP '2021-08-01 12:00:00' AS tpep_dropoff_datetime)
FROM ({VALID_YELLOW_LINES})"""

PUBLISHED_PICKUPS = """
SELECT CAST(pulocationid AS VARCHAR) AS msg_key, trips.tpep_pickup_datetime AS msg_time, pulocationid,
       date_trunc('second', trips.tpep_pickup_datetime) AS tpep_pickup_datetime
FROM yellow_trips trips WHERE pulocationid IS NOT NULL AND trips.tpep_pickup_datetime IS NOT NULL"""

DECODED_RIDES = f"SELECT * EXCLUDE (topic_partition) FROM {_RIDES}"

ARCHIVED_MESSAGES = (
    "SELECT *, strftime(msg_time, '%Y-%m') AS msg_month FROM ride_messages"
)

COMPACTED_MESSAGES = """
SELECT * FROM ride_messages
WHERE payload IS NOT NULL
  AND log_offset IN (SELECT max(log_offset) FROM ride_messages WHERE msg_key IS NOT NULL GROUP BY msg_key)"""

SUBSCRIBED_RIDES = f"""
WITH rides AS (SELECT log_offset, vendorid, trip_distance, payment_type FROM {_RIDES})
SELECT 'earliest' AS start_mode, * FROM rides
UNION ALL
SELECT 'latest', * FROM rides
WHERE log_offset >= (SELECT min(log_offset) FROM ride_messages WHERE year(msg_time) >= 2020)"""

LATEST_RIDES = f"""
SELECT msg_key, log_offset, msg_time, vendorid, tpep_dropoff_datetime, total_amount
FROM (FROM {_KEYED_RIDES} QUALIFY log_offset = max(log_offset) OVER (PARTITION BY msg_key)) latest
WHERE NOT EXISTS (
    FROM ride_messages later
    WHERE later.msg_key = latest.msg_key AND later.log_offset > latest.log_offset AND later.payload IS NULL)"""

ZONED_RIDES = f"""
SELECT log_offset, msg_time, vendorid, total_amount, locationid, borough, zone_name
FROM {_RIDES} JOIN taxi_zones ON msg_key = CAST(locationid AS VARCHAR)"""

RIDES_PER_KEY = (
    f"SELECT msg_key, count(*) AS ride_count FROM {_KEYED_RIDES} GROUP BY ALL"
)

COUNT_UPDATES = f"""
SELECT log_offset, msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY log_offset) AS ride_count
FROM {_KEYED_RIDES}"""

RIDES_PER_VENDOR = f"SELECT vendorid, count(*) AS ride_count FROM {_RIDES} WHERE vendorid IS NOT NULL GROUP BY ALL"

CARD_AND_CASH_RIDES = f"""
SELECT payment_type, count(*) AS ride_count FROM {_RIDES} WHERE payment_type IN ('1', '2') GROUP BY ALL"""

TUMBLING_COUNTS = f"""
SELECT msg_key, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS ride_count
FROM (SELECT msg_key, time_bucket(INTERVAL 10 SECOND, msg_time) AS window_start FROM {_KEYED_RIDES})
GROUP BY ALL"""

HOPPING_COUNTS = f"""
SELECT msg_key, window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS ride_count
FROM (SELECT msg_key, time_bucket(INTERVAL 5 SECOND, msg_time) - to_seconds(unnest([0, 5])) AS window_start
      FROM {_KEYED_RIDES})
GROUP BY ALL"""

SLIDING_COUNTS = f"""
SELECT DISTINCT msg_key, msg_time - INTERVAL 10 SECOND AS window_start, msg_time AS window_end,
       count(*) OVER (PARTITION BY msg_key ORDER BY msg_time RANGE INTERVAL 10 SECOND PRECEDING) AS ride_count
FROM {_KEYED_RIDES}"""

WINDOW_GRACE_AUDIT = f"""
SELECT msg_key, window_start, count(*) FILTER (clock < window_start + INTERVAL 15 SECOND) AS accepted_count,
       count(*) FILTER (clock >= window_start + INTERVAL 15 SECOND) AS dropped_count
FROM (SELECT msg_key, time_bucket(INTERVAL 10 SECOND, msg_time) AS window_start,
             max(msg_time) OVER (PARTITION BY topic_partition ORDER BY log_offset) AS clock
      FROM {_KEYED_RIDES})
GROUP BY msg_key, window_start"""

LATE_MESSAGES_PER_GRACE = " UNION ALL ".join(
    f"""(WITH clocked AS (
             SELECT msg_time, max(msg_time) OVER (PARTITION BY topic_partition ORDER BY log_offset) AS clock
             FROM {topic})
         SELECT '{topic}' AS topic, grace_seconds, (SELECT count(*) FROM clocked) AS messages,
                (SELECT count(*) FROM clocked WHERE msg_time + to_seconds(grace_seconds) < clock) AS late_messages
         FROM (SELECT unnest([0, 5, 60, 300, 3600, 86400]::BIGINT[]) AS grace_seconds))"""
    for topic in ("ride_messages", "pickup_messages", "ride_avro_messages")
)

PAYMENT_SESSIONS = f"""
WITH gaps AS (
    SELECT payment_type, msg_time,
           epoch_us(msg_time) - epoch_us(lag(msg_time) OVER (PARTITION BY payment_type ORDER BY msg_time)) AS gap
    FROM {_RIDES} WHERE payment_type IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY payment_type ORDER BY msg_time) AS session_no
    FROM gaps
)
SELECT payment_type, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS ride_count
FROM numbered GROUP BY payment_type, session_no"""


def _pairs(how: str) -> str:
    return f"""
        SELECT ride.log_offset AS ride_offset, pickup.log_offset AS pickup_offset, vendorid, pickup.pulocationid,
               pickup.tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS last_dropoff_time
        FROM {_RIDES} ride {how} JOIN {_PICKUPS} pickup
          ON ride.msg_key = CAST(pickup.pulocationid AS VARCHAR)
         AND abs(epoch_us(ride.msg_time) - epoch_us(pickup.msg_time)) <= 1200000000
         AND abs(epoch(tpep_dropoff_datetime) - epoch(pickup.tpep_pickup_datetime)) < 660"""


INNER_JOIN_PAIRS = _pairs("INNER")

LEFT_JOIN_PAIRS = _pairs("LEFT")

FULL_JOIN_PAIRS = _pairs("FULL")

ZONE_PEAKS = f"""
SELECT msg_key, sum(rides)::BIGINT AS ride_count, count(*) AS active_windows, sum(rides)::BIGINT AS windowed_rides,
       max(rides) AS peak_rides, first(window_start ORDER BY rides DESC, window_start) AS peak_window_start
FROM (SELECT msg_key, window_start, ride_count AS rides FROM ({TUMBLING_COUNTS})) GROUP BY msg_key"""

PICKUPS_WITH_LAST_RIDE = f"""
WITH changes AS (
    SELECT msg_key, log_offset, log_offset AS ride_offset, vendorid, tpep_dropoff_datetime FROM {_KEYED_RIDES}
    UNION ALL SELECT msg_key, log_offset, NULL, NULL, NULL FROM ride_messages WHERE payload IS NULL
)
SELECT pickup.log_offset AS pickup_offset, pulocationid, tpep_pickup_datetime AS pickup_time,
       ride_offset, vendorid, tpep_dropoff_datetime AS last_dropoff_time
FROM {_PICKUPS} pickup
ASOF LEFT JOIN changes ON changes.msg_key = CAST(pulocationid AS VARCHAR) AND pickup.log_offset >= changes.log_offset"""

JOIN_GRACE_AUDIT = f"""
WITH clocked AS (
    SELECT *, max(msg_time) OVER (ORDER BY log_offset, is_pickup) AS clock
    FROM (SELECT log_offset, false AS is_pickup, msg_time FROM {_RIDES}
          UNION ALL SELECT log_offset, true, msg_time FROM {_PICKUPS})
), judged AS (
    SELECT pulocationid, greatest(ride.clock, pickup.clock) - INTERVAL 25 MINUTE
                         > IF(ride_offset <= pickup_offset, ride.msg_time, pickup.msg_time) AS is_lost
    FROM ({INNER_JOIN_PAIRS})
    JOIN clocked ride ON ride.log_offset = ride_offset AND NOT ride.is_pickup
    JOIN clocked pickup ON pickup.log_offset = pickup_offset AND pickup.is_pickup
)
SELECT pulocationid, count(*) FILTER (NOT is_lost) AS kept_pairs, count(*) FILTER (is_lost) AS lost_pairs
FROM judged GROUP BY ALL"""
