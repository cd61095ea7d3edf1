"""DuckDB SQL equivalents of the warehouse queries."""

from cabrank.plans.ingest.equivalent_sql import parsed_lines_sql
from cabrank.schemas import YELLOW_COLUMNS


def _partition_sizes_sql(partition_expr: str, alias: str) -> str:
    return f"""
        SELECT 'yellow_trips_partitioned' AS table_name, {alias}, count(*) AS total_rows,
               row_number() OVER (ORDER BY count(*) DESC, {alias} NULLS LAST) AS sort_position
        FROM (SELECT {partition_expr} AS {alias} FROM yellow_trips) GROUP BY {alias}"""


EXTERNAL_YELLOW_TRIPS = f"SELECT {', '.join(YELLOW_COLUMNS)} FROM {parsed_lines_sql('yellow', '(2019|2020)/')} WHERE is_valid"

EXTERNAL_FHV_COUNTS = f"""
SELECT count(*) AS trips, count(DISTINCT dispatching_base_num) AS distinct_bases
FROM {parsed_lines_sql("fhv", "2019/")} WHERE is_valid"""

DAILY_PARTITION_SIZES = _partition_sizes_sql(
    "CAST(tpep_pickup_datetime AS DATE)", "partition_date"
)

ZONE_RANGE_PARTITION_SIZES = _partition_sizes_sql(
    "CAST(floor(pulocationid / 20) * 20 AS BIGINT)", "first_zone"
)

JUNE_VENDORS = """
SELECT vendorid FROM yellow_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2019-06' GROUP BY vendorid"""

FIRST_VENDOR_TRIP_COUNT = """
SELECT count(*) AS trips FROM yellow_trips
WHERE vendorid = 1 AND strftime(tpep_pickup_datetime, '%Y-%m') BETWEEN '2019-06' AND '2020-12'"""

AUDITED_BASE_TRIP_COUNTS = """
SELECT unnest(['plain', 'partitioned_clustered']) AS layout, count(*) AS trips FROM fhv_trips
WHERE dispatching_base_num IN ('B00987', 'B02279', 'B02060')
  AND dropoff_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND dropoff_datetime <= TIMESTAMP '2019-03-31 00:00:00'"""

SOURCE_TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {table})) AS column_count,
               count(*) AS row_count FROM {table}"""
    for table in ("yellow_trips", "green_trips", "fhv_trips", "taxi_zones")
)

LOAD_MONTH_EXPIRY = """
SELECT load_month, load_month < DATE '2020-08-01' AS expired, count(*) AS rows_before,
       count(*) FILTER (load_month >= DATE '2020-08-01') AS rows_after
FROM (SELECT CAST(date_trunc('month', record_loaded_at) AS DATE) AS load_month FROM yellow_trips)
GROUP BY load_month"""

TRIPS_LEFT_AFTER_DELETE = (
    "SELECT * FROM yellow_trips WHERE pulocationid IS DISTINCT FROM 142"
)

NESTED_ZONE_DAYS = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pulocationid, borough, zone_name, count(*) AS trip_count,
       list({'pickup_datetime': tpep_pickup_datetime, 'dropoff_datetime': tpep_dropoff_datetime,
             'dolocationid': dolocationid, 'total_amount': total_amount}
            ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime NULLS FIRST, dolocationid NULLS FIRST,
                     total_amount NULLS FIRST) AS trips
FROM yellow_trips LEFT JOIN taxi_zones ON locationid = pulocationid
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL"""

NESTED_ZONE_DAY_PAGES = """
WITH numbered AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pulocationid,
           {'pickup_datetime': tpep_pickup_datetime, 'dropoff_datetime': tpep_dropoff_datetime,
            'dolocationid': dolocationid, 'total_amount': total_amount} AS trip,
           row_number() OVER (
               PARTITION BY CAST(tpep_pickup_datetime AS DATE), pulocationid
               ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime NULLS FIRST, dolocationid NULLS FIRST,
                        total_amount NULLS FIRST) AS trip_no
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT pickup_date, pulocationid, (trip_no - 1) // 10000 + 1 AS page_no, borough, zone_name,
       count(*) AS trip_count, list(trip ORDER BY trip_no) AS trips
FROM numbered LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ALL"""
