"""DuckDB SQL equivalents of the warehouse models."""

from cabrank.functions.trips import PAYMENT_TYPES
from cabrank.plans.ingest.equivalent_sql import parsed_lines_sql
from cabrank.plans.reports.equivalent_sql import monthly_sums_sql
from cabrank.schemas import SOURCE_TABLES

TIMESTAMP_PREFIXES = {"green_trips": "lpep", "yellow_trips": "tpep"}


def copy_number(table: str, prefer: str = "") -> str:
    """Return a `row_number()` expression partitioned by trip key. Deduplication keeps row 1."""
    order_by = ", ".join(f"{name} NULLS LAST" for name in SOURCE_TABLES[table])
    return f"row_number() OVER (PARTITION BY vendorid, {TIMESTAMP_PREFIXES[table]}_pickup_datetime ORDER BY {prefer} {order_by})"


def _deduplicate_sql(table: str, prefer: str = "") -> str:
    return f"SELECT * FROM {table} WHERE vendorid IS NOT NULL QUALIFY {copy_number(table, prefer)} = 1"


def _trip_id_sql(provider_column: str, pickup_column: str) -> str:
    return f"md5(concat({provider_column}, '-', strftime({pickup_column}, '%Y-%m-%d %H:%M:%S'))) AS tripid"


def _cast_decimals_sql(*columns: str) -> str:
    return ", ".join(
        f"TRY_CAST({column} AS DECIMAL(38, 9)) AS {column}" for column in columns
    )


def _staging_sql(table: str, prefer: str = "", extra_columns: str = "") -> str:
    prefix = TIMESTAMP_PREFIXES[table]
    return f"""
        SELECT {_trip_id_sql("vendorid", f"{prefix}_pickup_datetime")}, vendorid, ratecodeid,
               pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
               {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
               store_and_fwd_flag, passenger_count, {_cast_decimals_sql("trip_distance")},
               {"trip_type" if table == "green_trips" else "1"} AS trip_type,
               {_cast_decimals_sql("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")},
               {_cast_decimals_sql("improvement_surcharge", "total_amount")}, payment_type,
               (MAP {PAYMENT_TYPES})[payment_type] AS payment_type_description,
               {_cast_decimals_sql("congestion_surcharge")} {extra_columns}
        FROM ({_deduplicate_sql(table, prefer)})"""


def _facts_sql(trips_sql: str, leading_columns: str) -> str:
    return f"""
        SELECT {leading_columns}, pickup_locationid, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
               dropoff_locationid, destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone,
               trips.* EXCLUDE ({leading_columns}, pickup_locationid, dropoff_locationid)
        FROM ({trips_sql}) trips
        JOIN taxi_zones origin ON origin.locationid = pickup_locationid
        JOIN taxi_zones destination ON destination.locationid = dropoff_locationid
        WHERE 'Unknown' NOT IN (origin.borough, destination.borough)"""


def _cab_facts_sql(prefer: str = "", extra_columns: str = "") -> str:
    trips_sql = f"""SELECT 'Green' AS service_type, * FROM ({_staging_sql("green_trips", prefer, extra_columns)})
                UNION ALL SELECT 'Yellow', * FROM ({_staging_sql("yellow_trips", prefer, extra_columns)})"""
    return _facts_sql(trips_sql, "tripid, vendorid, service_type, ratecodeid")


STAGED_GREEN_TRIPS = _staging_sql("green_trips")

STAGED_YELLOW_TRIPS = _staging_sql("yellow_trips")

STAGED_FHV_TRIPS = f"""
SELECT {_trip_id_sql("dispatching_base_num", "pickup_datetime")}, dispatching_base_num AS tlc_license,
       pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, sr_flag AS shared_flag
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL AND year(pickup_datetime) = 2019"""

ZONE_DIMENSION = "SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone) FROM taxi_zones"

TRIP_FACTS = _cab_facts_sql()

CURRENT_TRIP_FACTS = _cab_facts_sql("record_loaded_at DESC,", ", record_loaded_at")

FHV_FACTS = _facts_sql(
    f"SELECT 'FHV' AS service_type, * FROM ({STAGED_FHV_TRIPS})",
    "tripid, tlc_license, service_type",
)

FIRST_DELIVERED_YELLOW_TRIPS = _deduplicate_sql("yellow_trips", "record_loaded_at,")

MONTHLY_ZONE_REVENUE = f"""
SELECT pickup_zone AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type, {monthly_sums_sql("sum({})")},
       count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM ({TRIP_FACTS}) GROUP BY ALL"""

SERVICE_SHARES = f"""
SELECT service_type, count(*) AS trips, CAST(sum(count(*)) OVER () AS BIGINT) AS all_trips,
       100 * trips / all_trips AS share_percent
FROM ({TRIP_FACTS}) WHERE year(pickup_datetime) IN (2019, 2020) GROUP BY service_type"""

FHV_TRIPS_PER_MONTH = f"""
SELECT *, rank() OVER (ORDER BY trips DESC) = 1 AS is_busiest
FROM (SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
             CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS trips
      FROM ({FHV_FACTS}) GROUP BY ALL)"""


def _staging_tests_sql(model: str, dropoff_severity: str) -> str:
    orphan_condition = (
        "{0} IS NOT NULL AND {0} NOT IN (SELECT locationid FROM taxi_zones)"
    )
    tests = [
        (
            "tripid",
            "unique",
            "warn",
            f"tripid IN (SELECT tripid FROM {model} GROUP BY 1 HAVING count(*) > 1)",
        ),
        ("tripid", "not_null", "warn", "tripid IS NULL"),
        (
            "pickup_locationid",
            "relationships",
            "warn",
            orphan_condition.format("pickup_locationid"),
        ),
        (
            "dropoff_locationid",
            "relationships",
            dropoff_severity,
            orphan_condition.format("dropoff_locationid"),
        ),
        ("payment_type", "accepted_values", "warn", "payment_type NOT BETWEEN 1 AND 6"),
    ]
    return " UNION ALL ".join(
        f"SELECT '{model}', '{column}', '{test}', '{severity}', count(*) FROM {model} WHERE {failure_condition}"
        for column, test, severity, failure_condition in tests
    )


DATA_TEST_RESULTS = f"""
WITH stg_green_trips AS ({STAGED_GREEN_TRIPS}), stg_yellow_trips AS ({STAGED_YELLOW_TRIPS})
SELECT *, CASE failing_rows WHEN 0 THEN 'pass' ELSE severity END AS status
FROM (
    SELECT 'dm_monthly_zone_revenue' AS model_name, 'revenue_monthly_total_amount' AS column_name,
           'not_null' AS test_name, 'error' AS severity, count(*) AS failing_rows
    FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_monthly_total_amount IS NULL
    UNION ALL {_staging_tests_sql("stg_green_trips", "error")}
    UNION ALL {_staging_tests_sql("stg_yellow_trips", "warn")})"""

BUILD_RESULTS = f"""
WITH tested AS (
    SELECT model_name, arg_max(status, list_position(['pass', 'warn', 'error'], status)) AS worst
    FROM ({DATA_TEST_RESULTS}) GROUP BY model_name
), models(model_name, materialized, needs_cab_staging, size) AS (
    SELECT 'stg_green_trips', 'view', false, count(*) FROM ({STAGED_GREEN_TRIPS})
    UNION ALL SELECT 'stg_yellow_trips', 'view', false, count(*) FROM ({STAGED_YELLOW_TRIPS})
    UNION ALL SELECT 'stg_fhv_trips', 'view', false, count(*) FROM ({STAGED_FHV_TRIPS})
    UNION ALL SELECT 'dim_zones', 'table', false, count(*) FROM taxi_zones
    UNION ALL SELECT 'fact_trips', 'table', true, count(*) FROM ({TRIP_FACTS})
    UNION ALL SELECT 'fact_fhv_trips', 'table', false, count(*) FROM ({FHV_FACTS})
    UNION ALL SELECT 'dm_monthly_zone_revenue', 'table', true, count(*) FROM ({MONTHLY_ZONE_REVENUE})
)
SELECT model_name, materialized,
       CASE WHEN needs_cab_staging AND EXISTS (FROM tested WHERE model_name LIKE 'stg%' AND worst = 'error')
            THEN 'skipped' ELSE coalesce(worst, 'pass') END AS status,
       CASE WHEN needs_cab_staging AND EXISTS (FROM tested WHERE model_name LIKE 'stg%' AND worst = 'error')
            THEN NULL ELSE size END AS row_count
FROM models LEFT JOIN tested USING (model_name)"""


def _mart_mismatch_count_sql(trips_sql: str) -> str:
    return f"""
        SELECT count(*) FROM (
            SELECT DISTINCT service_type, month FROM (
                SELECT service_type, revenue_month, sum(total_monthly_trips), sum(revenue_monthly_total_amount)
                FROM ({MONTHLY_ZONE_REVENUE}) GROUP BY ALL
                UNION ALL
                SELECT service_type, date_trunc('month', pickup_datetime), count(*), sum(total_amount)
                FROM ({trips_sql}) GROUP BY ALL) sides(service_type, month, trips, revenue)
            GROUP BY service_type, month, trips, revenue HAVING count(*) = 1)"""


_STAGED_TRIPS = f"""SELECT 'Green' AS service_type, * FROM ({STAGED_GREEN_TRIPS})
                    UNION ALL SELECT 'Yellow', * FROM ({STAGED_YELLOW_TRIPS})"""

QUERY_TEST_RESULTS = f"""
SELECT *, CASE failing_rows WHEN 0 THEN 'pass' ELSE severity END AS status
FROM (
    SELECT 'mart_matches_facts', 'error', ({_mart_mismatch_count_sql(TRIP_FACTS)})
    UNION ALL SELECT 'mart_matches_staging', 'warn', ({_mart_mismatch_count_sql(_STAGED_TRIPS)})
    UNION ALL SELECT 'fact_tripid_unique', 'warn', count(*)
              FROM (SELECT tripid FROM ({TRIP_FACTS}) GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'zone_name_unique', 'warn', count(zone_name)
              FROM (SELECT zone_name FROM taxi_zones GROUP BY 1 HAVING count(*) > 1)
) tests(test_name, severity, failing_rows)"""

FACTS_CHANGED_BY_LATEST_DELIVERY = f"""
WITH production AS ({TRIP_FACTS}), candidate AS ({_cab_facts_sql("record_loaded_at DESC,")}), compared AS (
    SELECT coalesce(p.service_type, c.service_type) AS service_type, coalesce(p.vendorid, c.vendorid) AS vendorid,
           coalesce(p.pickup_datetime, c.pickup_datetime) AS pickup_datetime,
           CASE WHEN p.vendorid IS NULL THEN 'added' WHEN c.vendorid IS NULL THEN 'removed' ELSE 'changed' END AS kind,
           to_json(p) AS old_row, to_json(c) AS new_row, p.total_amount AS old_amount, c.total_amount AS new_amount
    FROM production p FULL JOIN candidate c ON p.service_type = c.service_type AND p.vendorid = c.vendorid
         AND p.pickup_datetime IS NOT DISTINCT FROM c.pickup_datetime
)
SELECT service_type, vendorid, pickup_datetime, kind AS change_type,
       CASE kind WHEN 'changed' THEN array_to_string(list_filter(
           json_keys(old_row), lambda name: json_extract(old_row, name) <> json_extract(new_row, name)), ',')
       END AS changed_columns,
       old_amount AS production_total_amount, new_amount AS candidate_total_amount
FROM compared WHERE old_row <> new_row"""


def _csv_trips_sql(service: str) -> str:
    return f"""SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count), NULL AS record_loaded_at
               FROM {parsed_lines_sql(service, "[0-9]{4}/[0-9]{2}/")} WHERE is_valid"""


MONTHLY_ZONE_REVENUE_FROM_CSV = f"""
WITH green_trips AS ({_csv_trips_sql("green")}), yellow_trips AS ({_csv_trips_sql("yellow")})
{MONTHLY_ZONE_REVENUE}"""
