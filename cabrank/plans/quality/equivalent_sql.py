"""DuckDB SQL equivalents of the audit queries."""

from cabrank.plans.models.equivalent_sql import TIMESTAMP_PREFIXES, copy_number
from cabrank.schemas import FHV, GREEN_COLUMNS, YELLOW_COLUMNS

_CAB_TABLES = {"Green": "green_trips", "Yellow": "yellow_trips"}
_LISTED_ZONE_IDS = "(SELECT locationid FROM taxi_zones)"
_KNOWN_ZONE_IDS = "(SELECT locationid FROM taxi_zones WHERE borough <> 'Unknown')"

DUPLICATE_TRIP_KEYS = " UNION ALL ".join(
    f"""SELECT '{label}' AS service_type, CAST({provider_column} AS VARCHAR) AS provider, {pickup_column} AS pickup_datetime,
               count(*) AS row_count, count(DISTINCT row({", ".join(columns)})) AS distinct_versions,
               count(DISTINCT record_loaded_at) AS load_count
        FROM {table} WHERE {provider_column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for label, table, provider_column, pickup_column, columns in [
        ("Green", "green_trips", "vendorid", "lpep_pickup_datetime", GREEN_COLUMNS),
        ("Yellow", "yellow_trips", "vendorid", "tpep_pickup_datetime", YELLOW_COLUMNS),
        ("FHV", "fhv_trips", "dispatching_base_num", "pickup_datetime", FHV),
    ]
)

ORPHAN_ZONE_IDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS locationid,
               count(*) AS failing_rows
        FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN {_LISTED_ZONE_IDS} GROUP BY ALL"""
    for table in ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips")
    for column in ("pulocationid", "dolocationid")
)

SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, max(record_loaded_at) AS last_loaded_at,
               (epoch_us(TIMESTAMP '2021-08-05 12:00:00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
               CASE WHEN age_hours IS NULL OR age_hours > 6 THEN 'error' ELSE 'pass' END AS status
        FROM {table}""" for table in ("green_trips", "yellow_trips", "fhv_trips")
)

FAILING_TRIPS = " UNION ALL ".join(f"""SELECT * FROM (
            SELECT '{label}' AS service_type, vendorid, {TIMESTAMP_PREFIXES[table]}_pickup_datetime AS pickup_datetime,
                   {TIMESTAMP_PREFIXES[table]}_dropoff_datetime AS dropoff_datetime, pulocationid, dolocationid, payment_type,
                   concat_ws(',',
                       if(vendorid IS NULL, 'vendor_null', NULL),
                       if(payment_type NOT BETWEEN 1 AND 6, 'payment_type_unlisted', NULL),
                       if(pulocationid IS NOT NULL AND pulocationid NOT IN {_LISTED_ZONE_IDS}, 'pickup_zone_unlisted', NULL),
                       if(dolocationid IS NOT NULL AND dolocationid NOT IN {_LISTED_ZONE_IDS}, 'dropoff_zone_unlisted', NULL),
                       if(dropoff_datetime < pickup_datetime, 'dropoff_before_pickup', NULL)) AS failed_checks
            FROM {table})
        WHERE failed_checks <> ''""" for label, table in _CAB_TABLES.items())

PASSENGER_RULE_EFFECTS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, count(*) - count(n) AS null_passengers,
               count(*) FILTER (n = 0) AS zero_passengers, avg(n) AS avg_passengers
        FROM (SELECT {passenger_count_sql} AS n FROM yellow_trips WHERE {predicate})"""
    for stage, passenger_count_sql, predicate in [
        ("raw", "passenger_count", "true"),
        ("drop_zero", "passenger_count", "passenger_count IS DISTINCT FROM 0"),
        ("fill_null", "coalesce(passenger_count, 0)", "true"),
    ]
)

REVENUE_RECONCILIATION = " UNION ALL ".join(f"""SELECT '{label}' AS service_type,
               CAST(date_trunc('month', {TIMESTAMP_PREFIXES[table]}_pickup_datetime) AS TIMESTAMP) AS revenue_month,
               count(*) AS raw_rows, count(*) FILTER (fate = 'no vendor') AS no_vendor_rows,
               count(*) FILTER (fate = 'repeat') AS repeated_rows,
               count(*) FILTER (fate = 'unknown zone') AS unknown_zone_rows,
               count(*) FILTER (fate = 'fact') AS fact_rows, round(sum(total_amount), 2) AS report_amount,
               round(sum(total_amount) FILTER (fate = 'fact'), 2) AS mart_amount
        FROM (SELECT *, CASE WHEN vendorid IS NULL THEN 'no vendor'
                             WHEN {copy_number(table)} > 1 THEN 'repeat'
                             WHEN pulocationid IN {_KNOWN_ZONE_IDS} AND dolocationid IN {_KNOWN_ZONE_IDS} THEN 'fact'
                             ELSE 'unknown zone' END AS fate
              FROM {table})
        GROUP BY ALL""" for label, table in _CAB_TABLES.items())
