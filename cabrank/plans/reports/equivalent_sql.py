"""DuckDB SQL equivalents of the report queries."""

from cabrank.plans.ingest.equivalent_sql import parsed_lines_sql

_AMOUNT_COLUMNS = "extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge".split()


def monthly_sums_sql(template: str) -> str:
    """Return the SELECT list for the eight revenue columns, formatting `template` with each amount column."""
    amount_columns = {"fare": "fare_amount", **{name: name for name in _AMOUNT_COLUMNS}}
    return ", ".join(
        f"{template.format(column)} AS revenue_monthly_{name}"
        for name, column in amount_columns.items()
    )


def _conformed_trips_sql(green_source: str, yellow_source: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT vendorid, {timestamp_prefix}_pickup_datetime AS pickup_datetime,
                   {timestamp_prefix}_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, ratecodeid, pulocationid,
                   dolocationid, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
                   tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge,
                   '{service}' AS service_type
            FROM {source}"""
        for service, timestamp_prefix, source in [
            ("green", "lpep", green_source),
            ("yellow", "tpep", yellow_source),
        ]
    )


def _monthly_revenue_sql(trips_sql: str) -> str:
    sums_sql = monthly_sums_sql("round(sum({}), 2)")
    return f"""
        SELECT pulocationid AS revenue_zone,
               CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type, {sums_sql},
               avg(passenger_count) AS avg_monthly_passenger_count,
               avg(trip_distance) AS avg_monthly_trip_distance
        FROM ({trips_sql}) GROUP BY ALL"""


def _hourly_revenue_sql(
    table: str, timestamp_prefix: str, amount_alias: str, count_alias: str
) -> str:
    return f"""
        SELECT date_trunc('hour', {timestamp_prefix}_pickup_datetime) AS "hour", pulocationid AS "zone",
               round(sum(total_amount), 2) AS {amount_alias}, count(*) AS "{count_alias}"
        FROM {table} WHERE year({timestamp_prefix}_pickup_datetime) >= 2020 GROUP BY ALL"""


CONFORMED_TRIPS = _conformed_trips_sql("green_trips", "yellow_trips")

RECORDS_PER_SERVICE = f"SELECT service_type, count(*) AS record_count FROM ({CONFORMED_TRIPS}) GROUP BY ALL"

MONTHLY_REVENUE = _monthly_revenue_sql(CONFORMED_TRIPS)

MONTHLY_REVENUE_FROM_CSV = _monthly_revenue_sql(
    _conformed_trips_sql(
        parsed_lines_sql("green", "2020/"), parsed_lines_sql("yellow", "2020/")
    )
)

YELLOW_HOURLY_REVENUE = _hourly_revenue_sql(
    "yellow_trips", "tpep", "amount", "number_records"
)

GREEN_HOURLY_REVENUE = _hourly_revenue_sql("green_trips", "lpep", "revenue", "count")

TOTAL_HOURLY_REVENUE = f"""
SELECT * FROM ({_hourly_revenue_sql("green_trips", "lpep", "green_amount", "green_number_records")})
FULL JOIN ({_hourly_revenue_sql("yellow_trips", "tpep", "yellow_amount", "yellow_number_records")}) USING ("hour", "zone")"""

HOURLY_REVENUE_WITH_ZONES = f"""
SELECT * EXCLUDE (locationid) FROM ({TOTAL_HOURLY_REVENUE}) JOIN taxi_zones ON "zone" = locationid"""

PREDICTED_DURATIONS = """
SELECT vendorid, lpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips"""


def _base_id_sql(base_column: str) -> str:
    number = f"TRY_CAST(regexp_extract({base_column}, '(?s)^. *([0-9]{{1,18}}) *$', 1) AS BIGINT)"
    return f"CASE WHEN {number} % 7 = 0 THEN 's/' WHEN {number} % 3 = 0 THEN 'a/' ELSE 'e/' END || printf('%03x', {number})"


BASE_IDS = f"""
SELECT {_base_id_sql("dispatching_base_num")} AS base_id, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(dropoff_datetime AS DATE) AS dropoff_date, pulocationid, dolocationid
FROM fhvhv_trips"""

BASE_DIRECTORY = f"""
SELECT {_base_id_sql("spelling")} AS base_id, count(*) FILTER (dispatches) AS dispatched_trips,
       count(*) FILTER (NOT dispatches) AS affiliated_trips,
       count(*) FILTER ({_base_id_sql("spelling")} = {_base_id_sql("home")}) AS own_trips, count(DISTINCT spelling) AS spellings
FROM (SELECT dispatching_base_num AS spelling, affiliated_base_number AS home, true AS dispatches FROM fhv_trips
      UNION ALL SELECT affiliated_base_number, NULL, false FROM fhv_trips)
GROUP BY 1"""
