"""DuckDB SQL equivalents of the exploration queries."""

_SUMMARY_COLUMNS = "tpep_pickup_datetime, tpep_dropoff_datetime, total_amount"
_ZONE_LABELS = (
    "SELECT locationid, concat(borough, '/', zone_name) AS place FROM taxi_zones"
)
_DAILY_AGGREGATES = """count(*) AS trips, max(total_amount) AS max_total_amount,
                    max(passenger_count) AS max_passenger_count"""
_DATED_TRIPS = (
    "(SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips)"
)

TRIPS_WITH_ZONE_LABELS = f"""
WITH places AS ({_ZONE_LABELS})
SELECT {_SUMMARY_COLUMNS}, origin.place AS pickup_loc, destination.place AS dropoff_loc
FROM yellow_trips
JOIN places origin ON origin.locationid = pulocationid
JOIN places destination ON destination.locationid = dolocationid"""

TRIPS_WITH_OPTIONAL_ZONE_LABELS = f"""
WITH places AS ({_ZONE_LABELS} WHERE locationid <> 142)
SELECT {_SUMMARY_COLUMNS}, coalesce(origin.place, '/') AS pickup_loc, coalesce(destination.place, '/') AS dropoff_loc
FROM yellow_trips
LEFT JOIN places origin ON origin.locationid = pulocationid
LEFT JOIN places destination ON destination.locationid = dolocationid"""

TRIPS_TO_UNLISTED_ZONES = f"""
SELECT {_SUMMARY_COLUMNS}, pulocationid, dolocationid FROM yellow_trips
WHERE dolocationid IS NOT NULL
  AND (dolocationid = 142 OR dolocationid NOT IN (SELECT locationid FROM taxi_zones))"""

PICKUP_COVERAGE = """
SELECT locationid, borough, zone_name, count(pulocationid) AS trips, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_zones LEFT JOIN yellow_trips ON locationid = pulocationid GROUP BY ALL"""

TRIPS_WITHOUT_PICKUP_ZONE = f"""
SELECT {_SUMMARY_COLUMNS}, pulocationid, dolocationid FROM yellow_trips WHERE pulocationid IS NULL"""

BUSIEST_DAYS = f"""
SELECT pickup_date, {_DAILY_AGGREGATES},
       row_number() OVER (ORDER BY count(*) DESC, pickup_date NULLS LAST) AS sort_position
FROM {_DATED_TRIPS} GROUP BY pickup_date"""

DAYS_BY_DROPOFF_ZONE = f"""
SELECT pickup_date, dolocationid, {_DAILY_AGGREGATES},
       row_number() OVER (ORDER BY pickup_date NULLS LAST, dolocationid NULLS LAST) AS sort_position
FROM {_DATED_TRIPS} GROUP BY pickup_date, dolocationid"""

TRIPS_OF_ONE_OPERATOR = """
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM fhvhv_trips WHERE hvfhs_license_num = 'HV0003'"""

TRIPS_ON_ONE_DAY = """
SELECT DATE '2021-06-15' AS pickup_date, count(*) AS trips
FROM fhvhv_trips WHERE CAST(pickup_datetime AS DATE) = DATE '2021-06-15'"""

LONGEST_TRIP_DAYS = """
SELECT *, row_number() OVER (ORDER BY duration_hours DESC, pickup_date) AS sort_position
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
             max(epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime)))
                 / 3600 AS duration_hours
      FROM fhvhv_trips GROUP BY ALL)
WHERE duration_hours IS NOT NULL
QUALIFY sort_position <= 10"""

PICKUP_ZONE_RANKING = """
SELECT zone_name, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, zone_name NULLS LAST) AS sort_position
FROM fhvhv_trips LEFT JOIN taxi_zones ON locationid = pulocationid GROUP BY zone_name"""

TRIPS_LONGER_THAN_A_DAY = """
SELECT service_type, pickup_datetime, dropoff_datetime, pickup_datetime + INTERVAL 1 DAY AS cutoff_time,
       origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
       (epoch_us(dropoff_datetime) - epoch_us(cutoff_time)) / 3600000000 AS hours_over
FROM (SELECT 'fhv' AS service_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhv_trips
      UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime, pulocationid, dolocationid FROM fhvhv_trips
      UNION ALL SELECT 'green', COLUMNS('^lpep_'), pulocationid, dolocationid FROM green_trips
      UNION ALL SELECT 'yellow', COLUMNS('^tpep_'), pulocationid, dolocationid FROM yellow_trips)
JOIN taxi_zones origin ON origin.locationid = pulocationid
JOIN taxi_zones destination ON destination.locationid = dolocationid
WHERE dropoff_datetime > cutoff_time"""
