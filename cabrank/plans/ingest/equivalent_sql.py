"""DuckDB SQL equivalents of the ingestion queries."""

from cabrank.schemas import CSV_LAYOUTS, FHV, FHVHV_SHORT_COLUMNS, YELLOW_COLUMNS

_FIELDS = """list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))"""

_TYPE_PATTERNS = {
    "int": (r"-?\d+", "INTEGER"),
    "bigint": (r"-?\d+", "BIGINT"),
    "double": (r"-?(\d*\.)?\d+", "DOUBLE"),
    "timestamp_ntz": (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"),
}


def try_cast_sql(expr: str, spark_type: str) -> str:
    """Return SQL that casts the string expression `expr` to the equivalent of `spark_type`, or null on failure."""
    if spark_type == "string":
        return expr
    pattern, duckdb_type = _TYPE_PATTERNS[spark_type]
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {duckdb_type}) END"


def parsed_lines_sql(service: str, path_pattern: str = "") -> str:
    """Return a subquery parsing a service's data lines into typed fields, `right_width`, `first_bad` and `is_valid`."""
    schema = CSV_LAYOUTS[service]
    fields = [(f"fields[{index}]", name) for index, name in enumerate(schema, start=1)]
    casts = ", ".join(
        f"{try_cast_sql(expr, schema[name])} AS {name}" for expr, name in fields
    )
    cast_failures = " ".join(
        f"WHEN {expr} IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for expr, name in fields
    )
    return f"""(
        SELECT *, {casts}, CASE {cast_failures} END AS first_bad, len(fields) = {len(schema)} AS right_width,
               right_width AND first_bad IS NULL AS is_valid,
               TRY_CAST(split_part(file_path, '/', 2) AS INTEGER) AS file_year,
               TRY_CAST(split_part(file_path, '/', 3) AS INTEGER) AS file_month
        FROM (SELECT *, {_FIELDS} AS fields FROM trip_csv_lines
              WHERE regexp_matches(file_path, '^{service}/{path_pattern}')
                AND line_no > 1 AND trim(line_text, ' ') <> ''))"""


VALID_YELLOW_LINES = f"SELECT {', '.join(YELLOW_COLUMNS)} FROM {parsed_lines_sql('yellow')} WHERE is_valid"

OCCUPIED_YELLOW_LINES = f"{VALID_YELLOW_LINES} AND passenger_count IS DISTINCT FROM 0"

YELLOW_LAKE_MONTHS = f"""
SELECT {", ".join(YELLOW_COLUMNS)}, file_year, file_month
FROM {parsed_lines_sql("yellow", "2021/0[123]/")} WHERE is_valid"""

FHV_LAKE_YEAR = f"""
SELECT {", ".join(FHV)}, file_month FROM {parsed_lines_sql("fhv", "2019/(0[1-9]|1[012])/")} WHERE is_valid"""

TYPED_LAKE_MONTHS = f"""
WITH trips AS (
    SELECT 'green' AS service, file_year, file_month, lpep_pickup_datetime AS pickup, total_amount
    FROM {parsed_lines_sql("green")}
    UNION ALL
    SELECT 'yellow', file_year, file_month, tpep_pickup_datetime, total_amount FROM {parsed_lines_sql("yellow")}
), months AS (
    SELECT unnest(['green', 'yellow']) AS service,
           CAST(2020 + n // 12 AS INTEGER) AS file_year, CAST(n % 12 + 1 AS INTEGER) AS file_month
    FROM range(24) numbers(n)
)
SELECT service, file_year, file_month,
       CASE WHEN printf('%s/%d/%02d', service, file_year, file_month) IN (
           SELECT array_to_string(string_split(file_path, '/')[1:3], '/') FROM trip_csv_lines
       ) THEN 'written' ELSE 'missing' END AS status,
       count(trips.service) AS row_count, count(trips.service) - count(pickup) AS null_pickups,
       round(sum(total_amount), 2) AS total_amount
FROM months LEFT JOIN trips USING (service, file_year, file_month)
GROUP BY service, file_year, file_month"""

FHVHV_JUNE_LINES = f"SELECT {', '.join(FHVHV_SHORT_COLUMNS)} FROM {parsed_lines_sql('fhvhv', '2021/06/')}"

YELLOW_WITH_FILLED_PASSENGERS = """
SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count) FROM yellow_trips"""

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT file_path, line_no, CASE WHEN right_width THEN 'bad_value' ELSE 'field_count' END AS reason,
               CASE WHEN right_width THEN first_bad END AS bad_column, line_text
        FROM {parsed_lines_sql(service)} WHERE NOT is_valid"""
    for service in CSV_LAYOUTS
)

_LINE_VALIDITY = " UNION ALL ".join(
    f"SELECT file_path, is_valid FROM {parsed_lines_sql(name)}" for name in CSV_LAYOUTS
)

FILE_LINE_COUNTS = f"""
SELECT file_path, count(*) FILTER (is_valid) AS accepted_lines, count(*) FILTER (NOT is_valid) AS rejected_lines
FROM (SELECT DISTINCT file_path FROM trip_csv_lines WHERE split_part(file_path, '/', 1) IN {tuple(CSV_LAYOUTS)})
LEFT JOIN ({_LINE_VALIDITY}) USING (file_path)
GROUP BY file_path"""

INFERRED_COLUMN_TYPES = f"""
WITH lines AS (
    SELECT file_path, line_no, line_text, {_FIELDS} AS fields FROM trip_csv_lines WHERE line_no <= 1001
), header AS (
    SELECT file_path, len(fields) AS width, unnest(fields) AS column_name,
           CAST(generate_subscripts(fields, 1) AS INTEGER) AS column_no
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT header.*, line_no, fields[column_no] AS cell
    FROM header LEFT JOIN (FROM lines WHERE line_no > 1 AND trim(line_text, ' ') <> '') body
      ON body.file_path = header.file_path AND len(fields) = width
)
SELECT file_path, column_no, column_name,
       CASE count(cell) WHEN 0 THEN 'string'
                        WHEN count({try_cast_sql("cell", "bigint")}) THEN 'bigint'
                        WHEN count({try_cast_sql("cell", "double")}) THEN 'double'
                        WHEN count({try_cast_sql("cell", "timestamp_ntz")}) THEN 'timestamp'
                        ELSE 'string' END AS inferred_type,
       count(cell) AS filled_values, count(line_no) - count(cell) AS empty_values
FROM cells GROUP BY file_path, column_no, column_name"""
