"""Strict JSON parsing: a payload must be exactly one object, and each field must match its declared JSON type.

On its own, `from_json` ignores trailing text after the first value, coerces numbers in string fields and
returns partial results for a truncated object.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, from_json, lit, to_json

from cabrank.functions.text_values import parse_value_sql
from cabrank.functions.times import format_timestamp_sql
from cabrank.schemas import Columns, to_ddl

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubt",
}
_END_MARKER = "_end_of_payload"

# Numbers are already parsed strictly. Strings are parsed as variants to preserve the original JSON type.
_PARSE_TYPES = {"string": "variant", "timestamp_ntz": "string"}


def parse_payload(payload: Column, fields: Columns) -> Column:
    """Parse `fields` from the payload after wrapping it in an array with a trailing end marker.

    The marker is parsed as the second element only if the payload is a single complete value.
    """
    item_schema = {
        **{name: _PARSE_TYPES.get(dtype, dtype) for name, dtype in fields.items()},
        _END_MARKER: "boolean",
    }
    wrapped_payload = concat(
        lit('{"items":['), payload, lit(f',{{"{_END_MARKER}":true}}]}}')
    )
    return from_json(
        wrapped_payload,
        f"items array<struct<{to_ddl(item_schema)}>>, doubt string",
        _OPTIONS,
    )


def is_object_sql(parsed: str, payload: str) -> str:
    """Return a SQL predicate that checks whether `payload`, parsed by `parse_payload`, is exactly one JSON object.

    The parser continues past a field it can't convert, whether due to a type mismatch or a syntax error. A payload
    containing a closing bracket could also inject its own end marker and close the array early. Only these two
    cases get a second, syntax-only validation pass.
    """
    items = f"{parsed}.items"
    is_complete = f"array_size({items}) = 2 AND get({items}, 0) IS NOT NULL AND get({items}, 1).{_END_MARKER}"
    can_skip_syntax_check = f"{parsed}.doubt IS NULL AND NOT contains({payload}, ']')"
    is_well_formed = (
        f"{can_skip_syntax_check} OR json_array_length(concat('[', {payload}, ']')) = 1"
    )
    return f"({is_complete} AND ({is_well_formed})) IS TRUE"


def field_sql(parsed: str, name: str, dtype: str) -> str:
    """Return SQL that extracts a field from a `parse_payload` result, or null if missing or of the wrong type."""
    value = f"get({parsed}.items, 0).`{name}`"
    if dtype == "string":
        return f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN CAST({value} AS string) END"
    return parse_value_sql(value, dtype) if dtype == "timestamp_ntz" else value


def to_payload(fields: Columns) -> Column:
    """Serialize `fields` to a JSON object, reading each from the column with its lowercased name."""
    struct_args = []
    for name, dtype in fields.items():
        column = f"`{name.lower()}`"
        value = (
            format_timestamp_sql(column)
            if dtype == "timestamp_ntz"
            else f"CAST({column} AS {dtype})"
        )
        struct_args.append(f"'{name}', {value}")
    return to_json(
        expr(f"named_struct({', '.join(struct_args)})"), {"ignoreNullFields": "false"}
    )
