"""CSV line splitting and strict parsing of string values.

Spark's casts are lenient: they accept `1e3`, ` 7 `, `NaN` or a date without a time. The trip files allow one
format per type, so a string must match a regex before it is cast. The functions return SQL strings, which
can also be used in catalog view definitions.
"""

_INTEGER = r"-?[0-9]+"
FORMATS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"-?(?:[0-9]+(?:[.][0-9]+)?|[.][0-9]+)",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf',({_QUOTED_FIELD_PREFIX}"(?=,|\z)|{_QUOTED_FIELD_PREFIX}\z|[^,]*+)'


def parse_value_sql(text: str, dtype: str) -> str:
    """Return SQL that casts `text` to `dtype`, or null if it is empty or doesn't match that type's format."""
    if dtype == "string":
        return f"nullif({text}, '')"
    return rf"CASE WHEN {text} RLIKE r'^{FORMATS[dtype]}\z' THEN try_cast({text} AS {dtype}) END"


def split_line_sql(line: str) -> str:
    """Return SQL that splits a CSV line into an array of unquoted fields.

    An empty field becomes ''. A field with an unclosed quote consumes the rest of the line and becomes null.
    """
    return rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
        ELSE transform(
            regexp_extract_all(concat(',', {line}), r'{_FIELD}', 1),
            field -> CASE
                WHEN NOT startswith(field, '"') THEN field
                WHEN field RLIKE r'^{_QUOTED_FIELD_PREFIX}"\z' THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                WHEN field NOT RLIKE r'^{_QUOTED_FIELD_PREFIX}\z' THEN field
            END)
        END"""
