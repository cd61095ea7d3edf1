"""Business rules for trip columns: surrogate keys, labels, monetary amounts and base codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    when,
)

from cabrank.functions.times import format_timestamp_sql

# Taximeter payment type codes and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_description_sql(payment_type: str) -> str:
    """Return SQL that maps a payment type code to its description, or null for an unmapped code."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items()
    )
    return f"CASE {payment_type} {when_clauses} END"


def trip_id_sql(provider: str, pickup_time: str) -> str:
    """Return SQL for a trip's surrogate key: the MD5 hash of its provider and pickup time at second precision."""
    return f"md5(concat(CAST({provider} AS STRING), '-', coalesce({format_timestamp_sql(pickup_time)}, '')))"


def to_decimal_sql(value: str) -> str:
    """Return SQL that casts a double to a decimal (null on overflow) to avoid floating-point error in sums."""
    return f"try_cast({value} AS DECIMAL(38, 9))"


def sum_to_cents(amount: Column | str) -> Column:
    """Sum an amount, rounding only the total to the nearest cent."""
    return F.round(F.sum(amount), 2)


def place_label(borough: Column, zone_name: Column) -> Column:
    """Format a location as `borough/zone`, replacing nulls with empty strings."""
    return concat(coalesce(borough, lit("")), lit("/"), coalesce(zone_name, lit("")))


def base_code(base_number: Column) -> Column:
    """Return a dispatching base's short code, such as `s/1068` for `B04200`, or null if its number can't be parsed.

    The prefix is `s` for multiples of seven, `a` for other multiples of three and `e` otherwise. It is
    followed by the number in hexadecimal, zero-padded to at least three digits.
    """
    number = regexp_extract(base_number, r"(?s)^. *([0-9]{1,18}) *\z", 1).try_cast(
        "bigint"
    )
    prefix = when(number % 7 == 0, "s/").when(number % 3 == 0, "a/").otherwise("e/")
    hex_digits = lower(F.hex(number))
    return concat(prefix, lpad(hex_digits, greatest(length(hex_digits), lit(3)), "0"))
