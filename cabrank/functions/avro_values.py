"""SQL expressions for Avro binary encoding and decoding of primitive values.

Spark's `to_avro` and `from_avro` require an optional module, accept only one writer schema per call and
ignore trailing bytes after a record.
"""

DOUBLE_HEX_DIGITS = 16
_MAX_VARINT_BYTES = {"int": 5, "long": 10}


def _reverse_bytes(hex_digits: str) -> str:
    return f"regexp_replace({hex_digits}, '{'(..)' * 8}', '$8$7$6$5$4$3$2$1')"


def _encode_varint(value: str, avro_type: str) -> str:
    long_value = f"CAST({value} AS bigint)"
    zigzag = f"(shiftleft({long_value}, 1) ^ shiftright({long_value}, 63))"
    *leading, last = (
        f"shiftrightunsigned({zigzag}, {7 * i})"
        for i in range(_MAX_VARINT_BYTES[avro_type])
    )
    hex_digits = f"lpad(hex({last}), 2, '0')"
    for bits in reversed(leading):
        with_continuation = f"concat(hex({bits} & 127 | 128), {hex_digits})"
        hex_digits = (
            f"IF(({bits} & -128) = 0, lpad(hex({bits}), 2, '0'), {with_continuation})"
        )
    return hex_digits


def encode_sql(value: str, avro_type: str) -> str:
    """Return SQL that encodes `value` as an Avro `string`, `int`, `long` or `double`, in hex."""
    if avro_type == "string":
        return (
            f"concat({_encode_varint(f'octet_length({value})', 'int')}, hex({value}))"
        )
    if avro_type == "double":
        bits = f"CAST(try_reflect('java.lang.Double', 'doubleToLongBits', {value}) AS bigint)"
        return _reverse_bytes(f"lpad(hex({bits}), {DOUBLE_HEX_DIGITS}, '0')")
    return _encode_varint(value, avro_type)


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `name` to `value` in `body`, so `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_varint(data: str, pos: str, body: str) -> str:
    """Return SQL that evaluates `body` with the varint at 1-based byte position `pos` in scope.

    `number` is bound to the decoded value and `digits` to its hex encoding. Both are null if there is no valid varint.
    """
    digits = f"regexp_substr(hex(substr({data}, {pos}, 10)), '^(?:(?:[89A-F].){{0,8}}[0-7].|(?:[89A-F].){{9}}0[01])')"
    bits = "0L"
    for start in reversed(range(0, 2 * _MAX_VARINT_BYTES["long"], 2)):
        bit_group = (
            f"CAST(conv(substr(digits, {start + 1}, 2), 16, 10) AS bigint) & 127"
        )
        bits = f"IF(length(digits) <= {start}, 0L, {bit_group} | shiftleft({bits}, 7))"
    number = _let("bits", bits, "shiftrightunsigned(bits, 1) ^ -(bits & 1)")
    return _let("digits", digits, _let("number", number, body))


def value_end_sql(data: str, pos: str, type_expr: str) -> str:
    """Return SQL for the byte position after the value at `pos`, or null if the value is malformed.

    `type_expr` is a SQL expression that evaluates to the Avro type name.
    """
    next_pos = f"{pos} + int(length(digits) / 2)"
    is_valid_str = f"number BETWEEN 0 AND length({data}) AND is_valid_utf8(substr({data}, {next_pos}, int(number)))"
    end_pos = f"""CASE {type_expr} WHEN 'long' THEN {next_pos}
        WHEN 'int' THEN IF(try_cast(number AS int) IS NULL, NULL, {next_pos})
        ELSE IF(number IS NOT NULL AND {is_valid_str}, {next_pos} + int(number), NULL) END"""
    return f"IF({type_expr} = 'double', {pos} + {DOUBLE_HEX_DIGITS // 2}, {_with_varint(data, pos, end_pos)})"


def decode_sql(data: str, pos: str, avro_type: str) -> str:
    """Return SQL that decodes the `string`, `int`, `long` or `double` at byte `pos`. Assumes well-formed input."""
    if avro_type == "string":
        return _with_varint(
            data,
            pos,
            f"CAST(substr({data}, {pos} + int(length(digits) / 2), int(number)) AS string)",
        )
    if avro_type != "double":
        return _with_varint(data, pos, "number")
    exponent = "(shiftright(bits, 52) & 2047)"
    fraction = f"(bits & {(1 << 52) - 1}L)"
    magnitude = f"""CASE {exponent} WHEN 2047 THEN double(IF({fraction} = 0, 'Infinity', 'NaN'))
        WHEN 0 THEN {fraction} * pow(2, -1074) ELSE ({fraction} + {1 << 52}L) * pow(2, {exponent} - 1075) END"""
    bits = f"CAST(conv({_reverse_bytes(f'hex(substr({data}, {pos}, 8))')}, 16, -10) AS bigint)"
    return _let("bits", bits, f"IF(bits < 0, -1D, 1D) * {magnitude}")
