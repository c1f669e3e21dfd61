"""Binary encodings for the cell store: big-endian bytes stored as hex strings.

Integers are two's complement, floats are IEEE 754, and a boolean is one byte. Decoding returns null
if the string has the wrong length or contains non-hex characters.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    greatest,
    isnan,
    length,
    lit,
    log2,
    lower,
    lpad,
    rint,
    rpad,
    shiftleft,
    shiftright,
    substring,
    try_validate_utf8,
    unhex,
    when,
)

from wayfare.functions.parsing import full_match

_BYTE_WIDTHS = {
    "boolean": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}


class _FloatFormat(NamedTuple):
    exponent_bits: int
    fraction_bits: int

    @property
    def special_exponent(self) -> int:
        """The all-ones exponent reserved for infinity and NaN."""
        return (1 << self.exponent_bits) - 1

    @property
    def bias(self) -> int:
        return self.special_exponent // 2


_FLOAT_FORMATS = {"float": _FloatFormat(8, 23), "double": _FloatFormat(11, 52)}


def decode(digits: Column, data_type: str) -> Column:
    """Decode a hex string as boolean, smallint, int, bigint, float, double, string or binary."""
    if data_type in ("binary", "string"):
        is_valid_hex = full_match(digits, "[0-9a-fA-F]*") & (length(digits) % 2 == 0)
        raw_bytes = when(is_valid_hex, unhex(digits))
        return (
            raw_bytes
            if data_type == "binary"
            else try_validate_utf8(raw_bytes.cast("string"))
        )
    width = _get_byte_width(data_type)
    padded = when(
        full_match(digits, f"[0-9a-fA-F]{{{2 * width}}}"), rpad(digits, 16, "0")
    )
    bits = shiftright(conv(padded, 16, -10).cast("long"), 64 - 8 * width)
    if data_type in _FLOAT_FORMATS:
        return _bits_to_float(bits, _FLOAT_FORMATS[data_type]).cast(data_type)
    return bits.cast(data_type)


def encode(value: Column, data_type: str) -> Column:
    """Encode a value as a lowercase hex string; the inverse of :func:`decode`."""
    value = value.cast(data_type)
    if data_type in ("binary", "string"):
        return lower(F.hex(value))
    hex_length = 2 * _get_byte_width(data_type)
    if data_type in _FLOAT_FORMATS:
        bits = _float_to_bits(value.cast("double"), _FLOAT_FORMATS[data_type])
    else:
        bits = -value.cast("long") if data_type == "boolean" else value.cast("long")
    return lower(substring(lpad(F.hex(bits), 16, "0"), -hex_length, hex_length))


def _get_byte_width(data_type: str) -> int:
    if data_type not in _BYTE_WIDTHS:
        raise ValueError(f"no binary encoding for type {data_type!r}")
    return _BYTE_WIDTHS[data_type]


def _bits_to_float(bits: Column, fmt: _FloatFormat) -> Column:
    implicit_bit = 1 << fmt.fraction_bits
    exponent = shiftright(bits, fmt.fraction_bits).bitwiseAND(fmt.special_exponent)
    fraction = bits.bitwiseAND(implicit_bit - 1)
    scale = F.pow(2.0, greatest(exponent, lit(1)) - fmt.bias - fmt.fraction_bits)
    magnitude = (
        when(exponent == 0, fraction * scale)
        .when(exponent < fmt.special_exponent, (fraction + implicit_bit) * scale)
        .when(fraction == 0, float("inf"))
        .when(fraction != 0, float("nan"))
    )
    return magnitude * when(bits < 0, -1.0).otherwise(1.0)


def _float_to_bits(value: Column, fmt: _FloatFormat) -> Column:
    abs_value = F.abs(value)
    # Flooring log2 can be off by one near a power of two, so compare against the nearest power.
    rounded_log2 = coalesce(rint(log2(abs_value)), lit(-fmt.bias)).cast("long")
    exponent = greatest(
        rounded_log2 - (F.pow(2.0, rounded_log2) > abs_value).cast("long"),
        lit(1 - fmt.bias),
    )
    significand = (abs_value / F.pow(2.0, exponent - fmt.fraction_bits)).cast("long")
    infinity_bits = fmt.special_exponent << fmt.fraction_bits
    magnitude_bits = (
        when(isnan(value), infinity_bits | 1 << (fmt.fraction_bits - 1))
        .when(abs_value == float("inf"), infinity_bits)
        .otherwise(shiftleft(exponent + fmt.bias - 1, fmt.fraction_bits) + significand)
    )
    # 0.0 and -0.0 compare equal, so use the reciprocal to detect negative zero.
    is_negative = (value < 0) | (F.pow(value, -1.0) < 0)
    sign_bit = shiftleft(
        is_negative.cast("long"), fmt.exponent_bits + fmt.fraction_bits
    )
    return magnitude_bits.bitwiseOR(sign_bit)
