"""Strict parsers for string columns.

Spark's casts accept padding, exponents and partial dates. These parsers accept one format per
type and return null for anything else, so malformed values neither fail a job nor pass as
valid data.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# JSON strings lose their quotes when read as text. This prefix distinguishes them from other types.
_STRING_MARKER = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), body)[0]


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(full_match(text, pattern), text.try_cast(data_type))


def real_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def unsigned_int(text: Column) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return _cast_if_matches(text, "[0-9]{1,9}", "int")


def signed_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional minus sign."""
    return _cast_if_matches(text, "-?[0-9]+", "int")


def unsigned_number(text: Column) -> Column:
    """Parse an unsigned number with an optional fractional part as a double."""
    return _cast_if_matches(text, UNSIGNED_DECIMAL_PATTERN, "double")


def signed_number(text: Column) -> Column:
    """Parse a number with an optional minus sign and fractional part as a double."""
    return _cast_if_matches(text, f"-?{UNSIGNED_DECIMAL_PATTERN}", "double")


def boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, "(?i:true|false)", "boolean")


def json_object(text: Column, members: str) -> Column:
    """Parse the given fields (``"name: type, ..."``) of a JSON object; return null if malformed.

    A field or nested element with a type mismatch becomes null without affecting its siblings.
    Only records with such mismatches are reparsed, one nesting level at a time. Whether a record
    is a valid object therefore does not depend on the requested fields.
    """
    target_schema = StructType.fromDDL(f"struct<{members}>")
    marked_json = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    raw_struct = _parse_strict_object(marked_json, _to_string_schema(target_schema))
    return coalesce(
        _parse_strict_object(text, members), _cast_fields(raw_struct, target_schema)
    )


def _parse_strict_object(text: Column, members: str) -> Column:
    """Parse a JSON object that matches the schema and has no trailing content, or return null."""
    # The parser stops after the first value, so wrap the input in an envelope that must be fully
    # parsed. The trailing checksum is a hash of the input, so the input cannot spoof it.
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"items":['), text, lit(',null],"seal":'), checksum, lit("}")
    )
    schema = f"struct<items: array<struct<{members}>>, seal: bigint, misfit: string>"

    def extract_payload(parsed: Column) -> Column:
        is_valid = (parsed["seal"] == checksum) & parsed["misfit"].isNull()
        return when(is_valid & (size(parsed["items"]) == 2), parsed["items"][0])

    return let(from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_payload)


def _to_string_schema(members: StructType) -> str:
    return ", ".join(f"{_STRING_MARKER}{name}: string" for name in members.names)


def _cast_fields(raw_struct: Column, members: StructType) -> Column:
    def cast_struct(raw_fields: Column) -> Column:
        values = (
            _cast_value(raw_fields[_STRING_MARKER + field.name], field.dataType).alias(
                field.name
            )
            for field in members
        )
        return when(raw_fields.isNotNull(), struct(*values))

    return let(raw_struct, cast_struct)


def _cast_value(text: Column, target_type: DataType) -> Column:
    """Cast a marker-prefixed string, or raw JSON containing such strings, to ``target_type``."""
    if isinstance(target_type, StructType):
        schema = f"struct<{_to_string_schema(target_type)}>"
        return _cast_fields(
            from_json(when(text.startswith("{"), text), schema), target_type
        )
    if isinstance(target_type, ArrayType):
        elements = from_json(when(text.startswith("["), text), "array<string>")
        return transform(
            elements, lambda element: _cast_value(element, target_type.elementType)
        )
    string_case = when(
        text.startswith(_STRING_MARKER), substr(text, lit(2)).try_cast(target_type)
    )
    if isinstance(target_type, StringType):
        return string_case.otherwise(text)
    return string_case.otherwise(try_parse_json(text).try_cast(target_type))


def json_string(member: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(member) == "STRING", member.cast("string"))


def json_int(member: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return when(schema_of_variant(member) == "BIGINT", member.try_cast("int"))


def json_strings(member: Column) -> Column:
    """Return a variant's elements if it is a JSON array of only strings, otherwise null."""
    strings = transform(try_variant_get(member, "$", "array<variant>"), json_string)
    return when(forall(strings, lambda text: text.isNotNull()), strings)
