"""Serialization formats for serving ranked routes.

A route list is an array of structs with the fields ``ROUTE_FIELDS``, highest-ranked route first.
All formats serialize it in reverse order and write null fields as the string ``null``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

ROUTE_FIELDS = ("dep", "arr", "depdate", "cabin", "rate")

# Formats expected by consumers of the serving table.
ENTRY_SEPARATOR = "#"
PACKED_ENTRY_TEMPLATE = "(%s,%s,%s,%s,%s)"
QUOTED_ENTRY_TEMPLATE = "{'dep':'%s','arr':'%s','date':'%s','cabin':'%s','rate':%s}"
RESPONSE_TEMPLATE = "{'curday':%s,'compose':%s}"
RATE_DECIMALS = 6

_ROUNDED_RATE_TYPE = f"decimal(38,{RATE_DECIMALS})"


def format_field(value: Column) -> Column:
    """Replace a null value with the string ``null``."""
    return coalesce(value, lit("null"))


def rate_text(rate: Column) -> Column:
    """Format a rate rounded half up to six decimals, trimming extra trailing zeros: 0.343, 2.0."""
    overflow_fallback = format_string("%.6f", rate.cast("double"))
    return regexp_replace(
        coalesce(rate.try_cast(_ROUNDED_RATE_TYPE).cast("string"), overflow_fallback),
        "0{1,5}$",
        "",
    )


def parse_rate(text: Column) -> Column:
    """Parse a decimal string of any length as a double, rounded half up to six decimals."""
    return coalesce(
        text.try_cast(_ROUNDED_RATE_TYPE).cast("double"), text.try_cast("double")
    )


def format_route_fields(route: Column) -> list[Column]:
    """Format a route's fields as strings, in ``ROUTE_FIELDS`` order."""
    return [
        *(format_field(route[name]) for name in ROUTE_FIELDS[:-1]),
        rate_text(route["rate"]),
    ]


def _format_entries(routes: Column, template: str) -> Column:
    return transform(
        reverse(routes),
        lambda route: format_string(template, *format_route_fields(route)),
    )


def packed_routes(routes: Column) -> Column:
    """Serialize a route list as ``(dep,arr,depdate,cabin,rate)#(...)``."""
    return array_join(_format_entries(routes, PACKED_ENTRY_TEMPLATE), ENTRY_SEPARATOR)


def format_quoted_routes(routes: Column) -> Column:
    """Serialize a route list as ``[{'dep':'PEK',...},{...}]``, or return null if it is empty."""
    entries = array_join(_format_entries(routes, QUOTED_ENTRY_TEMPLATE), ",")
    return when(size(routes) > 0, concat(lit("["), entries, lit("]")))


def response_text(today: Column, composed: Column) -> Column:
    """Build a preference lookup response from the current-day and blended route lists."""
    return format_string(
        RESPONSE_TEMPLATE, format_quoted_routes(today), format_quoted_routes(composed)
    )


def split_packed_entries(packed: Column) -> Column:
    """Split a packed route list into entries, preserving empty ones."""
    return split(packed, ENTRY_SEPARATOR)


def split_entry_fields(entry: Column) -> Column:
    """Split a packed entry into fields without validating the field count."""
    return split(replace(replace(entry, lit("(")), lit(")")), ",")
