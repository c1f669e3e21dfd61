"""Row keys for the fare tables.

A wide key identifies a route and departure date, and a tall key appends the lead time. Both are
salted with a hash of the route to distribute adjacent routes across the table's key ranges.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    format_string,
    get,
    greatest,
    length,
    lit,
    lpad,
    md5,
    raise_error,
    sequence,
    substr,
    substring,
    when,
    year,
)

from wayfare.functions.clock import format_month_day
from wayfare.functions.parsing import full_match

SALT_LENGTH = 3
LEAD_LENGTH = 3
_DAY_LENGTH = 4
_STANDARD_CODE_LENGTH = 3
_MAX_LEAD_LENGTH = 8
_DAY_AND_LEAD_PATTERN = "(0[1-9]|1[0-2])[0-3][0-9]([-0-9]{3}|-?[1-9][0-9]{2,})"


def route_salt(origin: Column, destination: Column) -> Column:
    """Return the leading hex digits of the MD5 of the concatenated origin and destination."""
    return substring(md5(concat(origin, destination)), 1, SALT_LENGTH)


def lead_days(departure: Column, search_day: Column) -> Column:
    """Return the number of days from search to departure, negative for past departures."""
    return datediff(departure, search_day)


def lead_label(departure: Column, search_day: Column) -> Column:
    """Left-pad the lead days with zeros, without truncating: 007, 0-1, 1200."""
    lead_str = lead_days(departure, search_day).cast("string")
    return lpad(lead_str, greatest(length(lead_str), lit(LEAD_LENGTH)), "0")


def build_wide_key(origin: Column, destination: Column, departure: Column) -> Column:
    """Concatenate the salt, origin, destination and departure date (MMdd)."""
    return concat(
        route_salt(origin, destination),
        origin,
        destination,
        format_month_day(departure),
    )


def tall_key(
    origin: Column, destination: Column, departure: Column, search_day: Column
) -> Column:
    """Build a tall key by appending the lead label to the wide key."""
    return concat(
        build_wide_key(origin, destination, departure),
        lead_label(departure, search_day),
    )


def table_year(departure: Column, search_day: Column) -> Column:
    """Return a fare's table year: the search year if it departs that year, otherwise the next."""
    search_year = year(search_day)
    return when(year(departure) == search_year, search_year).otherwise(search_year + 1)


def wide_key_length(key: Column) -> Column:
    """Return the length of the wide key prefix of a tall key.

    The route codes and lead label are variable-length. A prefix is valid if it ends in MMdd, is
    followed by a lead label, and its codes hash to the key's salt. The length for two
    three-letter codes is tried first, then the other candidates from longest label to shortest.
    """

    def is_valid_prefix(prefix_length: Column) -> Column:
        codes_length = prefix_length - SALT_LENGTH - _DAY_LENGTH
        codes = key.substr(lit(SALT_LENGTH + 1), codes_length)
        salt_matches = (codes_length >= 0) & key.startswith(route_salt(codes, lit("")))
        return salt_matches & full_match(
            substr(key, prefix_length - _DAY_LENGTH + 1), _DAY_AND_LEAD_PATTERN
        )

    standard_length = lit(SALT_LENGTH + 2 * _STANDARD_CODE_LENGTH + _DAY_LENGTH)
    candidate_lengths = sequence(
        length(key) - _MAX_LEAD_LENGTH, length(key) - LEAD_LENGTH
    )
    invalid_key_error = raise_error(format_string("not a tall fare key: %s", key))
    return coalesce(
        when(is_valid_prefix(standard_length), standard_length),
        get(F.filter(candidate_lengths, is_valid_prefix), 0),
        invalid_key_error,
    )
