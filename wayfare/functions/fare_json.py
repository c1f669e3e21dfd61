"""Column expressions for the JSON payload of a fare line.

The ``dl`` field is an array of itineraries, each an array of legs. A leg's ``cs`` field is an
array of offers, and an offer's ``fp`` field is its price.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    call_function,
    coalesce,
    concat,
    decode,
    flatten,
    forall,
    format_string,
    get_json_object,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    unhex,
    when,
)

from wayfare.functions.parsing import let, unsigned_int

_SURROGATE_PAIR_PATTERN = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"


def _min_leg_price(leg: Column) -> Column:
    return array_min(transform(leg["cs"], lambda offer: unsigned_int(offer["fp"])))


def lowest_price(itineraries: Column) -> Column:
    """Return the lowest valid price across all offers, or null if there is none."""
    return array_min(
        transform(itineraries, lambda legs: array_min(transform(legs, _min_leg_price)))
    )


def min_itinerary_price(itineraries: Column) -> Column:
    """Return the lowest total among itineraries with a price for every leg, or null."""

    def sum_leg_prices(legs: Column) -> Column:
        total_price = aggregate(
            legs, lit(0).cast("long"), lambda acc, leg: acc + _min_leg_price(leg)
        )
        return when(size(legs) > 0, total_price)

    return array_min(transform(itineraries, sum_leg_prices))


def _unescape_surrogate_pairs(json: Column) -> Column:
    """Unescape characters above U+FFFF, which Spark serializes as escaped surrogate pairs."""

    def unescape_token(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(_SURROGATE_PAIR_PATTERN), character).otherwise(token)

    tokens = regexp_extract_all(json, lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0)
    unescaped = array_join(transform(tokens, unescape_token), "")
    return when(json.contains("\\uD"), unescaped).otherwise(json)


def extract_itineraries_json(line: Column) -> Column:
    """Extract itineraries as compact JSON, with field order preserved and non-ASCII unescaped."""
    return let(get_json_object(line, "$.dl"), _unescape_surrogate_pairs)


def build_flight_list_json(line: Column, itineraries: Column) -> Column:
    """Flatten a line's legs into ``{"fl": [leg,leg]}``; ``itineraries`` is its parsed ``dl``.

    Legs of a well-formed line are extracted in a single pass. If an itinerary or leg has an
    unexpected type, the valid legs are extracted individually by index.
    """

    def extract_legs(legs: Column, itinerary_index: Column) -> Column:
        def extract_leg(leg: Column, leg_index: Column) -> Column:
            path = format_string("$.dl[%d][%d]", itinerary_index, leg_index)
            return when(leg.isNotNull(), call_function("get_json_object", line, path))

        return transform(legs, extract_leg)

    def has_no_null_legs(legs: Column) -> Column:
        return forall(legs, lambda leg: leg.isNotNull())

    fast_path_json = when(
        forall(itineraries, has_no_null_legs), get_json_object(line, "$.dl[*][*]")
    )
    extracted_legs = flatten(array_compact(transform(itineraries, extract_legs)))
    fallback_json = concat(lit("["), array_join(extracted_legs, ","), lit("]"))
    legs_json = let(coalesce(fast_path_json, fallback_json), _unescape_surrogate_pairs)
    return concat(lit('{"fl": '), legs_json, lit("}"))
