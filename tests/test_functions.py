"""Value-level tests for column expressions. The malformed inputs are synthetic."""

import hashlib
import json
import math
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import evaluate, create_df
from wayfare.functions import binary, clock, fare_json, fare_keys, parsing, route_text
from wayfare.functions.airports import airport
from wayfare.functions.decay import decay_weight
from wayfare.plans import fare_lines
from wayfare.sources.schemas import SCHEMAS

ROUTES_SCHEMA = "routes array<struct<dep:string, arr:string, depdate:string, cabin:string, rate:double>>"


def assert_function_outputs(
    spark, function, expected: dict, schema: str = "text string"
):
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected), schema)))
        == expected
    )


def test_airport_maps_only_exact_city_codes(spark):
    city_to_airport = {"SHS_C": "SHA", "BJS_C": "PEK", "CQS_C": "CKG"}
    assert_function_outputs(
        spark,
        airport,
        city_to_airport | {code: code for code in ("shs_c", " BJS_C", "", None)},
    )


@pytest.mark.parametrize(
    "reader, readable, unreadable",
    [
        (
            parsing.real_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2024-2-9",
                "2024",
                "2024-02-29 ",
                "2024-02-29\n",
                "0000-01-01",
            ],
        ),
        (
            parsing.unsigned_int,
            {"007": 7, "999999999": 999999999},
            ["1000000000", "-1", "+1", "１"],
        ),
        (
            parsing.signed_int,
            {"-2147483648": -(2**31)},
            ["2147483648", "1.0", " 1", "-"],
        ),
        (
            parsing.unsigned_number,
            {"0.50": 0.5, "3": 3.0},
            [".5", "5.", "1e3", "NaN", "-1", "1d"],
        ),
        (parsing.signed_number, {"-0.5": -0.5}, ["--1", "Infinity"]),
        (parsing.boolean, {"TRUE": True, "false": False}, ["1", "t", "yes", "true "]),
    ],
)
def test_strict_parsers_accept_only_expected_format(
    spark, reader, readable, unreadable
):
    assert_function_outputs(
        spark, reader, readable | dict.fromkeys([*unreadable, "", None])
    )


def test_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1]}\n', '{"a": "text"}', '{"items": 1, "misfit": 2}']
    invalid = [
        "",
        "null",
        "7",
        "[{}]",
        "{} x",
        "{},{}",
        "{}]",
        "{}]}",
        '{"a": [1',
        "{'a': [1]}",
    ]
    invalid += ['{"b": NaN}', '{"b": "\\q"}', '{"a": [1],}', '{}],"b":[1', None]
    invalid += ['{},null],"sealed":true} junk', '{},null],"seal":0} junk']
    assert_function_outputs(
        spark,
        lambda text: parsing.json_object(text, "a: array<int>").isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_type_mismatch_preserves_sibling_values(spark):
    parse = partial(parsing.json_object, members="a: array<array<int>>, b: string")
    (parsed,) = evaluate(
        spark, parse, ['{"a": [[1], "x", [2]], "b": "kept"}'], "text string"
    )
    assert tuple(parsed) == ([[1], None, [2]], "kept")


@pytest.mark.parametrize(
    "data_type, code, numbers, extremes",
    [
        ("smallint", "h", st.integers(-(2**15), 2**15 - 1), [-(2**15), -1, 0]),
        ("int", "i", st.integers(-(2**31), 2**31 - 1), [-(2**31), 2**31 - 1]),
        ("bigint", "q", st.integers(-(2**63), 2**63 - 1), [-(2**63), 2**63 - 1]),
        (
            "float",
            "f",
            st.floats(width=32, allow_nan=False),
            [-0.0, 2.0**-149, -math.inf],
        ),
        (
            "double",
            "d",
            st.floats(allow_nan=False),
            [
                -0.0,
                5e-324,
                math.nextafter(2.0**60, 0),
                math.nextafter(math.inf, 0),
                math.inf,
            ],
        ),
    ],
)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_binary_numbers_are_big_endian(spark, data, data_type, code, numbers, extremes):
    values = extremes + data.draw(st.lists(numbers, min_size=50))
    hex_strings = [struct.pack(f">{code}", value).hex() for value in values]
    encode, decode = (
        partial(func, data_type=data_type) for func in (binary.encode, binary.decode)
    )
    assert evaluate(spark, encode, values, f"value {data_type}") == hex_strings
    assert (
        evaluate(spark, decode, [text.upper() for text in hex_strings], "text string")
        == values
    )


@pytest.mark.parametrize(
    "data_type, encoded, unreadable",
    [
        ("boolean", {True: "ff", False: "00"}, ["0", "0000", "zz"]),
        ("string", {"é": "c3a9", "": ""}, ["c3", "c"]),
        ("binary", {b"\x00\xff": "00ff"}, ["0g"]),
    ],
)
def test_binary_encodes_and_decodes_non_numeric_types(
    spark, data_type, encoded, unreadable
):
    decoded = {
        hex_string: value for value, hex_string in encoded.items()
    } | dict.fromkeys(unreadable)
    assert_function_outputs(
        spark,
        partial(binary.encode, data_type=data_type),
        encoded,
        f"value {data_type}",
    )
    assert_function_outputs(spark, partial(binary.decode, data_type=data_type), decoded)


def test_decay_weights_are_exact_within_the_window(spark):
    weight = partial(decay_weight, factor=Decimal("0.7"), max_age=15)
    expected = {-1: None, 0: 1, 3: Decimal("0.343"), 15: Decimal("0.7") ** 15, 16: None}
    assert_function_outputs(spark, weight, expected, "age int")


def test_timestamps_ignore_the_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 5, 999999)
    schema = "moment timestamp_ntz"
    half_hour = timedelta(minutes=30)
    assert_function_outputs(
        spark, clock.epoch_millis, {dst_gap_timestamp: 1710037805999}, schema
    )
    assert_function_outputs(
        spark, clock.month_to_second, {dst_gap_timestamp: "0310023005"}, schema
    )
    assert_function_outputs(
        spark,
        lambda timestamp: clock.time_bucket_start(
            clock.time_bucket(timestamp, half_hour), half_hour
        ),
        {dst_gap_timestamp: datetime(2024, 3, 10, 2, 30)},
        schema,
    )


def test_lead_labels_are_padded_but_not_truncated(spark):
    search_day = date(2024, 12, 20)
    labels = {0: "000", 7: "007", -1: "0-1", -100: "-100", 1200: "1200"}
    expected = {
        (search_day + timedelta(lead_days), search_day): label
        for lead_days, label in labels.items()
    }
    assert_function_outputs(
        spark, fare_keys.lead_label, expected, "departure date, search_day date"
    )


def test_departures_outside_search_year_map_to_next_years_table(spark):
    table_years = {2024: 2024, 2025: 2025, 2030: 2025, 2020: 2025}
    expected = {
        (date(year, 6, 1), date(2024, 12, 20)): table_year
        for year, table_year in table_years.items()
    }
    assert_function_outputs(
        spark, fare_keys.table_year, expected, "departure date, search_day date"
    )


def test_wide_key_is_recoverable_from_tall_key_of_any_length(spark):
    departure = date(2025, 1, 2)
    flights = [
        (origin, destination, departure, departure - timedelta(lead_days))
        for origin, destination in [
            ("PEK", "SHA"),
            ("BJS_C", "北京"),
            ("", ""),
            ("AB", "0101"),
        ]
        for lead_days in (0, -1, -1234, 110, 1200)
    ]
    wide_keys = [
        f"{hashlib.md5((a + b).encode()).hexdigest()[:3]}{a}{b}0102"
        for a, b, *_ in flights
    ]
    tall_keys = evaluate(
        spark, fare_keys.tall_key, flights, "dc string, ac string, da date, day date"
    )
    prefix_lengths = evaluate(spark, fare_keys.wide_key_length, tall_keys, "key string")
    assert [key[:length] for key, length in zip(tall_keys, prefix_lengths)] == wide_keys


def test_wide_key_length_rejects_invalid_tall_key(spark):
    with pytest.raises(Exception, match="not a tall fare key"):
        evaluate(spark, fare_keys.wide_key_length, ["000PEKSHA0102007"], "key string")


def test_json_payloads_are_compact_and_preserve_special_characters(spark):
    legs = [{"z": '东 "\\ 🛫', "a": "\\uD83D\\uDEEB"}, {"cs": []}]
    itineraries = [
        [],
        [[]],
        [[legs[0]]],
        [legs, [], [legs[1]]],
        ["x", [7, *legs, None], None],
    ]
    to_compact_json = partial(json.dumps, separators=(",", ":"), ensure_ascii=False)
    lines = [
        (1, date(2024, 12, 20), 0, "zhifei", json.dumps({"dl": dl}, indent=1))
        for dl in itineraries
    ]
    line = col("line")
    payloads_df = fare_lines.parse_lines(
        create_df(spark, lines, SCHEMAS["fare_lines"])
    ).select(
        fare_json.extract_itineraries_json(line),
        fare_json.build_flight_list_json(line, col("dl")),
    )
    flights = [[], [], legs[:1], [*legs, legs[1]], legs]
    assert payloads_df.collect() == [
        (to_compact_json(dl), f'{{"fl": {to_compact_json(fl)}}}')
        for dl, fl in zip(itineraries, flights)
    ]


def test_rate_text_rounds_half_up_and_keeps_at_least_one_decimal(spark):
    formatted = {
        "0.343": "0.343",
        "2": "2.0",
        "0.0000005": "0.000001",
        "0.0000004": "0.0",
    }
    expected = {
        Decimal(rate): text
        for rate, text in (formatted | {"1e7": "10000000.0"}).items()
    }
    assert_function_outputs(
        spark, route_text.rate_text, expected, "rate decimal(34,18)"
    )


def test_route_lists_serialize_lowest_ranked_first(spark):
    routes = [("PEK", "SHA", "2025-01-02", "Y", 2.0), (None, "CKG", "x", None, 0.49)]
    quoted_routes = (
        "[{'dep':'null','arr':'CKG','date':'x','cabin':'null','rate':0.49},"
        "{'dep':'PEK','arr':'SHA','date':'2025-01-02','cabin':'Y','rate':2.0}]"
    )
    assert evaluate(spark, route_text.packed_routes, [routes], ROUTES_SCHEMA) == [
        "(null,CKG,x,null,0.49)#(PEK,SHA,2025-01-02,Y,2.0)"
    ]
    responses = evaluate(
        spark,
        route_text.response_text,
        [([], routes)],
        f"no_{ROUTES_SCHEMA}, {ROUTES_SCHEMA}",
    )
    assert responses == [f"{{'curday':null,'compose':{quoted_routes}}}"]
