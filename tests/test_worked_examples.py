"""Check queries against hand-computed results on small, boundary-case inputs."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import collect_sorted_tuples, write_tables
from wayfare.queries import RUN_DAY
from wayfare.queries.catalog import get_all_queries
from wayfare.sources.schemas import SCHEMAS

YESTERDAY = RUN_DAY - timedelta(1)
NEW_YEARS_EVE = date(2024, 12, 31)
NOON = datetime(2024, 12, 20, 12)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        for table, id_column in (("search_log", "log_id"), ("fare_lines", "line_id")):
            tables[table] = [
                {id_column: i} | row for i, row in enumerate(tables.get(table, ()))
            ]
        order_ids = {row["order_id"] for row in tables.get("air_order_details", ())}
        paid_orders = [
            {"order_id": order_id, "orderstatue": "5", "dt": str(RUN_DAY)}
            for order_id in order_ids
        ]
        input_dir = write_tables(
            tmp_path, dict.fromkeys(SCHEMAS, ()) | {"air_orders": paid_orders} | tables
        )
        return collect_sorted_tuples(
            get_all_queries()[name](spark, input_dir), *columns
        )

    return run_query


def search(arr, search_time):
    row = {
        "userid": "ann",
        "dep": "PEK",
        "arr": arr,
        "pdate": str(NEW_YEARS_EVE),
        "usecache": 1,
    }
    return row | {"dt": str(search_time.date()), "search_time": search_time}


def make_live_search(rowkey, arr, depdate=NEW_YEARS_EVE):
    return {"rowkey": rowkey, "dep": "BJS_C", "arr": arr, "depdate": str(depdate)}


def stored(user_id, *routes):
    data = "#".join(f"(PEK,{arr},{NEW_YEARS_EVE},Y,{rate})" for arr, rate in routes)
    return {"userid": user_id, "data": data, "written_on": YESTERDAY}


def make_ticket(order_id, arr, user_id="ann", made=NOON, days_off=0, cabin="Y"):
    row = {
        "order_id": order_id,
        "user_id": user_id,
        "dep_code": "BJS_C",
        "arr_code": arr,
        "cabin": cabin,
    }
    departure = datetime(2024, 12, 31, 23, 59) + timedelta(days_off)
    return row | {"dep_time": departure, "create_time": made, "dt": str(YESTERDAY)}


def make_fare(
    hour, *itineraries, day=RUN_DAY, arr="SHA", da=NEW_YEARS_EVE, kind="zhifei"
):
    """Build a ``fare_lines`` row. Each itinerary is a string of space-separated leg prices."""
    dl = [
        [{"cs": [{"fp": price}]} for price in leg_prices.split()]
        for leg_prices in itineraries
    ]
    line = json.dumps({"dc": "PEK", "ac": arr, "da": str(da), "dl": dl})
    return {"search_day": day, "search_hour": hour, "kind": kind, "line": line}


def test_hit_rate_by_rank(run):
    # B's rate rises to 1.343 and ties with A, which ranks first by airport code. F ranks sixth.
    rates = [("A", 1.343), ("B", 0.343), ("C", 0.3), ("D", 0.2), ("E", 0.1), ("F", 0.1)]
    actual = run(
        "hit_rate_by_rank",
        pref_store=[stored("ann", *rates)],
        live_searches=[
            make_live_search("ann_1220a", "B"),
            make_live_search("ann_1219a", "F"),
        ],
        air_order_details=[
            make_ticket(1, "B"),
            make_ticket(1, "E"),
            make_ticket(2, "F"),
            make_ticket(3, "A", "bob"),
        ],
    )
    middle_rank_rows = [(k, 4, 1, 2, 1, 0.25) for k in (2, 3, 4)]
    assert actual == [(1, 4, 0, 2, 0, 0.0), *middle_rank_rows, (5, 4, 2, 2, 1, 0.5)]


def test_decay_parameter_sweep(run):
    # Three 4-day-old searches outscore one 1-day-old search when 3 * decay**3 > 1.
    searches = [
        search("A", NOON - timedelta(2)),
        *[search("B", NOON - timedelta(5))] * 3,
    ]
    searches += [search("B", NOON - timedelta(1))]
    actual = run(
        "decay_parameter_sweep",
        search_log=searches,
        air_order_details=[make_ticket(1, "B")],
    )
    assert actual == [
        (
            decay_pct,
            window_days,
            1,
            int(window_days > 3 and decay_pct >= 70),
            int(window_days > 3),
        )
        for decay_pct in (30, 50, 70, 90, 100)
        for window_days in (3, 7, 15)
    ]


def test_point_in_time_evaluation(run):
    window_start = datetime(2024, 12, 5)
    search_times = {
        "A": NOON - timedelta(0, 1),
        "B": NOON,
        "C": window_start,
        "D": window_start - timedelta(0, 1),
    }
    actual = run(
        "point_in_time_evaluation",
        *("arr", "rk", "rate", "hit"),
        search_log=[search(arr, time) for arr, time in search_times.items()],
        air_order_details=[make_ticket(1, arr) for arr in search_times],
    )
    assert actual == [
        ("A", 1, 1.0, True),
        ("B", None, None, False),
        ("C", 2, pytest.approx(0.7**15), True),
        ("D", None, None, False),
    ]


def test_ticket_fare_as_of(run):
    order_times = [
        NOON - timedelta(hours=3),
        NOON - timedelta(0, 1),
        NOON,
        NOON + timedelta(hours=2),
    ]
    actual = run(
        "ticket_fare_as_of",
        *("order_id", "price", "later_low"),
        fare_lines=[
            make_fare(10, "300"),
            make_fare(12, "100"),
            make_fare(12, "500"),
            make_fare(14, "700"),
        ],
        air_order_details=[
            make_ticket(order_id, "SHA", made=time)
            for order_id, time in enumerate(order_times)
        ],
    )
    assert actual == [(0, None, 300), (1, 300, 500), (2, 500, 700), (3, 700, None)]


def test_fare_calendar(run):
    lines = [
        make_fare(1, "500"),
        make_fare(23, "200", day=YESTERDAY),
        make_fare(2, "--"),
    ]
    lines += [
        make_fare(0, "500", da=RUN_DAY),
        make_fare(0, "501", da=NEW_YEARS_EVE + timedelta(1)),
    ]
    lines += [make_fare(0, "1", da=YESTERDAY)]
    columns = ("da", "price", "lowest_price", "quotes", "cheapest_day")
    assert run("fare_calendar", *columns, fare_lines=lines) == [
        (RUN_DAY, 500, 500, 1, True),
        (NEW_YEARS_EVE, 500, 200, 2, True),
        (NEW_YEARS_EVE + timedelta(1), 501, 501, 1, False),
    ]


def test_fare_intraday_changes(run):
    quotes = [
        (23, "400"),
        (0, "500"),
        (5, "1"),
        (5, "300"),
        (6, "300"),
        (9, "600"),
        (10, "-1"),
    ]
    lines = [make_fare(*quote) for quote in quotes] + [
        make_fare(23, "900", day=YESTERDAY)
    ]
    assert [row[3:] for row in run("fare_intraday_changes", fare_lines=lines)] == [
        (YESTERDAY, 1, 900, 900, 900, 900, 23, 0, 0),
        (RUN_DAY, 5, 500, 400, 300, 600, 5, 1, 2),
    ]


def test_direct_vs_connecting(run):
    lines = [
        make_fare(1, "900", "800"),
        make_fare(1, "300 400", "10 --", "", kind="zhongzhuan"),
    ]
    lines += [make_fare(2, arr="CKG"), make_fare(1, "100", arr="CKG")]
    assert run("direct_vs_connecting", fare_lines=lines) == [
        ("PEK", "CKG", NEW_YEARS_EVE, None, None, None),
        ("PEK", "SHA", NEW_YEARS_EVE, 800, 700, 100),
    ]


def test_preference_churn(run):
    searches = [
        search(arr, NOON - timedelta(1)) for arr in ("A", "B", "B", None, "X,Y")
    ]
    preferences = [
        stored("ann", ("A", 1), ("null", 1), ("C", 1)),
        stored("idle", ("A", 1)),
    ]
    assert run("preference_churn", search_log=searches, pref_store=preferences) == [
        ("ann", 2, 1, 1, True, 1)
    ]


def test_day_and_cabin_accuracy(run):
    tickets = [
        make_ticket(1, "A"),
        make_ticket(2, "A", days_off=-3, cabin="C"),
        make_ticket(3, "A", days_off=4),
    ]
    preferences = [stored("ann", ("A", 1))]
    actual = run(
        "day_and_cabin_accuracy", pref_store=preferences, air_order_details=tickets
    )
    assert actual == [(1, 3, 1, 2, 2)]


def test_fare_drop_offers(run):
    prices_by_arr = {"A": (1000, 900), "B": (1000, 901), "C": (1000, 500, 1000)}
    lines = [
        make_fare(h, str(p), arr=arr)
        for arr, prices in prices_by_arr.items()
        for h, p in enumerate(prices)
    ]
    preferences = [stored("ann", *((arr, 1) for arr in prices_by_arr))]
    columns = ("arr", "price", "highest_price")
    actual = run("fare_drop_offers", *columns, pref_store=preferences, fare_lines=lines)
    assert actual == [("A", 900, 1000)]


def test_unpriced_demand(run):
    searches = [make_live_search(f"ann_1220{i}", arr) for i, arr in enumerate("ABBC")]
    searches += [
        make_live_search("bob_1220a", "B"),
        make_live_search("bob_1220b", "D", YESTERDAY),
        make_live_search("bob_1219", "E"),
    ]
    lines = [
        make_fare(0, "1", arr="A"),
        make_fare(23, "1", arr="B", day=YESTERDAY),
        make_fare(0, "--", arr="C"),
    ]
    columns = ("arr", "searches", "users", "last_priced")
    actual = run("unpriced_demand", *columns, live_searches=searches, fare_lines=lines)
    assert actual == [("B", 3, 2, YESTERDAY), ("C", 1, 1, None)]


def test_routes_with_extreme_stored_rates_are_retained(run):
    preferences = [stored("ann", ("A", "0.0000005"), ("B", 10**40))]
    actual = run(
        "composed_preferences_job", "rk", "arr", "rate", pref_store=preferences
    )
    assert actual == [(1, "B", 1e40), (2, "A", 0.000001)]
    ((_, response),) = run("serving_responses_job", pref_store=preferences)
    assert f"'rate':{10**40}.0}}" in response


def test_duplicate_json_keys_and_malformed_leg_do_not_drop_valid_offers(run):
    # Synthetic line with deliberate duplicate keys and a wrongly typed field.
    legs = '{"x": 1, "x": 2, "cs": "[{}]"}, {"cs": [{"fp": "700"}]}'
    line = f'{{"t": 1, "t": 2, "dc": "A", "ac": "B", "da": "{NEW_YEARS_EVE}", "dl": [[{legs}]]}}'
    lines = [make_fare(0) | {"line": line}]
    assert run("fare_line_validation", "verdict", fare_lines=lines) == [("ok",)]
    assert run("parse_fares", "dc", "leg_no", "fp", fare_lines=lines) == [("A", 2, 700)]


def test_fare_history_distinguishes_departure_years(run):
    next_new_years_eve = date(2025, 12, 31)
    lines = [
        make_fare(3, "100"),
        make_fare(2, "50"),
        make_fare(3, "200", da=next_new_years_eve),
        make_fare(9, day=YESTERDAY),
    ]
    lines += [make_fare(0, "1", day=NEW_YEARS_EVE + timedelta(1))]
    searches = [
        search("SHS_C", NOON) | {"pdate": f"{year}-12-31"} for year in range(2023, 2027)
    ]
    columns = ("da", "lead_days", "search_hour", "price")
    actual = run("fare_history_lookup", *columns, fare_lines=lines, search_log=searches)
    assert actual == [
        (NEW_YEARS_EVE, 11, 3, 100),
        (NEW_YEARS_EVE, 12, 9, None),
        (next_new_years_eve, 376, 3, 200),
    ]
