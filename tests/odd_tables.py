"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the deliberately malformed strings. Values are sampled from
short lists, so ties, duplicates and boundary values are frequent.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from wayfare.functions.clock import to_epoch_millis
from wayfare.queries import RUN_DAY

NAMES = [
    "ann",
    "anna",
    " ann",
    "bob",
    "G",
    "g",
    "Gil",
    "zoë",
    "旅客",
    "a%+/",
    "ann_1220",
    "0",
    "",
]
USERS = [*NAMES, None, *["hot"] * 7]
AIRPORTS = ["PEK", "SHA", "CKG", "CAN"]
LOCATION_CODES = [
    *AIRPORTS * 5,
    "BJS_C",
    "SHS_C",
    "CQS_C",
    "pek",
    " SHA",
    "",
    "北京",
    "A,B",
    "null",
    None,
]
DEPARTURE_DATES = [
    "2024-12-16",
    "2024-12-19",
    "2024-12-20",
    "2024-12-21",
    "2024-12-31",
    "2025-01-02",
]
DATE_STRINGS = [
    *DEPARTURE_DATES * 4,
    "2025-02-30",
    "2025-1-5",
    "20250105",
    "2025-01-05 ",
    "NULL",
    "",
    None,
]
CABINS = ["Y", "Y", "C", "F", "c", None]
RATES = [
    "0.7",
    "1",
    "1.0",
    "0.4899999999999999",
    "0.0000005",
    "2.5",
    "-1",
    "1e3",
    ".5",
    "x",
    "",
]
PRICES = [*"1000 900 901 810 500 0 007 1234567890 12.5 -1 --".split(), "", None]
FARE_KINDS = [
    *["zhifei"] * 10,
    *["zhongzhuan"] * 4,
    " zhifei ",
    "ZHIFEI",
    "zhifei\t",
    "bus",
]
TIMESTAMPS = [
    to_epoch_millis(date(2024, 12, day)) + shift
    for day in (1, 15, 18)
    for shift in (-1, 0)
]
CELL_VALUES = {
    ("basic", "dep"): AIRPORTS,
    ("basic", "arr"): [*AIRPORTS, ""],
    ("basic", "cabin"): ["Y", "C", "F", "f"],
    ("basic", "depdate"): DATE_STRINGS[-8:-1],
    ("basic", "rate"): [*RATES, " 1", "1\n"],
    ("basic", "Rate"): ["9"],
    ("meta", "lang"): ["zh", "en"],
    ("meta", "device"): ["phone", "📱"],
    ("meta", "note"): ["", "n" * 5000],
    ("meta", ""): ["nameless"],
    ("meta", "vip"): ["true", "TRUE", "False", "yes", "1"],
    ("meta", "visits"): ["7", "-007", "2147483647", "2147483648", "+1", "1.0"],
    ("meta", "profile"): [
        '{"tier": 3, "tags": ["b", "a"]}',
        '{"tier": "3", "tags": ["a", 1]}',
        '{"tier": 3.0, "tags": []}',
        '{"tier": 2147483648, "tags": "a"}',
        '{"tier": -1, "tags": [null]}',
        '{"tier": 3} junk',
        "{'tier': 3}",
        '[{"tier": 3}]',
    ],
    ("seen", "PEK-SHA"): ["1", "2"],
    ("seen", "北京-SHA"): ["1"],
    ("seen", "rate"): ["5"],
    ("stat", "tier"): ["0001", "FFFF", "8000", "001"],
    ("stat", "trips"): ["0000002a", "80000000", "0000002g"],
    ("stat", "miles"): ["7fffffffffffffff", "8000000000000000", "00"],
    ("stat", "share"): ["3f000000", "BF800000", "00000001", "7f800000"],
    ("stat", "score"): ["3fe6666666666666", "0000000000000001", "fff0000000000000", ""],
    ("stat", "member"): ["00", "ff", "01", "0"],
    ("Basic", "dep"): ["PEK"],
}


class _RowGenerator(Random):
    """Generate random rows one at a time; each table has a method of the same name."""

    def day(self, days_back: int) -> date:
        return RUN_DAY - timedelta(self.randint(0, days_back))

    def moment(self, days_back: int) -> datetime | None:
        start = datetime.combine(self.day(days_back), datetime.min.time())
        minutes = self.choice([0, 0, 10, 30, 60, 90, 1410])
        jitter = self.choice([0, 0, 0, 1, -1])
        return self.maybe(start + timedelta(minutes=minutes, microseconds=jitter))

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def some(self, factory, max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def pick(self, **choices) -> dict:
        return {column: self.choice(values) for column, values in choices.items()}

    def search_log(self, index: int) -> dict:
        days_back = self.choice([2, 22])
        return {
            "log_id": index,
            "dt": str(self.day(days_back)),
            "search_time": self.moment(days_back),
            **self.pick(userid=USERS, dep=LOCATION_CODES, arr=LOCATION_CODES),
            **self.pick(searchcabincode=CABINS, pdate=DATE_STRINGS),
            **self.pick(
                searchid=["NULL", "NULL", "null", "s1", None],
                usecache=[0, 1, 1, 2, None],
            ),
        }

    def live_searches(self, index: int) -> dict:
        date_suffix = self.choice(
            [*["_1220"] * 6, "_1218", "_1219", "_1221", "1220", "_"]
        )
        return {
            "rowkey": f"{self.choice(USERS) or ''}{date_suffix}{self.randint(0, 23):02}0000{index}",
            **self.pick(userid=USERS, dep=LOCATION_CODES, arr=LOCATION_CODES),
            **self.pick(depdate=DATE_STRINGS, searchcabincode=CABINS),
        }

    def pref_store(self, index: int) -> dict:
        def generate_entry() -> str:
            route = self.choice([(["PEK"], ["SHA"]), *[(AIRPORTS, LOCATION_CODES)] * 4])
            pools = (*route, DATE_STRINGS, CABINS, RATES[:6] + RATES)
            fields = ",".join(self.choice(pool) or "null" for pool in pools)
            return self.choice(
                [*[f"({fields})"] * 8, fields, f"({fields},)", fields[:9], ""]
            )

        data = "#".join(generate_entry() for _ in range(self.randint(3, 12)))
        return {
            "userid": ["idle", "blank", "hot", *NAMES][index],
            "data": [None, "", data][min(index, 2)],
            "written_on": self.day(30),
        }

    def air_orders(self, _: int) -> dict:
        status = self.choice(
            ["5", "52", "53", "71", "73", "74", "75", "1", " 5", "05", None]
        )
        return {
            "order_id": self.randint(1, 90),
            "orderstatue": status,
            "dt": str(self.day(3)),
        }

    def air_order_details(self, _: int) -> dict:
        departure = datetime.fromisoformat(self.choice(DEPARTURE_DATES))
        return {
            "order_id": self.randint(5, 100),
            "dep_time": self.maybe(
                departure - timedelta(microseconds=self.randint(0, 1))
            ),
            "create_time": self.moment(self.choice([2, 7])),
            "dt": str(self.day(3)),
            **self.pick(
                user_id=[*USERS, "new"],
                dep_code=LOCATION_CODES,
                arr_code=LOCATION_CODES,
                cabin=CABINS,
            ),
        }

    def flight_routes(self, _: int) -> dict:
        return self.pick(scode=LOCATION_CODES[-14:], ecode=LOCATION_CODES[-14:])

    def fare_lines(self, index: int) -> dict:
        def generate_offer() -> dict:
            return self.pick(
                fp=PRICES, cw=["E", "B", None], dis=RATES, tn=["9", "A", ""]
            )

        def generate_leg() -> dict:
            fields = self.pick(
                no=["X1", None], airc=["东", '"\\', "✈🛫"], sc=AIRPORTS, ec=AIRPORTS
            )
            return {**fields, "st": "08:00", "cs": self.some(generate_offer, 4)}

        itineraries = self.some(lambda: self.some(generate_leg, 2), 4)
        document = self.pick(
            da=[*DEPARTURE_DATES * 5, "2028-01-01", "2021-01-01", *DATE_STRINGS[-7:]],
            dc=[*["PEK"] * 20, *AIRPORTS * 3, "BJS_C", "", "北京", 7, None],
            ac=[*["SHA"] * 20, *AIRPORTS * 3, "0101", ["SHA"]],
            dl=[
                *[itineraries] * 25,
                ["x", *(itineraries or []), [7]],
                "[]",
                {"dl": []},
            ],
        )
        line = json.dumps(document, ensure_ascii=self.random() < 0.3)
        malformed = [
            line[:-1],
            f"{line} x",
            f"{line},{line}",
            f"[{line}]",
            line.replace('"', "'"),
        ]
        return {
            "line_id": index,
            "search_day": self.day(3),
            "line": self.choice(
                [*[line] * 60, f" {line}\n", *malformed, "null", "", None]
            ),
            **self.pick(search_hour=[0, 1, 23], kind=FARE_KINDS),
        }

    def cell(self) -> dict:
        family, qualifier = self.choice(
            list(CELL_VALUES)[: self.choice([3, None, None])]
        )
        value = self.choice(CELL_VALUES[family, qualifier])
        ts = self.choice(TIMESTAMPS)
        return {"family": family, "qualifier": qualifier, "value": value, "ts": ts}

    def entry(self) -> dict:
        cell = {field: self.maybe(value) for field, value in self.cell().items()}
        return cell | self.pick(ts=[cell["ts"], None])

    def cell_store(self, index: int) -> dict:
        cell = {"seq": index, "rowkey": self.choice(USERS) or "", **self.cell()}
        if index % 10 == 0:
            ts = TIMESTAMPS[0] + self.randint(0, 40)
            cell |= {"rowkey": "deep", "family": "basic", "qualifier": "dep", "ts": ts}
        return cell

    def request(self, seq: int) -> dict:
        return {"seq": seq, **self.pick(rowkey=[*USERS, "new"], put_ts=TIMESTAMPS)}

    def cell_puts(self, index: int) -> dict:
        def generate_family() -> dict:
            name = self.choice(
                [*["basic"] * 4, "meta", "seen", "stat", "Basic", "audit", None]
            )
            return {"family": name, "cols": self.some(self.entry, 4)}

        return self.request(index) | {"families": self.some(generate_family, 3)}

    def flat_rows(self, index: int) -> dict:
        values = self.some(lambda: self.choice(LOCATION_CODES), 7)
        return self.request(index) | {"vals": values, "attrs": self.some(self.entry, 4)}

    def cell_deletes(self, index: int) -> dict:
        request = self.request(index * 4)
        return request | {
            "whole_row": index % 13 == 5,
            "targets": self.some(self.entry, 5),
        }

    def cell_regions(self, index: int) -> dict:
        start_key = ["", "G", "anna", "c", "hot", "hou", "é"][index]
        return {"start_key": start_key, "region_name": f"region {index}"}


_ROW_COUNTS = {
    "search_log": 1500,
    "live_searches": 400,
    "pref_store": len(NAMES),
    "air_orders": 200,
    "air_order_details": 400,
    "flight_routes": 22,
    "fare_lines": 700,
    "cell_store": 900,
    "cell_puts": 160,
    "flat_rows": 120,
    "cell_deletes": 40,
    "cell_regions": 7,
}
_TABLES_WITH_DUPLICATES = (
    "search_log",
    "air_orders",
    "air_order_details",
    "flight_routes",
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = {}
    for name, row_count in _ROW_COUNTS.items():
        rows = [getattr(generator, name)(index) for index in range(row_count)]
        if name in _TABLES_WITH_DUPLICATES:
            rows += generator.choices(rows, k=row_count // 10)
        generator.shuffle(rows)
        tables[name] = rows
    return tables
