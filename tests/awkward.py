"""Generate a small random export covering the edge cases that the table keys allow.

All names, addresses and SQL statements are synthetic. Values are drawn from short lists so that
ties, duplicates, nulls, orphaned foreign keys and boundary timestamps occur frequently.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from curbside.sources.schemas import DIMENSION_KEYS, SCHEMAS, WEATHER_MEASURES
from tests.builders import Record

_CITIES = (
    "Alby",
    "Alby",
    "Alby",
    "Brin",
    "Brin",
    "ALBY",
    "Brin ",
    "Çeré",
    "ÇERÉ",
    "Nowhere",
)
_DAYS = (
    *(
        date(2021, 12, 20) + timedelta(days=offset)
        for offset in range(0, 24)
        if offset % 7 != 3
    ),
    date(2018, 12, 31),
    date(2019, 6, 1),
    date(2020, 12, 24),
    date(2021, 3, 14),
    date(2022, 12, 30),
)
_MICROSECOND = timedelta(microseconds=1)
_DURATIONS = (
    *[timedelta(hours=1)] * 6,
    timedelta(0),
    -_MICROSECOND,
    timedelta(hours=-5),
    timedelta(hours=1, seconds=0.9),
    timedelta(days=1),
    timedelta(days=1) + _MICROSECOND,
    timedelta(days=7, hours=1),
    timedelta(days=7, hours=1) + _MICROSECOND,
    timedelta(days=400),
)
_STATES = ("SUCCEEDED",) * 5 + (
    "FAILED",
    "CANCELLED",
    "SKIPPED",
    "SCHEDULED",
    "scheduled ",
)
_STATEMENTS = (
    "SELECT 1",
    "  select\t22\r\n",
    "select 'a''b', ?3 from t9",
    "select 'unpaired",
    "SELECT 'two\nlines' FROM É",
    "select ٣",
    "",
)


class _RandomGenerator(Random):
    def maybe(self, value: Any, missing: float = 0.06) -> Any:
        return None if self.random() < missing else value

    def pick(self, *values: Any) -> Any:
        return self.maybe(self.choice(values))

    def amount(self) -> Decimal | None:
        return self.pick(
            *map(Decimal, ("-3.05", "0", "2.50", "2.50", "5.00", "7.77", "19.99"))
        )

    def moment(self) -> datetime:
        midnight = datetime.combine(self.choice(_DAYS), datetime.min.time())
        return (
            midnight
            + timedelta(hours=self.choice((0, 2, 2.5, 4, 12, 22)))
            + self.blur()
        )

    def blur(self) -> timedelta:
        return _MICROSECOND * self.choice((0, 0, 0, 1, -1))

    def with_copies(self, records: list[Record]) -> list[Record]:
        with_duplicates = records + self.choices(records, k=len(records) // 6 + 1)
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = _RandomGenerator(seed)
    tables = {
        **_lists(rng),
        **_generate_orders(rng),
        **_generate_weather(rng),
        **_generate_logs(rng),
    }
    return {**tables, "list_update": _generate_lookup_updates(rng, tables)}


def _generate_lookup_updates(
    rng: _RandomGenerator, tables: dict[str, list[Record]]
) -> list[Record]:
    """Generate updates for existing, new and null keys, copying values from existing records."""
    updates = {}
    for name, key in [*DIMENSION_KEYS.items()] * 6:
        list_name = rng.choice([name] * 9 + [name.upper()])
        landed_at = rng.moment()
        record = {**rng.choice(tables[name]), key: rng.pick(0, 1, 2, 3, 11, 15, 99)}
        updates[list_name, landed_at] = {
            **record,
            "list_name": list_name,
            "landed_at": landed_at,
        }
    null_franchise_update = {
        "list_name": "truck",
        "landed_at": datetime(2023, 6, 1),
        "truck_id": 2,
    }
    return rng.with_copies([*updates.values(), null_franchise_update])


def _to_records(name: str, rows) -> list[Record]:
    return [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]


def _lists(rng: _RandomGenerator) -> dict[str, list[Record]]:
    trucks = [
        (1, "Alby", "East", "Norland", 1, 1),
        (2, "Brin", None, "Norland", 0, 2),
    ] + [
        (
            n,
            rng.pick(*_CITIES, None),
            rng.pick("East", "West"),
            rng.pick("Norland", "Sud", None),
        )
        + (rng.pick(0, 1), rng.pick(1, 2, 3, 3, 99))
        for n in range(3, 13)
    ]
    franchises = [(1, "Ana", "Test"), (2, None, "Example"), (3, "Ana", None)]
    menu = [
        (
            n,
            rng.pick("Wagon", "Cart", None),
            rng.pick("Soup", "Ice", None),
            rng.pick("A", "B"),
        )
        for n in (-1, *range(1, 11))
    ]
    locations = [
        (n % 15, rng.pick("Square", "Dock"), rng.pick(1, 1, 1, 2)) for n in range(20)
    ]
    accounts = [
        (
            rng.randrange(40),
            "Test",
            "Person",
            rng.pick(*_CITIES, "Albi", "", "Br😀n"),
            None,
            None,
        )
        + (rng.maybe(rng.choice(_DAYS)),)
        + (
            rng.pick(
                "", " ", "7", f" U{n % 9}@Mail.example", f"u{n % 11}@mail.example", None
            ),
        )
        + (rng.pick("n/a", "7", f"+00 ({n % 13})", f"00-{n % 17}", None, None), None)
        for n in range(50)
    ]
    return {
        "truck": _to_records("truck", trucks),
        "franchise": rng.with_copies(_to_records("franchise", franchises)),
        "menu": _to_records("menu", menu),
        "truck_location": rng.with_copies(_to_records("truck_location", locations)),
        "customer_loyalty": rng.with_copies(_to_records("customer_loyalty", accounts)),
    }


def _generate_orders(rng: _RandomGenerator) -> dict[str, list[Record]]:
    order_times = {order_id: rng.moment() for order_id in range(260)}
    headers, lines = {}, {}
    for order_id in range(240):
        truck_id = rng.choice((1, 1, 1, 2, rng.randrange(14), rng.randrange(14)))
        for _ in range(rng.choice((1, 1, 2, 3))):
            landed_at = order_times[order_id] + rng.choice(_DURATIONS)
            shifted_ts = order_times[order_id] + timedelta(hours=4)
            headers[order_id, landed_at] = (
                order_id,
                rng.pick(truck_id, truck_id, truck_id, rng.randrange(14)),
                rng.pick(*[order_times[order_id]] * 5, shifted_ts, rng.moment()),
                *(rng.amount(), rng.pick(0, None, 2.5), rng.pick(0, None, 2.5)),
                rng.maybe(rng.randrange(16)),
                rng.amount(),
                rng.maybe(rng.randrange(45), missing=0.3),
                landed_at,
            )
    for line_id in range(700):
        order_id, values = rng.randrange(10, 260), None
        for _ in range(rng.choice((1, 1, 2, 4))):
            if values is None or rng.random() < 0.6:
                item_id = rng.pick(1, 1, *range(-1, 12))
                line_order_id = rng.pick(*[order_id] * 5, order_id - 1)
                prices = rng.amount(), rng.amount()
                values = (
                    rng.pick(1),
                    item_id,
                    rng.pick(-1, 0, 2),
                    *prices,
                    line_order_id,
                )
            landed_at = order_times[order_id] + rng.choice(_DURATIONS)
            lines[line_id, landed_at] = (line_id, *values, landed_at)
    return {
        "order_header": rng.with_copies(_to_records("order_header", headers.values())),
        "order_detail": rng.with_copies(_to_records("order_detail", lines.values())),
    }


def _generate_weather(rng: _RandomGenerator) -> dict[str, list[Record]]:
    cities = [
        (1, "Norland", "QND", "QN", 1, "Alby", 100),
        (1, "Norland", None, "QO", 1, "Alby", None),
        (1, "Norland", "QND", "QN", 2, "Brin", 200),
        (2, "Sud", "QSD", "QS", 3, "Alby", 300),
        (2, "Sud", "QSD", "QS", 4, "Çeré", 400),
        (2, "Sud", "QSD", "QS", 5, "çeré", 500),
    ]
    stations = [("01", "Alby", "QN"), ("02", "Alby", "QN"), ("01", "Alby", "QO")]
    stations += [("01", "Alby", "QS"), ("A 3", "Brin", "QN")]
    postal_codes = [
        (code, rng.pick(city, "Other"), country) for code, city, country in stations
    ]
    measures = (
        "-40",
        "-0.005",
        "0",
        "0.005",
        "0.0394",
        "1.2346",
        "31.991",
        "40.991",
        "71.125",
    )
    readings = [
        (code, rng.pick(*[city] * 9, "ALBY"), country, day, day.timetuple().tm_yday)
        + tuple(rng.maybe(rng.choice(measures), missing=0.15) for _ in WEATHER_MEASURES)
        for code, city, country in (*stations, stations[0], ("99", "Alby", "QN"))
        for day in (*_DAYS, date(2021, 12, 23), date(2019, 5, 25), date(2020, 12, 16))
        if rng.random() < 0.6
    ]
    return {
        "country_city": rng.with_copies(_to_records("country_city", cities)),
        "postal_codes": rng.with_copies(_to_records("postal_codes", postal_codes)),
        "history_day": rng.with_copies(_to_records("history_day", readings)),
    }


def _generate_logs(rng: _RandomGenerator) -> dict[str, list[Record]]:
    now = datetime(2023, 1, 1)

    def generate_end_time(start: datetime) -> datetime | None:
        return rng.maybe(
            start + timedelta(seconds=rng.choice((-1, 0, 0.25, 60, 60, 900, 901.5)))
        )

    runs, queries = [], []
    for run_id in range(200):
        scheduled_at = (
            now + timedelta(hours=rng.choice((-30, -24, -1, -0.25, 0, 3))) + rng.blur()
        )
        parent_id = rng.pick(*[run_id - 1] * 9, None, run_id, run_id + 2, 999)
        runs.append(
            (
                run_id,
                run_id - run_id % 3 + rng.choice((0, 0, 0, 500)),
                parent_id,
                rng.choice("abB"),
            )
            + (
                rng.pick(*_STATES),
                scheduled_at,
                rng.maybe(scheduled_at, missing=0.3),
                generate_end_time(scheduled_at),
                None,
                1,
                run_id,
            )
        )
    for query_id in range(220):
        start = now + timedelta(minutes=rng.choice((-60, -30, -30, -1, 0))) + rng.blur()
        queries.append(
            (
                query_id,
                rng.maybe(rng.randrange(230)),
                "SELECT",
                rng.pick(*_STATEMENTS),
                "tester",
            )
            + (
                rng.pick("SUCCEEDED", "FAILED", "failed"),
                start,
                generate_end_time(start),
                rng.pick(0, 4096),
            )
        )
    return {
        "task_history": _to_records("task_history", runs),
        "query_history": _to_records("query_history", queries),
    }
