from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from curbside.sources.export import Export
from curbside.streaming.runner import run_available_now
from curbside.streaming.silent_trucks import ALERTS_LAYOUT, track_inactive_trucks
from curbside.warehouse import OPS
from tests.builders import append_records, make_order_header, masters, make_raw_table
from tests.compare import collect_sorted_rows
from tests.test_streaming import make_timestamp, crash_after_write_to

RESULT_COLUMNS = ("truck_id", "last_delivery_at", "raised_at", "cleared_at")


def make_order(truck_id: int, landed_at: datetime, hours_old: float = 0.5):
    return make_order_header(
        1, landed_at, truck_id=truck_id, order_ts=landed_at - timedelta(hours=hours_old)
    )


BASELINE_ORDERS = [
    make_order(1, make_timestamp(hour, day))
    for day in (1, 2, 3)
    for hour in range(8, 15)
]


@pytest.fixture
def alerts(warehouse):
    return warehouse.keyed_table(OPS, "alerts", ALERTS_LAYOUT)


@pytest.fixture
def deliveries(warehouse):
    return warehouse.table(OPS, "deliveries")


@pytest.fixture
def alerts_after(spark, warehouse, alerts, deliveries):
    headers = make_raw_table(warehouse, "order_header")

    def ingest_and_collect_alerts(*orders, trucks=masters(spark).truck):
        append_records(headers, *orders)
        run_available_now(
            track_inactive_trucks(headers.stream(), trucks, alerts, deliveries)
        )
        return collect_sorted_rows(alerts.read(), *RESULT_COLUMNS)

    return ingest_and_collect_alerts


def test_alert_is_raised_during_inactivity_and_cleared_when_backlog_arrives(
    alerts_after, deliveries
):
    assert (
        alerts_after(
            *BASELINE_ORDERS,
            make_order(1, make_timestamp(9, 4)),
            make_order(2, make_timestamp(11, 4)),
        )
        == []
    )
    with crash_after_write_to(deliveries):
        alerts_after(
            make_order(2, make_timestamp(12, 4)), make_order(2, make_timestamp(23, 4))
        )
    assert alerts_after() == [(1, make_timestamp(9, 4), make_timestamp(12, 4), None)]
    assert alerts_after(make_order(1, make_timestamp(1, 5), hours_old=15)) == [
        (1, make_timestamp(9, 4), make_timestamp(12, 4), make_timestamp(1, 5))
    ]


def test_pos_clock_skew_does_not_raise_alert(alerts_after):
    future_dated_orders = (
        make_order(1, make_timestamp(hour, 4), hours_old=-0.1) for hour in range(9, 15)
    )
    assert (
        alerts_after(
            *BASELINE_ORDERS,
            make_order(1, make_timestamp(8, 4)),
            *future_dated_orders,
            make_order(2, make_timestamp(23, 4)),
        )
        == []
    )


def test_late_arriving_file_retracts_alert(alerts_after):
    assert alerts_after(
        *BASELINE_ORDERS,
        make_order(1, make_timestamp(13, 4)),
        make_order(2, make_timestamp(9, 20)),
    )
    assert alerts_after(make_order(1, make_timestamp(14, 4))) == []


def test_outages_are_distinguished_from_shift_ends_and_days_off(alerts_after):
    shift_hours = {1: range(7, 12), 2: range(21, 27)}
    outages = {(1, 11): 9, (2, 16): 24}
    orders = [
        make_order(truck_id, make_timestamp(hour, day))
        for truck_id, hours in shift_hours.items()
        for day in range(1, 29)
        for hour in hours
        if day % 7 and hour <= outages.get((truck_id, day), hour)
    ]
    assert alerts_after(*orders) == [
        (
            1,
            make_timestamp(9, day=11),
            make_timestamp(12, day=11),
            make_timestamp(7, day=12),
        ),
        (
            2,
            make_timestamp(24, day=16),
            make_timestamp(27, day=16),
            make_timestamp(21, day=17),
        ),
    ]


def test_detects_most_injected_outages_for_busiest_trucks(
    spark, medium_dir, alerts_after
):
    orders = pq.read_table(f"{medium_dir}/order_header.parquet").to_pylist()
    busiest_trucks = dict(
        Counter(row["truck_id"] for row in orders if row["truck_id"]).most_common(5)
    )
    arrivals_by_truck_day = defaultdict(set)
    for row in orders:
        if row["truck_id"] in busiest_trucks and row["landed_at"].year > 2019:
            arrivals_by_truck_day[row["truck_id"], row["landed_at"].date()].add(
                row["landed_at"]
            )
    active_truck_days = sorted(
        truck_day
        for truck_day, arrivals in arrivals_by_truck_day.items()
        if len(arrivals) >= 4
    )
    outage_starts = {
        truck_day: sorted(arrivals_by_truck_day[truck_day])[1]
        for truck_day in active_truck_days[::6]
    }

    def is_outside_outage(row) -> bool:
        truck_day = row["truck_id"], row["landed_at"].date()
        return row["landed_at"] <= outage_starts.get(truck_day, datetime.max)

    alert_rows = alerts_after(
        *filter(is_outside_outage, orders),
        trucks=Export(spark, medium_dir).table("truck"),
    )
    injected = {
        (truck_id, start_time) for (truck_id, _), start_time in outage_starts.items()
    }
    detected = {alert[:2] for alert in alert_rows}
    assert len(injected & detected) > 0.6 * len(injected) > 10
    assert len(detected - injected) < 0.15 * len(orders)
