"""Tests for streaming jobs that are stopped and restarted between out-of-order batches."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from curbside.functions.clock import time_bucket_index, timestamp_ntz_lit
from curbside.sources.export import Export
from curbside.streaming.bounded_join import BoundedOrderJoin
from curbside.streaming.hourly_orders import (
    HOURLY_ORDERS_SQL,
    count_hourly_orders,
    open_hourly_orders_table,
)
from curbside.streaming.line_ingest import ingest_lines
from curbside.streaming.live_weather import CITY_WEATHER_LAYOUT, track_weather
from curbside.streaming.runner import run_available_now
from curbside.streaming.shifts import (
    SHIFT_GAP_DURATION,
    SHIFTS_LAYOUT,
    SHIFTS_SQL,
    find_adjacent_shifts,
    track_shifts,
)
from curbside.streaming.takings import (
    CITY_REVENUE_SQL,
    open_city_revenue_table,
    track_revenue,
)
from curbside.streaming.task_failures import FAILURES_LAYOUT, build_failure_writer
from curbside.tables.keyed import AUDIT_COLUMN
from curbside.tables.table import VersionedTable
from curbside.warehouse import ANALYTICS
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_records,
    make_order_header,
    make_order_line,
    masters,
    make_raw_table,
    make_weather_reading,
    weather,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def make_timestamp(hour: float, day: int = 1) -> datetime:
    return datetime(2021, 5, day) + timedelta(hours=hour)


@contextmanager
def crash_after_write_to(table: VersionedTable):
    original_publish = table.log.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("planned crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table.log, "publish", publish_and_crash)
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


@pytest.fixture
def headers(warehouse):
    return make_raw_table(warehouse, "order_header")


@pytest.fixture
def lines(warehouse):
    return make_raw_table(warehouse, "order_detail")


def test_ingest_deduplicates_unchanged_lines_regardless_of_lateness(warehouse, lines):
    table = warehouse.table(ANALYTICS, "t")
    append_records(lines, make_order_line(1, None), make_order_line(1, None))
    writer = ingest_lines(lines.stream(), table)
    with crash_after_write_to(table):
        run_available_now(writer)
    append_records(
        lines,
        make_order_line(1, None, "2030-01-01"),
        make_order_line(1, None, "2031-01-01", price=11),
    )
    run_available_now(writer)
    assert collect_sorted_rows(table.read(), "order_detail_id", "price") == [
        (1, 10),
        (1, 11),
    ]


@pytest.mark.parametrize("crashing", ["facts", "totals"])
def test_revenue_reflects_corrections_after_crash_recovery(
    spark, warehouse, headers, crashing
):
    revenue = open_city_revenue_table(warehouse)
    writer = track_revenue(headers.stream(), masters(spark).truck, revenue)
    append_records(headers, make_order_header(1), make_order_header(2))
    run_available_now(writer)
    append_records(
        headers,
        make_order_header(1, make_timestamp(20), truck_id=2, order_total=7),
        make_order_header(2, make_timestamp(20), truck_id=None),
    )
    with crash_after_write_to(getattr(revenue, crashing)):
        run_available_now(writer)
    append_records(headers, make_order_header(2, make_timestamp(15)))
    run_available_now(writer)
    assert collect_sorted_rows(revenue.read()) == [
        (date(2021, 5, 1), "Brin", "Norland", 1, 7)
    ]


def test_late_order_merges_two_shifts(warehouse, headers):
    shifts = warehouse.keyed_table(ANALYTICS, "shifts", SHIFTS_LAYOUT)
    slot_orders = warehouse.table(ANALYTICS, "slots")
    writer = track_shifts(headers.stream(), shifts, slot_orders)
    append_records(
        headers,
        make_order_header(1, make_timestamp(30), order_ts=make_timestamp(22)),
        make_order_header(1, make_timestamp(31), order_ts=make_timestamp(26)),
    )
    run_available_now(writer)
    assert shifts.read().count() == 2
    append_records(
        headers,
        make_order_header(2, order_ts=make_timestamp(24)),
        make_order_header(3, order_ts=make_timestamp(21)),
    )
    with crash_after_write_to(slot_orders):
        run_available_now(writer)
    run_available_now(writer)
    assert collect_sorted_rows(shifts.read().drop(AUDIT_COLUMN)) == [
        (1, make_timestamp(21), make_timestamp(26), 3)
    ]


def test_header_jobs_do_not_depend_on_arrival_order(
    spark, warehouse, headers, awkward_dir
):
    revenue = open_city_revenue_table(warehouse)
    hourly_orders = open_hourly_orders_table(warehouse)
    shifts = warehouse.keyed_table(ANALYTICS, "shifts", SHIFTS_LAYOUT)
    unordered_headers = generate_edge_case_tables(seed=1)["order_header"]
    for batch_index in range(3):
        append_records(headers, *unordered_headers[batch_index::3])
    per_file_stream = headers.stream(max_batch_bytes=1)
    run_available_now(
        track_revenue(
            per_file_stream, Export(spark, awkward_dir).table("truck"), revenue
        )
    )
    run_available_now(count_hourly_orders(per_file_stream, hourly_orders))
    run_available_now(
        track_shifts(per_file_stream, shifts, warehouse.table(ANALYTICS, "slots"))
    )
    assert shifts.version().note["batches"]["headers"]["number"] == 2
    assert_matches_sql(revenue.read(), CITY_REVENUE_SQL, awkward_dir)
    assert_matches_sql(hourly_orders.read(), HOURLY_ORDERS_SQL, awkward_dir)
    assert_matches_sql(shifts.read().drop(AUDIT_COLUMN), SHIFTS_SQL, awkward_dir)


def test_bounded_join_evicts_state_after_exactly_one_week(warehouse, lines, headers):
    join = BoundedOrderJoin.open(warehouse)
    writer = join.writer(lines.stream(), headers.stream())

    def collect_emitted_rows():
        return collect_sorted_rows(
            join.joined.read(), "order_detail_id", "header_landed_at"
        )

    append_records(
        lines,
        *(make_order_line(n, n, make_timestamp(0)) for n in (1, 2, 3)),
        make_order_line(4, 4, make_timestamp(0, day=20)),
    )
    append_records(
        headers,
        make_order_header(1, make_timestamp(0)),
        make_order_header(9, make_timestamp(0, day=8)),
    )
    with crash_after_write_to(join.joined):
        run_available_now(writer)
    assert collect_emitted_rows() == [(1, make_timestamp(0))]

    append_records(
        headers,
        make_order_header(2, make_timestamp(0, day=8)),
        make_order_header(3, make_timestamp(1, day=8)),
    )
    run_available_now(writer)
    assert collect_emitted_rows() == [
        (1, make_timestamp(0)),
        (2, make_timestamp(0, day=8)),
        (3, None),
    ]
    assert collect_sorted_rows(join.waiting.read(), "order_id") == [(4,)]
    assert collect_sorted_rows(join.result(), "order_detail_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_late_readings_update_daily_weather_after_crash_recovery(spark, warehouse):
    readings = make_raw_table(warehouse, "history_day")
    table = warehouse.keyed_table(ANALYTICS, "weather", CITY_WEATHER_LAYOUT)
    writer = track_weather(readings.stream(), weather(spark), table)
    append_records(
        readings,
        make_weather_reading(fahrenheit=50),
        make_weather_reading("2030-01-01", fahrenheit=None),
    )
    with crash_after_write_to(table):
        run_available_now(writer)
    append_records(readings, make_weather_reading(fahrenheit="50.01"))
    run_available_now(writer)
    assert collect_sorted_rows(
        table.read(), "date", "avg_temperature_fahrenheit", "reading_count"
    ) == [
        (date(2021, 5, 1), Decimal("50.01"), 2),
        (date(2030, 1, 1), None, 1),
    ]


def test_failure_windows_include_earlier_runs(warehouse):
    runs = make_raw_table(warehouse, "task_history")
    table = warehouse.keyed_table(ANALYTICS, "failures", FAILURES_LAYOUT)
    for state, hour in [("SUCCEEDED", 11.25), ("FAILED", 12)]:
        append_records(
            runs,
            {"task_name": "load", "state": state, "completed_at": make_timestamp(hour)},
        )
        run_available_now(build_failure_writer(runs.stream(), table))
    assert collect_sorted_rows(table.read(), "window_start", "run_count", "failed") == [
        (make_timestamp(11.25), 2, 1),
        (make_timestamp(11.5), 1, 1),
        (make_timestamp(11.75), 1, 1),
        (make_timestamp(12), 1, 1),
    ]


def test_reads_only_shifts_adjacent_to_new_slot(spark, warehouse, headers):
    shifts = warehouse.keyed_table(ANALYTICS, "shifts", SHIFTS_LAYOUT)
    append_records(
        headers,
        *(
            make_order_header(1, order_ts=make_timestamp(h, day))
            for day in range(1, 9)
            for h in (9, 11, 13)
        ),
    )
    run_available_now(
        track_shifts(headers.stream(), shifts, warehouse.table(ANALYTICS, "slots"))
    )
    slot = time_bucket_index(
        timestamp_ntz_lit(make_timestamp(15, day=4)), SHIFT_GAP_DURATION
    ).alias("slot")
    adjacent_shifts = find_adjacent_shifts(
        shifts, spark.range(1, 2).toDF("truck_id").select("*", slot)
    )
    assert collect_sorted_rows(adjacent_shifts, "shift_start") == [
        (make_timestamp(9, day=4),)
    ]
