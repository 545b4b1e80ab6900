"""Tests for how often the orders job scans previously loaded data."""

from __future__ import annotations

from curbside.jobs.orders import open_orders_table, update_orders
from curbside.plans.view_delta import ViewDelta
from curbside.session import materialize
from curbside.sources.replay import ORDER_TABLES
from curbside.streaming.view_changes import ViewChanges
from tests.builders import (
    append_records,
    make_order_header,
    make_order_line,
    masters,
    make_raw_table,
    table,
)
from tests.compare import collect_sorted_rows
from tests.counters import sum_stage_metric
from tests.test_shuffle_volume import LINE_COUNT, make_order_tables


def test_incremental_load_scans_history_once(spark, warehouse):
    lines, headers = (make_raw_table(warehouse, name) for name in ORDER_TABLES)
    for raw_table, df in zip((lines, headers), make_order_tables(spark)):
        raw_table.append(df)
    history_row_count = lines.version().note["rows"] + headers.version().note["rows"]
    changes = ViewChanges.open(warehouse, masters(spark))
    orders = open_orders_table(warehouse)
    changes.skip_pending()
    sparse_order_ids = range(0, LINE_COUNT // 3, 100)
    append_records(
        headers,
        *(make_order_header(order_id, "2021-06-01") for order_id in sparse_order_ids),
    )
    append_records(
        lines,
        *(
            make_order_line(LINE_COUNT + order_id, order_id + 1)
            for order_id in sparse_order_ids
        ),
    )

    assert (
        sum_stage_metric(spark, "inputRecords", lambda: update_orders(changes, orders))
        / history_row_count
        < 1.2
    )
    assert orders.read().count() == 4 * len(sparse_order_ids)


def test_materialized_delta_preserves_duplicates_nulls_and_empty_inputs(spark):
    def make_join_input(name, new_rows, existing_rows):
        new_df = table(spark, name, new_rows).selectExpr("*", "true AS is_new")
        return new_df.union(
            materialize(table(spark, name, existing_rows)).selectExpr("*", "false")
        )

    existing_lines = [
        make_order_line(1, 1, price=None),
        make_order_line(1, 1, price=None),
        make_order_line(2, None),
        make_order_line(None, 1),
    ]
    delta = ViewDelta(
        make_join_input("order_detail", [], existing_lines),
        make_join_input(
            "order_header", [make_order_header(1), make_order_header(None)], []
        ),
        masters(spark),
    )
    latest_df = delta.stored(materialize).newest_rows()
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(delta.newest_rows())
    assert collect_sorted_rows(latest_df, "order_detail_id", "view_rows") == [
        (None, 1),
        (1, 2),
    ]
