"""Tests for summarizing changes to stored order lines after a load is rolled back."""

from __future__ import annotations

from datetime import date

from curbside.jobs.orders import open_orders_table
from curbside.jobs.revision_replays import summarize_line_changes
from curbside.jobs.rework import reprocess_lines
from curbside.plans.orders import get_current_lines
from tests.builders import make_order_header, make_order_line, masters, table
from tests.compare import collect_sorted_rows
from tests.test_shuffle_volume import (
    LINE_COUNT,
    make_order_tables,
    measure_action_shuffle,
)


def test_change_log_avoids_shuffling_either_snapshot(spark, warehouse):
    (lines, headers), master_data, orders = (
        make_order_tables(spark),
        masters(spark),
        open_orders_table(warehouse),
    )
    orders.rebuild(get_current_lines(lines, headers, master_data))
    revised = {"order_detail": lines.filter("order_detail_id < 2")}
    reprocess_lines(
        orders, lines.filter("order_detail_id >= 2"), headers, master_data, revised
    )

    def compare_snapshots():
        changes = summarize_line_changes(
            orders.read(1), orders.read(), orders.changes()
        )
        assert [row[3:] for row in collect_sorted_rows(changes)] == [
            (LINE_COUNT, LINE_COUNT - 2, 2, 0)
        ]

    assert measure_action_shuffle(spark, compare_snapshots) / LINE_COUNT < 0.1


def test_change_log_summary_matches_snapshot_diff_on_edge_cases(spark, warehouse):
    retained_lines = [
        make_order_line(1, 1, price=None),
        make_order_line(2, 1),
        make_order_line(None, 1),
    ]
    rolled_back_lines = [
        make_order_line(1, 2, "2021-06-01"),
        make_order_line(2, 1, "2021-06-01"),
        make_order_line(3, 2),
        make_order_line(None, 1),
    ]
    headers = table(
        spark,
        "order_header",
        [make_order_header(1), make_order_header(2, order_ts=None)],
    )
    master_data = masters(spark)
    orders = open_orders_table(warehouse)
    initial_df = get_current_lines(
        table(spark, "order_detail", retained_lines + rolled_back_lines),
        headers,
        master_data,
    )
    orders.rebuild(initial_df.union(initial_df.filter("order_detail_id = 3")))
    revised = {"order_detail": table(spark, "order_detail", rolled_back_lines)}
    reprocess_lines(
        orders,
        table(spark, "order_detail", retained_lines),
        headers,
        master_data,
        revised,
    )

    snapshots = orders.read(1), orders.read()
    expected = [
        (None, "Alby", "Norland", 3, 0, 2, 1),
        (date(2021, 5, 1), "Alby", "Norland", 2, 3, 1, 0),
    ]
    assert collect_sorted_rows(summarize_line_changes(*snapshots)) == expected
    assert (
        collect_sorted_rows(summarize_line_changes(*snapshots, orders.changes()))
        == expected
    )
