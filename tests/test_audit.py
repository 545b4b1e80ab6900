"""Tests for auditing the pipeline's output tables."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from curbside.jobs.metrics import open_metrics_table, rebuild_metrics
from curbside.jobs.orders import open_orders_table
from curbside.jobs.restart_drill import audit_pipeline
from curbside.operators.sieve import MIN_KEYS
from curbside.plans.orders import get_current_lines
from curbside.session import materialize
from tests.builders import make_order_header, make_order_line, masters, table, weather
from tests.compare import collect_sorted_rows
from tests.counters import sum_stage_metric
from tests.test_shuffle_volume import LINE_COUNT, make_order_tables

RESULT_COLUMNS = ("date", "stored_lines", "logged_inserts", "logged_updates")


@pytest.fixture
def chain(warehouse) -> SimpleNamespace:
    return SimpleNamespace(
        orders=open_orders_table(warehouse), metrics=open_metrics_table(warehouse)
    )


def test_audit_scans_table_and_change_log_once(spark, chain):
    lines = materialize(get_current_lines(*make_order_tables(spark), masters(spark)))
    chain.orders.merge(lines)
    chain.orders.merge(lines.filter(f"order_detail_id < {MIN_KEYS}"))
    rebuild_metrics(chain.metrics, lines, weather(spark))

    def run_audit():
        assert collect_sorted_rows(audit_pipeline(chain), *RESULT_COLUMNS) == [
            (date(2021, 5, 1), LINE_COUNT, LINE_COUNT, MIN_KEYS)
        ]

    written_count = LINE_COUNT + MIN_KEYS
    replaced_count = MIN_KEYS
    day_count = 1
    assert (
        sum_stage_metric(spark, "inputRecords", run_audit)
        == 2 * written_count + replaced_count + day_count
    )


def test_audit_counts_null_ids_duplicate_ids_and_unlogged_lines(spark, chain):
    details = table(
        spark,
        "order_detail",
        [make_order_line(None, 1), make_order_line(1, 1), make_order_line(2, 2)],
    )
    headers = table(
        spark,
        "order_header",
        [make_order_header(1), make_order_header(2, order_ts=None)],
    )
    lines = materialize(get_current_lines(details, headers, masters(spark)))
    assert collect_sorted_rows(audit_pipeline(chain)) == []

    chain.orders.rebuild(lines.filter("order_detail_id = 1"))
    duplicate_line = lines.filter("order_detail_id = 2")
    chain.orders.merge(
        lines.filter("order_detail_id IS NULL")
        .union(duplicate_line)
        .union(duplicate_line)
    )
    rebuild_metrics(chain.metrics, lines, weather(spark))
    assert collect_sorted_rows(audit_pipeline(chain), *RESULT_COLUMNS) == [
        (None, 2, 4, 0),
        (date(2021, 5, 1), 2, 0, 0),
    ]
