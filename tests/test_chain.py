from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import groupby
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from curbside.jobs.chain import (
    PIPELINE_TASK_HISTORY_SQL,
    METRICS_TASK,
    ORDERS_TASK,
    Pipeline,
)
from curbside.jobs.corrections import (
    apply_master_data_corrections,
    refresh_weather,
    standardize_city_names,
)
from curbside.jobs.ledger import TaskHistory
from curbside.jobs.ledger_drill import chain_live_ledger, run_with_history_snapshots
from curbside.jobs.metrics import (
    TotalsStrategy,
    open_metrics_table,
    update_metrics,
    with_sales_text,
)
from curbside.jobs.restart_drill import inject_failure
from curbside.plans.city_days import CITY_METRICS_SQL
from curbside.plans.monitoring import (
    get_finished_graphs,
    get_active_graphs,
    get_scheduled_runs,
    find_stalled_runs,
)
from curbside.plans.orders import CURRENT_LINES_SQL
from curbside.sources.export import Export
from curbside.sources.replay import ORDER_TABLES
from curbside.streaming.view_changes import summarize_pending_changes
from curbside.tables.keyed import AUDIT_COLUMN
from curbside.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    LOOKUP_TABLES,
    append_records,
    make_order_header,
    make_order_line,
    make_raw_table,
    make_weather_reading,
    table,
    weather,
)
from tests.compare import assert_matches_sql, fetch, collect_sorted_rows

MAY_1 = date(2021, 5, 1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse 100%"))


@pytest.fixture
def feeds(warehouse) -> SimpleNamespace:
    lines, headers = (make_raw_table(warehouse, name) for name in ORDER_TABLES)
    return SimpleNamespace(lines=lines, headers=headers)


@pytest.fixture
def open_chain(spark, warehouse, feeds):
    def open_pipeline(
        totals: TotalsStrategy = TotalsStrategy.RECOMPUTE, **table_overrides
    ) -> Pipeline:
        inputs = {
            **LOOKUP_TABLES,
            "history_day": [make_weather_reading()],
            **table_overrides,
        }
        site = SimpleNamespace(
            warehouse=warehouse, table=lambda name: table(spark, name, inputs[name])
        )
        return Pipeline.open(site, totals)

    return open_pipeline


def collect_daily_sales(pipeline: Pipeline):
    return collect_sorted_rows(
        pipeline.metrics.read(), "date", "city_name", "daily_sales"
    )


def test_line_is_deferred_until_header_arrives_and_preview_does_not_consume_changes(
    feeds, open_chain
):
    pipeline = open_chain()
    append_records(feeds.lines, make_order_line(1, 1), make_order_line(1, 1))
    assert not pipeline.changes.pending().has_rows()
    assert pipeline.update_orders().rows_in == 0
    assert (
        pipeline.orders.version().number == 0 and pipeline.changes.position().lines == 1
    )

    append_records(feeds.headers, make_order_header(1, "2030-01-01"))
    assert pipeline.changes.pending().has_rows()
    assert collect_sorted_rows(summarize_pending_changes(pipeline.changes)) == [
        (MAY_1, 2, 2)
    ]
    message = str(pipeline.update_orders())
    assert message == "orders updated successfully: 2 changes consumed, 1 rows written"
    assert not pipeline.changes.pending().has_rows()


def test_late_arriving_older_version_does_not_overwrite_latest(feeds, open_chain):
    pipeline = open_chain()
    append_records(feeds.headers, make_order_header(1))
    append_records(feeds.lines, make_order_line(1, 1, "2021-06-01", price=None))
    pipeline.update_orders()
    append_records(feeds.lines, make_order_line(1, 1, "2021-05-01", price=99))
    pipeline.update_orders()
    assert collect_sorted_rows(pipeline.orders.read(), "order_detail_id", "price") == [
        (1, None)
    ]


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        (TotalsStrategy.RECOMPUTE, [(None, "Alby", 12), (MAY_1, "Alby", 11)]),
        (TotalsStrategy.ADJUST, [(None, "Alby", 12), (MAY_1, "Alby", 11)]),
        (
            TotalsStrategy.PENDING_ONLY,
            [(None, "Alby", 2), (None, "Alby", 10), (MAY_1, "Alby", 1)],
        ),
    ],
)
def test_city_day_totals_across_two_runs(feeds, open_chain, totals, expected):
    append_records(
        feeds.headers, make_order_header(1), make_order_header(2, order_ts=None)
    )
    append_records(feeds.lines, make_order_line(1, 1), make_order_line(2, 2))
    open_chain(totals).run()
    append_records(
        feeds.lines, make_order_line(3, 1, price=1), make_order_line(4, 2, price=2)
    )
    pipeline = open_chain(totals)
    pipeline.run()
    assert collect_daily_sales(pipeline) == expected
    formatted_sales = collect_sorted_rows(
        with_sales_text(pipeline.metrics.read()), "daily_sales_text"
    )
    assert formatted_sales == sorted((f"{total}.00",) for *_, total in expected)


def test_stored_metrics_read_identically_under_every_strategy(feeds, open_chain):
    append_records(feeds.headers, make_order_header(1, order_ts=None))
    for line_id in (1, 2):
        append_records(feeds.lines, make_order_line(line_id, 1))
        open_chain(TotalsStrategy.RECOMPUTE).run()
    assert [
        collect_daily_sales(open_chain(strategy)) for strategy in TotalsStrategy
    ] == [[(None, "Alby", 20)]] * len(TotalsStrategy)


def test_adjust_strategy_handles_order_updated_twice_between_runs(feeds, open_chain):
    append_records(feeds.headers, make_order_header(1))
    append_records(feeds.lines, make_order_line(1, 1), make_order_line(2, 1, price=-10))
    open_chain(TotalsStrategy.RECOMPUTE).run()
    pipeline = open_chain(TotalsStrategy.ADJUST)
    append_records(feeds.headers, make_order_header(1, "2021-05-02", order_ts=None))
    pipeline.update_orders()
    append_records(feeds.headers, make_order_header(1, "2021-05-03", truck_id=2))
    pipeline.run()
    assert collect_daily_sales(pipeline) == [(MAY_1, "Brin", 0)]


def test_reassigned_order_deletes_empty_city_day_and_idle_run_is_noop(
    feeds, open_chain, caplog
):
    caplog.set_level(logging.INFO, "curbside")
    pipeline = open_chain()
    append_records(
        feeds.headers, make_order_header(1), make_order_header(2, order_ts="2021-04-01")
    )
    append_records(feeds.lines, make_order_line(1, 1), make_order_line(2, 2))
    pipeline.run()
    unchanged_row = collect_sorted_rows(pipeline.metrics.read())[0]
    expected_log = (
        "2 order changes are pending, on dates such as ['2021-04-01', '2021-05-01']"
    )
    assert expected_log in caplog.text

    append_records(feeds.headers, make_order_header(1, "2021-05-02", truck_id=2))
    pipeline.run()
    assert collect_daily_sales(pipeline) == [
        (date(2021, 4, 1), "Alby", 10),
        (MAY_1, "Brin", 10),
    ]
    assert collect_sorted_rows(pipeline.metrics.read())[0] == unchanged_row

    versions = pipeline.orders.version(), pipeline.metrics.version()
    pipeline.run()
    assert (pipeline.orders.version(), pipeline.metrics.version()) == versions
    runs = collect_sorted_rows(
        pipeline.ledger.read(), "run_id", "started_at", "completed_at"
    )
    timestamps = [timestamp for run in runs for timestamp in run[1:] if timestamp]
    assert timestamps == sorted(timestamps)
    assert collect_sorted_rows(
        get_finished_graphs(pipeline.ledger.read()), "root_run_id", "state", "run_count"
    ) == [
        (1, "SUCCEEDED", 2),
        (3, "SUCCEEDED", 2),
        (5, "SKIPPED", 2),
    ]


def test_task_failure_cancels_downstream_tasks(warehouse):
    history = TaskHistory(warehouse)
    downstream_calls = []
    with pytest.raises(ZeroDivisionError):
        history.run_in_order(
            {
                ORDERS_TASK: lambda on_start: 1 // 0,
                METRICS_TASK: downstream_calls.append,
            }
        )
    assert not downstream_calls
    assert collect_sorted_rows(history.read(), "run_id", "state") == [
        (1, "FAILED"),
        (2, "CANCELLED"),
    ]


def test_monitoring_reports_include_running_and_abandoned_tasks(feeds, open_chain):
    append_records(feeds.headers, make_order_header(1))
    append_records(feeds.lines, make_order_line(1, 1))
    running_snapshot, _, abandoned_snapshot = run_with_history_snapshots(
        open_chain(), METRICS_TASK, dies=True
    )
    as_of = datetime.now(UTC).replace(tzinfo=None) + timedelta(hours=1)
    assert collect_sorted_rows(
        get_active_graphs(running_snapshot), "state", "open_runs"
    ) == [("EXECUTING", 2)]
    assert collect_sorted_rows(
        get_scheduled_runs(running_snapshot, as_of), "task_name"
    ) == [(METRICS_TASK,)]
    assert collect_sorted_rows(
        find_stalled_runs(abandoned_snapshot, as_of), "run_id", "problem"
    ) == [(2, "stuck")]

    pipeline = open_chain()
    pipeline.run()
    graphs = get_finished_graphs(pipeline.ledger.read())
    assert collect_sorted_rows(graphs, "state") == [("CANCELLED",), ("SUCCEEDED",)]
    assert collect_daily_sales(pipeline) == [(MAY_1, "Alby", 10)]


def test_task_history_snapshots_capture_state_transitions(spark, small_dir):
    leading_columns = ("look", "execution", "task_name", "state", "rows_in", "rows_out")
    result = chain_live_ledger(spark, small_dir).orderBy(
        "look", "execution", F.desc("task_name")
    )
    snapshots = [
        list(runs) for _, runs in groupby(result.collect(), key=lambda run: run.look)
    ]
    assert [" ".join(run.state[:4] for run in runs[-3:]) for runs in snapshots] == [
        "EXEC SCHE",
        "SUCC EXEC",
        "SUCC SUCC",
        "SUCC EXEC SCHE",
        "SUCC FAIL CANC",
        "CANC EXEC SCHE",
        "CANC SUCC EXEC",
        "CANC SUCC EXEC",
        "CANC SKIP EXEC",
        "CANC SKIP SUCC",
    ]
    counts = [
        (run.rows_in, run.rows_out) for run in snapshots[-1] if run.state == "SUCCEEDED"
    ]
    baseline_sql = (
        f"SELECT rows_in, rows_out FROM ({PIPELINE_TASK_HISTORY_SQL}) WHERE rows_in > 0"
    )
    assert sorted(counts) == sorted(fetch(small_dir, baseline_sql))
    assert [run.started_at is None for run in snapshots[-1]] == [0, 0, 0, 1, 0, 0, 1, 0]
    assert result.columns == [*leading_columns, "started_at", "completed_at"]


def test_interrupted_write_is_atomic_and_applied_exactly_once(feeds, open_chain):
    append_records(feeds.headers, make_order_header(1))
    append_records(feeds.lines, make_order_line(1, 1))
    for name, retry_update in [
        ("orders", Pipeline.update_orders),
        ("metrics", Pipeline.update_metrics),
    ]:
        target = getattr(open_chain(), name)
        assert inject_failure(open_chain(), name, visible=False)
        assert target.read().isEmpty() and target.changes().isEmpty()
        assert inject_failure(open_chain(), name, visible=True)
        committed_rows = collect_sorted_rows(target.read())
        assert retry_update(open_chain()).rows_out == len(committed_rows) == 1
        assert (
            collect_sorted_rows(target.read()) == committed_rows
            and target.changes().count() == 1
        )


def test_corrections_write_only_changed_rows(spark, feeds, open_chain):
    misspelled_trucks = [
        {**LOOKUP_TABLES["truck"][0], "primary_city": "ALBY "},
        LOOKUP_TABLES["truck"][1],
    ]
    pipeline = open_chain(truck=misspelled_trucks)
    append_records(
        feeds.headers, make_order_header(1), make_order_header(2, truck_id=2)
    )
    append_records(feeds.lines, make_order_line(1, 1), make_order_line(2, 2))
    pipeline.run()

    trucks = standardize_city_names(
        pipeline.changes.masters.truck, pipeline.weather.country_city
    )
    corrected = replace(pipeline.changes.masters, truck=trucks)
    assert (
        apply_master_data_corrections(pipeline.orders, corrected).note["written"][
            "update"
        ]
        == 1
    )
    assert (
        apply_master_data_corrections(pipeline.orders, corrected).note["written"][
            "update"
        ]
        == 0
    )
    assert pipeline.update_metrics().rows_out == 2
    metric_columns = ("city_name", "daily_sales", "avg_temperature_fahrenheit")
    assert collect_sorted_rows(pipeline.metrics.read(), *metric_columns) == [
        ("Alby", 10, 50),
        ("Brin", 10, None),
    ]

    metrics_without_weather = refresh_weather(pipeline.metrics, weather(spark))
    assert collect_sorted_rows(
        metrics_without_weather, *metric_columns, "refreshed"
    ) == [
        ("Alby", 10, None, True),
        ("Brin", 10, None, False),
    ]


def test_incremental_loads_match_full_refresh(spark, warehouse, feeds, awkward_dir):
    export = Export(spark, awkward_dir)
    tables = generate_edge_case_tables(seed=1)
    rng = Random(6)
    pipeline = Pipeline.open(SimpleNamespace(warehouse=warehouse, table=export.table))
    adjusted_metrics = open_metrics_table(Warehouse.scratch(spark))
    batch_ids = {
        name: rng.choices(range(4), weights=[60, 1, 30, 2], k=len(tables[name]))
        for name in ORDER_TABLES
    }
    for batch_id in range(4):
        for raw_table, name in [
            (feeds.lines, "order_detail"),
            (feeds.headers, "order_header"),
        ]:
            append_records(
                raw_table,
                *(
                    row
                    for row, row_batch in zip(tables[name], batch_ids[name])
                    if row_batch == batch_id
                ),
            )
        pipeline.run()
        if batch_id != 1:
            update_metrics(
                pipeline.orders,
                adjusted_metrics,
                pipeline.weather,
                TotalsStrategy.ADJUST,
            )
    assert_matches_sql(
        adjusted_metrics.read().drop(AUDIT_COLUMN), CITY_METRICS_SQL, awkward_dir
    )
    assert_matches_sql(
        pipeline.orders.read().drop(AUDIT_COLUMN), CURRENT_LINES_SQL, awkward_dir
    )
    assert_matches_sql(
        pipeline.metrics.read().drop(AUDIT_COLUMN), CITY_METRICS_SQL, awkward_dir
    )
