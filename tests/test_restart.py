"""Tests for how many records a job reads when restarted after committing its write."""

from __future__ import annotations

from types import SimpleNamespace

from curbside.jobs.chain import Pipeline
from curbside.jobs.restart_drill import inject_failure
from curbside.sources.replay import ORDER_TABLES
from tests.builders import (
    LOOKUP_TABLES,
    append_records,
    make_order_header,
    make_order_line,
    make_raw_table,
    table,
)
from tests.counters import sum_stage_metric
from tests.test_shuffle_volume import LINE_COUNT, make_order_tables


def test_restart_reports_committed_batch_without_recomputing(spark, warehouse):
    lines, headers = (make_raw_table(warehouse, name) for name in ORDER_TABLES)
    for raw_table, df in zip((lines, headers), make_order_tables(spark)):
        raw_table.append(df)
    append_records(
        lines,
        make_order_line(-1, None),
        make_order_line(-2, -2),
        make_order_line(-2, -2),
    )
    append_records(headers, make_order_header(-2, order_ts=None))
    loaded_count = lines.version().note["rows"] + headers.version().note["rows"]
    deployment = SimpleNamespace(
        warehouse=warehouse, table=lambda n: table(spark, n, LOOKUP_TABLES.get(n, []))
    )
    pipeline, events = Pipeline.open(deployment), []

    def count_records_read_on_restart(name: str, job) -> int:
        def restart():
            result = job(lambda: events.append("begun"))
            events.append((result.rows_in, result.rows_out))

        assert inject_failure(pipeline, name, visible=True)
        return sum_stage_metric(spark, "inputRecords", restart)

    # The orders job still scans its input to determine the batch bounds.
    assert (
        count_records_read_on_restart("orders", pipeline.update_orders) == loaded_count
    )
    assert count_records_read_on_restart("metrics", pipeline.update_metrics) == 0
    assert events == [
        "begun",
        (LINE_COUNT + 2, LINE_COUNT + 1),
        "begun",
        (LINE_COUNT + 1, 2),
    ]
    assert pipeline.update_orders().rows_in == pipeline.update_metrics().rows_in == 0
