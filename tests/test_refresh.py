from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from curbside.jobs.catalog import FLAT_VIEW
from curbside.jobs.metrics import TotalsStrategy
from curbside.jobs.raw_tables import load_raw_tables, stage_export
from curbside.jobs.reconciliation import reconcile
from curbside.jobs.refresh import Deployment
from curbside.jobs.restart_drill import inject_failure
from curbside.sources.export import Export
from curbside.sources.stage import Stage
from curbside.streaming.takings import live_city_takings
from curbside.warehouse import HARMONIZED, RAW_POS
from tests.builders import (
    LOOKUP_TABLES,
    make_order_header,
    make_order_line,
    table,
    write_export,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def stage(tmp_path) -> Stage:
    return Stage(str(tmp_path / "stage"))


@pytest.fixture
def site(spark, tmp_path, warehouse, stage) -> Deployment:
    export = Export(spark, write_export(tmp_path / "export", **LOOKUP_TABLES))
    stage_export(export, stage)
    deployment = Deployment(warehouse, export)
    deployment.refresh(stage)
    return deployment


@pytest.fixture
def load(spark, site, stage):
    def stage_and_load(**tables) -> None:
        for name, records in tables.items():
            stage.put(table(spark, name, records), f"pos/{name}")
        load_raw_tables(site.warehouse, stage)

    return stage_and_load


def test_menu_item_added_during_outage_backfills_unmatched_lines(site, stage, load):
    load(
        order_header=[make_order_header(1)],
        order_detail=[make_order_line(1, 1), make_order_line(2, 1, menu_item_id=2)],
    )
    assert inject_failure(site.chain(), "orders", visible=True)
    load(menu=[{"menu_item_id": 2}])
    site.refresh(stage)
    assert collect_sorted_rows(site.chain().orders.read(), "order_detail_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(site.chain().metrics.read(), "daily_sales") == [(20,)]


def test_restaged_lookups_reprocess_only_affected_rows(site, stage, load):
    load(
        order_header=[make_order_header(1), make_order_header(2, truck_id=2)],
        order_detail=[make_order_line(1, 1), make_order_line(2, 2)],
    )
    site.refresh(stage)
    updated_truck = {**LOOKUP_TABLES["truck"][1], "primary_city": "Ceri"}
    load(truck=[LOOKUP_TABLES["truck"][0], updated_truck], menu=LOOKUP_TABLES["menu"])
    orders, metrics = site.refresh(stage)
    assert (orders.rows_in, orders.rows_out, metrics.rows_out) == (1, 1, 2)
    view = site.warehouse.from_catalog(HARMONIZED, FLAT_VIEW)
    assert collect_sorted_rows(view, "order_detail_id", "primary_city") == [
        (1, "Alby"),
        (2, "Ceri"),
    ]


def test_invalid_load_fails_validation_and_can_be_rolled_back(spark, site, stage, load):
    load(order_header=[make_order_header(1)], order_detail=[make_order_line(1, 1)])
    stage.put(
        table(spark, "order_detail", [make_order_line(2, 1), make_order_line(3, 99)]),
        "pos/order_detail",
    )
    with pytest.raises(ValueError, match=r"order_detail.order_id \(33.3%\)"):
        replace(site, max_broken_share=0.1).refresh(stage, name="bad")
    site.withdraw("bad")
    for layer, name in [(RAW_POS, "order_detail"), (HARMONIZED, "orders")]:
        assert collect_sorted_rows(
            site.warehouse.from_catalog(layer, name), "order_detail_id"
        ) == [(1,)]
    mismatches = reconcile(site.warehouse, stage).filter("status != 'same'")
    assert collect_sorted_rows(mismatches) == [
        ("order_detail", date(2021, 5, 1), "changed", 1, 3, 0, 2)
    ]

    adjust_deployment = replace(site, totals=TotalsStrategy.ADJUST)
    adjust_deployment.refresh(stage, name="again")
    assert collect_sorted_rows(site.chain().metrics.read(), "daily_sales") == [(20,)]
    adjust_deployment.withdraw("again")
    assert collect_sorted_rows(site.chain().metrics.read(), "daily_sales") == [(10,)]


def test_running_stream_processes_each_new_load(site, load):
    revenue_stream = live_city_takings(site)
    query = revenue_stream.writer.trigger(processingTime="200 milliseconds").start()
    try:
        for order_count in (1, 2):
            load(order_header=[make_order_header(order_count)])
            query.processAllAvailable()
            assert collect_sorted_rows(
                revenue_stream.read(), "date", "order_count"
            ) == [(date(2021, 5, 1), order_count)]
    finally:
        query.stop()
