"""Tests for deleting stored rows using only their keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.jobs.orders import open_orders_table
from curbside.jobs.rework import reprocess_lines
from curbside.operators.narrowing import KeyFilter
from curbside.plans.orders import get_current_lines
from curbside.session import clone_session
from curbside.sources.schemas import BIGINT, TEXT, columns
from curbside.tables.keyed import TableSpec
from curbside.warehouse import HARMONIZED, Warehouse
from tests.builders import make_df, masters
from tests.compare import collect_sorted_rows
from tests.test_shuffle_volume import (
    LINE_COUNT,
    make_order_tables,
    measure_action_shuffle,
)


@pytest.mark.parametrize("withdrawn", [3_000, 45_000], ids=["few lines", "many lines"])
def test_deletes_withdrawn_lines_without_shuffling_item_names(spark, withdrawn):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})
    (lines, headers), lookups = make_order_tables(session), masters(session)
    orders = open_orders_table(Warehouse.scratch(session))
    # Use hashes to simulate long, arbitrary item names.
    item_name = F.expr(
        "sha2(string(order_detail_id), 512) || sha2(string(-order_detail_id), 512)"
    )
    orders.rebuild(
        get_current_lines(lines, headers, lookups).withColumn(
            "menu_item_name", item_name
        )
    )

    revised = {"order_detail": lines.filter(f"order_detail_id < {withdrawn + 300}")}
    remaining = lines.filter(f"order_detail_id >= {withdrawn}")
    shuffle_bytes = measure_action_shuffle(
        spark, lambda: reprocess_lines(orders, remaining, headers, lookups, revised)
    )
    assert orders.version().number == 2
    assert orders.version().note["written"] == {
        "insert": 0,
        "update": 300,
        "delete": withdrawn,
    }
    assert (
        orders.read().count() == orders.version().note["rows"] == LINE_COUNT - withdrawn
    )
    assert shuffle_bytes / withdrawn < 200


def test_merge_deletes_all_rows_for_key_and_preserves_null_keys(spark, warehouse):
    spec = TableSpec(
        columns(k=BIGINT, v=TEXT), ("k",), cluster_by=("k",), log_previous=("v",)
    )
    table = warehouse.keyed_table(HARMONIZED, "things", spec)
    existing = make_df(
        spark, "k long, v string", [(None, "a"), (1, None), (1, None), (2, "b")]
    )
    table.rebuild(existing)
    source = make_df(spark, "k long, v string", [(2, "c")])
    delete_filter = KeyFilter.of(existing, "k").without(source)

    assert table.merge(source, remove=delete_filter.narrow).note["rows"] == 2
    assert collect_sorted_rows(
        table.changes(), "k", "change_type", "v", "previous_v"
    ) == [
        (1, "delete", None, None),
        (1, "delete", None, None),
        (2, "update", "c", "b"),
    ]
    assert not any(
        table.merge(source.limit(0), remove=delete_filter.narrow)
        .note["written"]
        .values()
    )
    assert collect_sorted_rows(table.read(), "k", "v") == [(None, "a"), (2, "c")]
