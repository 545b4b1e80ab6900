"""Tests for the shuffle volume of order job steps when key sets are too large to broadcast."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.jobs.orders import open_orders_table
from curbside.jobs.revision_replays import summarize_line_changes
from curbside.jobs.rework import reprocess_lines
from curbside.operators.latest import get_latest_with_sums
from curbside.operators.narrowing import KeyFilter
from curbside.plans.double_counting import compute_overstated_sales
from curbside.plans.orders import get_current_lines
from curbside.plans.view_delta import ViewDelta
from curbside.session import materialize, clone_session
from curbside.tables.keyed import AUDIT_COLUMN
from tests.builders import make_order_header, make_order_line, masters
from tests.compare import collect_sorted_rows
from tests.test_scale import repeat_record, get_total_shuffle_bytes
from tests.test_tables import keyed

LINE_COUNT = 60_000


@pytest.fixture
def cluster(spark):
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})


def measure_action_shuffle(spark, action) -> int:
    bytes_before = get_total_shuffle_bytes(spark)
    action()
    return get_total_shuffle_bytes(spark) - bytes_before


def measure_query_shuffle(df: DataFrame) -> int:
    return measure_action_shuffle(
        df.sparkSession, df.write.format("noop").mode("append").save
    )


def make_key_value_df(spark, *range_args: int) -> DataFrame:
    return spark.range(*range_args).selectExpr("id AS k", "xxhash64(id) AS v")


def make_order_tables(spark) -> list[DataFrame]:
    """Build line and header DataFrames with no duplicates and three lines per order."""
    amount = F.expr("CAST(pmod(hash(id), 10000) / 100 AS decimal(18,2))")
    lines = repeat_record(
        spark, "order_detail", make_order_line(0, 0), LINE_COUNT
    ).withColumns(
        {
            "order_detail_id": F.col("id"),
            "order_id": F.expr("id DIV 3"),
            "price": amount,
        }
    )
    headers = repeat_record(
        spark, "order_header", make_order_header(0), LINE_COUNT // 3
    ).withColumns({"order_id": F.col("id"), "order_total": amount})
    return [materialize(df.drop("id")) for df in (lines, headers)]


def test_key_filter_shuffle_does_not_grow_with_history_for_many_sparse_keys(cluster):
    def measure_filter_shuffle(step: int) -> int:
        key_filter = KeyFilter.of(
            make_key_value_df(cluster, 0, 25_000 * step, step), "k"
        )
        matched_df = key_filter.narrow(make_key_value_df(cluster, 25_000 * step))
        assert matched_df.count() == 25_000
        return measure_query_shuffle(matched_df)

    assert measure_filter_shuffle(16) / measure_filter_shuffle(2) < 1.5


def test_read_shuffles_only_potentially_superseded_rows(cluster):
    table = keyed(cluster)
    full_load_bytes = measure_action_shuffle(
        cluster, lambda: table.merge(make_key_value_df(cluster, 400_000))
    )
    table.merge(make_key_value_df(cluster, 0, 400_000, 16))
    assert table.read().count() == 400_000
    assert measure_query_shuffle(table.read()) / full_load_bytes < 0.25


def test_unique_lines_are_shuffled_only_for_header_join(cluster):
    order_dfs = (
        df.withColumn("is_new", F.lit(True)) for df in make_order_tables(cluster)
    )
    delta = ViewDelta(*order_dfs, masters(cluster))
    assert (
        measure_query_shuffle(delta.newest_rows()) / measure_query_shuffle(delta.rows())
        < 2
    )


def test_duplicates_are_detected_without_grouping_every_key(cluster):
    df = make_key_value_df(cluster, 400_000).union(
        make_key_value_df(cluster, 0, 400_000, 1_000)
    )
    assert measure_query_shuffle(get_latest_with_sums(df, "k", "v", [])) / 400_000 < 1


def test_change_summary_shuffles_full_rows_only_for_rewritten_lines(cluster):
    lines = get_current_lines(*make_order_tables(cluster), masters(cluster))
    # Use hashes to simulate long, arbitrary item names.
    named_df = lines.withColumn(
        "menu_item_name", F.expr("sha2(string(order_detail_id), 512)")
    )
    before_df = materialize(
        named_df.withColumn(AUDIT_COLUMN, F.expr("timestamp_seconds(0)"))
    )
    updated_columns = {
        AUDIT_COLUMN: F.expr("timestamp_seconds(int(order_detail_id < 10))"),
        "quantity": F.expr("IF(order_detail_id < 5, 2, quantity)"),
    }
    changes = summarize_line_changes(
        before_df, before_df.filter("order_detail_id >= 2").withColumns(updated_columns)
    )
    counts = collect_sorted_rows(
        changes, "lines_before", "lines_after", "lines_deleted", "lines_reverted"
    )
    assert counts == [(LINE_COUNT, LINE_COUNT - 2, 2, 3)]
    assert measure_query_shuffle(changes) / LINE_COUNT < 64


def test_reprocessed_lines_are_enriched_with_names_after_last_shuffle(spark, warehouse):
    lines, headers = make_order_tables(spark)
    lines = lines.withColumn("menu_item_id", F.expr("order_detail_id % 5000"))
    # Use hashes to simulate long, arbitrary item names.
    item_columns = {
        "menu_item_id": F.col("id"),
        "menu_item_name": F.expr("sha2(string(id), 512)"),
    }
    menu = materialize(
        repeat_record(spark, "menu", {}, 5_000).withColumns(item_columns).drop("id")
    )
    orders = open_orders_table(warehouse)
    dimensions = replace(masters(spark), menu=menu)
    shuffle_bytes = measure_action_shuffle(
        spark,
        lambda: reprocess_lines(orders, lines, headers, dimensions, {"menu": menu}),
    )
    assert orders.read().filter("length(menu_item_name) = 128").count() == LINE_COUNT
    assert shuffle_bytes / LINE_COUNT < 160


def test_overstated_sales_groups_only_duplicate_lines(cluster):
    sales = compute_overstated_sales(*make_order_tables(cluster), masters(cluster))
    assert measure_query_shuffle(sales) / LINE_COUNT < 30
