"""Tests for physical plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.files import HadoopFileSystem
from curbside.jobs.catalog import pos_flattened
from curbside.jobs.orders import open_orders_table, update_orders
from curbside.jobs.quarantine import dropped_line_losses
from curbside.plans.city_days import aggregate_city_sales, daily_city_sales
from curbside.plans.menu import top_items_per_city
from curbside.plans.order_quality import find_key_conflicts
from curbside.plans.orders import get_current_lines
from curbside.plans.statements import queries_last_hour
from curbside.plans.weather import fahrenheit_to_celsius, weather_daily
from curbside.session import (
    DEFAULT_SETTINGS,
    CHECKPOINT_DIR_SETTING,
    interim,
    materialize,
    create_scratch_dir,
    clone_session,
)
from curbside.sources.replay import CUTOVER, ORDER_TABLES
from curbside.streaming.view_changes import ViewChanges
from curbside.warehouse import Warehouse
from tests.builders import (
    append_records,
    make_order_header,
    make_order_line,
    masters,
    make_raw_table,
    table,
)
from tests.compare import collect_sorted_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    return sorted(
        re.findall(r"Exchange hashpartitioning\((\w+)#", get_physical_plan(df))
    )


def get_total_shuffle_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def repeat_record(spark, table_name, record, num_rows) -> DataFrame:
    record_struct = table(spark, table_name, [record]).selectExpr("struct(*)").scalar()
    return (
        spark.range(num_rows)
        .select("id", record_struct.alias("row"))
        .select("id", "row.*")
    )


@pytest.fixture
def cluster(spark):
    """Return a session that treats the dimension tables as small and the order tables as large."""
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "40k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    )


def test_dimension_joins_do_not_shuffle_order_rows(cluster, medium_dir):
    assert get_shuffle_keys(pos_flattened(cluster, medium_dir)) == [
        "order_id",
        "order_id",
    ]
    assert (
        get_physical_plan(daily_city_sales(cluster, medium_dir)).count("SortMergeJoin")
        == 1
    )


def test_line_header_join_is_never_broadcast(spark, medium_dir):
    for query in (pos_flattened, daily_city_sales, dropped_line_losses):
        joins = re.findall(
            r"(\w+Join) \[order_id#", get_physical_plan(query(spark, medium_dir))
        )
        assert joins == ["SortMergeJoin"]


def test_small_incremental_load_pushes_key_filter_down_to_history(cluster):
    warehouse = Warehouse.scratch(cluster)
    lines, headers = (make_raw_table(warehouse, name) for name in ORDER_TABLES)
    for raw_table, name, record in zip(
        (lines, headers), ORDER_TABLES, (make_order_line(0, 0), make_order_header(0))
    ):
        raw_table.append(
            repeat_record(cluster, name, record, 50_000).withColumn(
                "order_id", F.col("id")
            )
        )
    changes = ViewChanges.open(warehouse, masters(cluster))
    changes.skip_pending()
    append_records(
        headers,
        make_order_header(700, "2021-06-01"),
        make_order_header(40_000, "2021-06-01"),
    )

    delta = changes.pending()
    assert (
        collect_sorted_rows(delta.lines, "order_id") == [(700,), (40_000,)]
        and delta.headers.count() == 2
    )
    assert "GreaterThanOrEqual(order_id,700)" in get_physical_plan(delta.lines)


def test_incremental_load_shuffle_does_not_grow_with_history(cluster):
    def measure_correction_shuffle(history_size: int) -> int:
        warehouse = Warehouse.scratch(cluster)
        lines, headers = (make_raw_table(warehouse, name) for name in ORDER_TABLES)
        id_columns = dict.fromkeys(["order_id", "order_detail_id"], F.col("id"))
        for raw_table, name, record in zip(
            (lines, headers),
            ORDER_TABLES,
            (make_order_line(0, 0), make_order_header(0)),
        ):
            raw_table.append(
                repeat_record(cluster, name, record, history_size).withColumns(
                    id_columns
                )
            )
        changes = ViewChanges.open(warehouse, masters(cluster))
        orders = open_orders_table(warehouse)
        update_orders(changes, orders)
        append_records(
            headers,
            make_order_header(3, "2021-06-01"),
            make_order_header(history_size - 1, "2021-06-01"),
        )
        bytes_before = get_total_shuffle_bytes(cluster)
        assert update_orders(changes, orders).rows_out == 2
        return get_total_shuffle_bytes(cluster) - bytes_before

    assert measure_correction_shuffle(100_000) < 1.5 * measure_correction_shuffle(1_000)


@pytest.mark.parametrize(
    "is_tuned", [True, False], ids=["library session", "plain session"]
)
def test_skewed_order_id_triggers_skew_join(cluster, is_tuned):
    for name in DEFAULT_SETTINGS:
        if name.startswith("spark.sql.adaptive") and not is_tuned:
            cluster.conf.unset(name)
    lines = repeat_record(
        cluster, "order_detail", make_order_line(0, 0), 300_000
    ).selectExpr(
        "* EXCEPT (id, order_detail_id, order_id)",
        "xxhash64(id) AS order_detail_id",
        "IF(id % 3 = 0, 0, id DIV 3) AS order_id",
    )
    headers = repeat_record(
        cluster, "order_header", make_order_header(0), 100_000
    ).selectExpr("* EXCEPT (id, order_id)", "id AS order_id")
    sales = aggregate_city_sales(get_current_lines(lines, headers, masters(cluster)))
    assert [row.line_count for row in sales.collect()] == [300_000]
    assert "skew=true" in get_physical_plan(sales)


def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(cluster):
    lines = repeat_record(cluster, "order_detail", make_order_line(1, 1), 500_000).drop(
        "id"
    )
    headers = repeat_record(
        cluster, "order_header", make_order_header(1), 500_000
    ).drop("id")
    assert get_current_lines(lines, headers, masters(cluster)).count() == 1
    conflicts = find_key_conflicts(lines, headers, masters(cluster), CUTOVER)
    assert collect_sorted_rows(conflicts) == [(1, 1, 500_000**2, 1, False)]


def test_weather_queries_prune_columns_and_avoid_python_udfs(cluster, medium_dir):
    daily_plan = get_physical_plan(weather_daily(cluster, medium_dir))
    assert "tot_precipitation_in:decimal" in daily_plan and "humidity" not in daily_plan
    assert "Python" not in daily_plan + get_physical_plan(
        fahrenheit_to_celsius(cluster, medium_dir)
    )


def test_limits_and_time_filters_are_applied_before_shuffle(cluster, medium_dir):
    last_hour_plan = get_physical_plan(queries_last_hour(cluster, medium_dir))
    assert (
        "TakeOrderedAndProject" in last_hour_plan
        and "GreaterThanOrEqual(start_time" in last_hour_plan
    )
    ranking_plan = get_physical_plan(top_items_per_city(cluster, medium_dir))
    group_limit_keys = re.findall(r"WindowGroupLimit \[(\w+)#.*Partial", ranking_plan)
    assert group_limit_keys == ["primary_city", "order_detail_id", "order_id"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in file for file in files
    )


def test_intermediate_files_and_scratch_namespaces_are_cleaned_up(spark, small_dir):
    with interim(spark) as store:
        (file,) = store(spark.range(3, numPartitions=1)).inputFiles()
        assert HadoopFileSystem(spark, file).exists(file)
    assert not HadoopFileSystem(spark, file).exists(file)

    namespaces = spark.catalog.listDatabases()
    assert not pos_flattened(spark, small_dir).isEmpty()
    assert spark.catalog.listDatabases() == namespaces


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_dir(SimpleNamespace(sparkContext=sc, conf={}), "test")
