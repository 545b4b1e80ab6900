"""Hourly order counts per truck, with late-arriving orders counted separately.

The job has no watermark, since one would drop the late rows it needs to count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.clock import truncate_to_bucket
from curbside.operators.merge import MergeRule
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import BIGINT, TIMESTAMP_NTZ, columns
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.streaming.running_totals import RunningTotals
from curbside.tables.keyed import TableSpec
from curbside.tables.table import BatchId
from curbside.warehouse import Warehouse

LATENESS_THRESHOLD = timedelta(hours=24)

_COUNT_COLUMNS = {
    "truck_id": BIGINT,
    "window_start": TIMESTAMP_NTZ,
    "on_time_orders": BIGINT,
    "late_orders": BIGINT,
}
_ORDERS_LAYOUT = TableSpec(
    columns(order_id=BIGINT, **_COUNT_COLUMNS),
    keys=("order_id", "truck_id", "window_start"),
    cluster_by=("window_start", "order_id"),
)
_COUNTS_LAYOUT = TableSpec(
    columns(**_COUNT_COLUMNS),
    keys=("window_start", "truck_id"),
    cluster_by=("window_start", "truck_id"),
)
_PREFER_ON_TIME_RULE = MergeRule(
    update_if="source.on_time_orders > stored.on_time_orders"
)


def open_hourly_orders_table(warehouse: Warehouse) -> RunningTotals:
    return RunningTotals.open(
        warehouse, "hourly_orders", _ORDERS_LAYOUT, _COUNTS_LAYOUT
    )


def count_hourly_orders(
    headers_df: DataFrame, hourly_counts: RunningTotals
) -> DataStreamWriter:
    """Return a writer that counts distinct orders per truck and hour.

    An order counts as on time if any of its rows arrived on time.
    """
    orders_df = headers_df.dropna(subset=["truck_id", "order_ts"]).select(
        "order_id",
        "truck_id",
        truncate_to_bucket(F.col("order_ts"), timedelta(hours=1)).alias("window_start"),
        (F.col("landed_at") - F.col("order_ts") <= LATENESS_THRESHOLD).alias("on_time"),
    )

    def update_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        on_time_flag = F.max("on_time").cast("bigint")
        facts_df = batch_df.groupBy(*_ORDERS_LAYOUT.keys).agg(
            on_time_flag.alias("on_time_orders"),
            (1 - on_time_flag).alias("late_orders"),
        )
        hourly_counts.apply(facts_df, _PREFER_ON_TIME_RULE, batch_id)

    return for_each_batch(orders_df, hourly_counts.totals, "headers", update_counts)


def live_hourly_orders(site: Environment) -> LiveTable:
    """Build the live table of on-time and late order counts per truck and hour."""
    hourly_counts = open_hourly_orders_table(site.warehouse)
    return LiveTable(
        count_hourly_orders(site.stream("order_header"), hourly_counts),
        hourly_counts.read,
    )


def stream_hourly_truck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a restart in between and return the hourly counts."""
    return replay_into(
        live_hourly_orders, Replay.in_two(Export(spark, data_dir), ["order_header"])
    )


HOURLY_ORDERS_SQL = """
SELECT truck_id, date_trunc('hour', order_ts) AS window_start,
       count(DISTINCT order_id) FILTER (landed_at <= order_ts + INTERVAL 24 HOUR) AS on_time_orders,
       count(DISTINCT order_id) - on_time_orders AS late_orders
FROM order_header WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY truck_id, window_start
"""
