"""Streaming revenue per city and day, adjusted when a correction reassigns or changes an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from curbside.operators.latest import latest
from curbside.operators.merge import MergeRule
from curbside.plans.orders import LATEST_HEADERS_SQL
from curbside.plans.weather import CITY_DAY_KEYS
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.streaming.running_totals import RunningTotals
from curbside.tables.keyed import TableSpec
from curbside.tables.table import BatchId
from curbside.warehouse import Warehouse

_CITY_DAY_TYPES = dict(zip(CITY_DAY_KEYS, (DATE, TEXT, TEXT)))

_ORDERS_LAYOUT = TableSpec(
    columns(
        order_id=BIGINT,
        landed_at=TIMESTAMP_NTZ,
        **_CITY_DAY_TYPES,
        order_count=INT,
        takings=MONEY,
    ),
    keys=("order_id",),
    cluster_by=("date", "order_id"),
)
_REVENUE_LAYOUT = TableSpec(
    columns(**_CITY_DAY_TYPES, order_count=BIGINT, takings=DecimalType(38, 2)),
    keys=CITY_DAY_KEYS,
    cluster_by=CITY_DAY_KEYS,
    nulls_match=True,
)
_KEEP_LATEST_RULE = MergeRule(update_if="source.landed_at > stored.landed_at")


def open_city_revenue_table(warehouse: Warehouse) -> RunningTotals:
    return RunningTotals.open(
        warehouse, "city_takings", _ORDERS_LAYOUT, _REVENUE_LAYOUT
    )


def track_revenue(
    headers: DataFrame, truck: DataFrame, revenue: RunningTotals
) -> DataStreamWriter:
    """Return a stream writer that aggregates orders into ``revenue``.

    Each order is counted once using its latest header, even if headers arrive out of order.
    """
    truck_lookup = truck.selectExpr(
        "truck_id", "primary_city", "country", "true AS is_listed"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Keep orders with no matching truck as zero-valued rows so they supersede older versions.
        orders = latest(batch_df, "order_id").join(truck_lookup, "truck_id", "left")
        facts = orders.selectExpr(
            "order_id",
            "landed_at",
            "CAST(order_ts AS date) AS date",
            "primary_city AS city_name",
            "country AS country_desc",
            "IF(is_listed, 1, 0) AS order_count",
            "IF(is_listed, zeroifnull(order_total), 0) AS takings",
        )
        revenue.apply(facts, _KEEP_LATEST_RULE, batch_id)

    projected_headers = headers.select(
        "order_id", "truck_id", "order_ts", "order_total", "landed_at"
    )
    return for_each_batch(projected_headers, revenue.totals, "headers", process_batch)


def live_city_takings(site: Environment) -> LiveTable:
    """Build the live table of order counts and revenue per city and day."""
    revenue = open_city_revenue_table(site.warehouse)
    writer = track_revenue(site.stream("order_header"), site.table("truck"), revenue)
    return LiveTable(writer, revenue.read)


def stream_city_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a stream restart in between and return the daily revenue per city."""
    return replay_into(
        live_city_takings, Replay.in_two(Export(spark, data_dir), ["order_header"])
    )


CITY_REVENUE_SQL = f"""
SELECT order_ts::DATE AS date, primary_city AS city_name, country AS country_desc,
       count(*) AS order_count, coalesce(sum(order_total), 0)::DECIMAL(38,2) AS takings
FROM ({LATEST_HEADERS_SQL}) JOIN truck USING (truck_id) GROUP BY ALL
"""
