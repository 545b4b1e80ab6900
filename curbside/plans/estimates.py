"""Approximate metrics from sketches: fixed-size summaries that merge across tasks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import month_start
from curbside.plans.orders import read_latest_headers
from curbside.sources.export import Export
from curbside.warehouse import ANALYTICS, Warehouse

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_CITY_KEYS = ("primary_city", "country")


def build_customer_sketches(orders: DataFrame, trucks: DataFrame) -> DataFrame:
    """Count loyalty orders and build a HyperLogLog sketch of ``customers`` per city and month."""
    return (
        orders.dropna(subset=["order_ts", "customer_id"])
        .join(trucks, "truck_id")
        .groupBy(*_CITY_KEYS, month_start("order_ts").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and month, plus all-time city totals (null month)."""
    monthly_keys = [*_CITY_KEYS, "month_start"]
    return sketches.groupingSets([monthly_keys, [*_CITY_KEYS]], *monthly_keys).agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order totals per truck and year."""
    estimates = F.percentile_approx(
        "order_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.dropna(subset=["truck_id", "order_ts", "order_total"])
        .groupBy("truck_id", F.year("order_ts").alias("order_year"))
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly sketches, then use them to estimate distinct loyalty customers per city."""
    export = Export(spark, data_dir)
    sketch_table = Warehouse.scratch(spark).table(ANALYTICS, "customer_sketches")
    sketch_table.replace(
        build_customer_sketches(read_latest_headers(export), export.table("truck"))
    )
    return estimate_distinct_customers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 order values per truck and year."""
    return estimate_order_value_quantiles(read_latest_headers(Export(spark, data_dir)))
