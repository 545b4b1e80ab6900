"""Menu item sales rankings and price history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import month_start
from curbside.functions.exact import sum_counts, sum_money
from curbside.operators.ranking import top_per_group
from curbside.plans.orders import CURRENT_LINES_SQL, read_current_lines
from curbside.session import materialize
from curbside.sources.export import Export

TOP_ITEMS = 5
BEST_SELLER_SHARE = Decimal("0.001")


def get_top_items(lines: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``limit`` items by sales for each city and month."""
    group_keys = ("primary_city", "country", "month_start")
    item_sales = (
        lines.filter("order_ts IS NOT NULL")
        .withColumn("month_start", month_start("order_ts"))
        .groupBy(*group_keys, "menu_item_id", "menu_item_name")
        .agg(
            sum_counts("quantity").alias("units"),
            sum_money("price").alias("sales_amount"),
        )
    )
    order_by = (F.desc("sales_amount"), "menu_item_id")
    return top_per_group(item_sales, group_keys, order_by, limit, "item_rank").select(
        *group_keys,
        "item_rank",
        "menu_item_id",
        "menu_item_name",
        "units",
        "sales_amount",
    )


def build_price_periods(lines: DataFrame) -> DataFrame:
    """Group each item's consecutive selling days into periods with the same modal daily price."""
    daily_prices = (
        lines.dropna(subset=["order_ts_date", "unit_price"])
        .groupBy("menu_item_id", "order_ts_date", "unit_price")
        .count()
        .groupBy("menu_item_id", "order_ts_date")
        .agg(
            F.expr("min_by(unit_price, struct(-count, unit_price)) AS unit_price"),
            F.sum("count").alias("line_count"),
        )
    )
    window = Window.partitionBy("menu_item_id").orderBy("order_ts_date")
    return (
        daily_prices.withColumn(
            "is_change", F.col("unit_price") != F.lag("unit_price").over(window)
        )
        .withColumn("period", F.count_if("is_change").over(window))
        .groupBy("menu_item_id", "period")
        .agg(
            F.min("order_ts_date").alias("first_date"),
            F.max("order_ts_date").alias("last_date"),
            F.min("unit_price").alias("unit_price"),
            F.sum("line_count").alias("line_count"),
        )
        .drop("period")
    )


def find_best_sellers(
    lines: DataFrame, min_share: Decimal = BEST_SELLER_SHARE
) -> DataFrame:
    """Return the (location, item) pairs that account for at least ``min_share`` of all lines.

    The two dimension tables bound the number of pairs, so exact counts benefit from partial
    aggregation just as a sketch would, and ``line_estimate`` is exact.
    """
    counts = lines.groupBy("location_id", "menu_item_id").agg(
        F.count("*").alias("line_estimate")
    )
    pairs = materialize(counts, "pair-counts")
    return pairs.withColumn(
        "total_lines", pairs.agg(F.sum("line_estimate")).scalar()
    ).filter(F.col("line_estimate") >= F.col("total_lines") * min_share)


def top_items_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five best-selling menu items per city and month."""
    return get_top_items(read_current_lines(Export(spark, data_dir)))


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each menu item's price history, derived from the prices charged."""
    return build_price_periods(read_current_lines(Export(spark, data_dir)))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the (location, menu item) pairs that account for at least 0.1% of all order lines."""
    return find_best_sellers(read_current_lines(Export(spark, data_dir)))


TOP_ITEMS_SQL = f"""
WITH items AS (
    SELECT primary_city, country, date_trunc('month', order_ts)::DATE AS month_start, menu_item_id,
           menu_item_name, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(price), 0)::DECIMAL(38,2) AS sales_amount
    FROM ({CURRENT_LINES_SQL}) WHERE order_ts IS NOT NULL GROUP BY ALL)
SELECT primary_city, country, month_start,
       (row_number() OVER (PARTITION BY primary_city, country, month_start
                           ORDER BY sales_amount DESC, menu_item_id))::INTEGER AS item_rank,
       menu_item_id, menu_item_name, units, sales_amount
FROM items QUALIFY item_rank <= {TOP_ITEMS}
"""

PRICE_PERIODS_SQL = f"""
WITH days AS (
    SELECT menu_item_id, order_ts_date AS day, unit_price, sum(count(*)) OVER item_day AS lines
    FROM ({CURRENT_LINES_SQL}) WHERE order_ts IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY menu_item_id, order_ts_date, unit_price
    WINDOW item_day AS (PARTITION BY menu_item_id, order_ts_date)
    QUALIFY row_number() OVER (item_day ORDER BY count(*) DESC, unit_price) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY menu_item_id ORDER BY day)
              - row_number() OVER (PARTITION BY menu_item_id, unit_price ORDER BY day) AS island
    FROM days)
SELECT menu_item_id, min(day) AS first_date, max(day) AS last_date, unit_price,
       sum(lines)::BIGINT AS line_count
FROM islands GROUP BY menu_item_id, unit_price, island
"""

BEST_SELLERS_SQL = f"""
SELECT location_id, menu_item_id, count(*) AS line_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM ({CURRENT_LINES_SQL}) GROUP BY location_id, menu_item_id
QUALIFY line_estimate >= total_lines * {BEST_SELLER_SHARE}
"""
