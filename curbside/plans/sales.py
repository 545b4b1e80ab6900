"""Sales reports by truck, brand, franchisee and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import month_start
from curbside.functions.exact import (
    ROUNDED_QUOTIENT_SQL,
    safe_divide,
    rounded_quotient,
    sum_counts,
    sum_money,
)
from curbside.operators.ranking import top_per_group
from curbside.plans.orders import (
    CURRENT_LINES_SQL,
    LATEST_HEADERS_SQL,
    select_franchisees,
    read_current_lines,
    read_latest_headers,
)
from curbside.sources.export import Export

HIERARCHY = ("country", "region", "primary_city", "truck_id")
TOP_LOCATIONS = 10
# Maps franchise statement columns to their order-level source columns.
_ORDER_AMOUNTS = {
    "tax": "order_tax_amount",
    "discount": "order_discount_amount",
    "takings": "order_total",
}


def rollup_sales(lines: DataFrame, truck: DataFrame) -> DataFrame:
    """Roll up sales at each hierarchy ``depth``, from grand total (0) to truck (4).

    Each order belongs to one truck, so order counts are additive. Lines are therefore aggregated
    once by truck ID, and only that small result is joined to the truck dimension and rolled up.
    """
    truck_totals = (
        lines.groupBy("truck_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("price").alias("sales_amount"),
        )
        .join(truck, "truck_id")
    )
    levels = truck_totals.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(HIERARCHY))))
    )
    grand_total_placeholder = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("depth")
    )
    group_columns = (
        F.expr(f"IF(depth > {i}, {name}, NULL) AS {name}")
        for i, name in enumerate(HIERARCHY)
    )
    return (
        levels.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("depth", *group_columns)
        .agg(
            *(
                sum_counts(name).alias(name)
                for name in ("line_count", "order_count", "units")
            ),
            sum_money("sales_amount").alias("sales_amount"),
        )
    )


def compute_year_over_year(lines: DataFrame) -> DataFrame:
    """Compare monthly sales per brand and country with the same month of the prior year."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("country", "truck_brand_name")
        .orderBy(month_index)
        .rangeBetween(-12, -12)
    )
    growth = F.when(
        F.col("prior_sales") > 0, safe_divide("sales_amount", "prior_sales")
    )
    return (
        lines.filter("order_ts IS NOT NULL")
        .groupBy(
            "country", "truck_brand_name", month_start("order_ts").alias("month_start")
        )
        .agg(sum_money("price").alias("sales_amount"))
        .withColumn("prior_sales", F.max("sales_amount").over(prior_year_window))
        .withColumn("growth_factor", growth)
    )


def build_franchise_statements(lines: DataFrame, franchise: DataFrame) -> DataFrame:
    """Build a monthly statement for each franchisee.

    Lines are aggregated by order first to avoid double-counting order-level amounts.
    """
    statement_keys = ("franchise_id", "month_start")
    amount_columns = ("line_sales", *_ORDER_AMOUNTS)
    monthly_truck_totals = (
        lines.withColumn("month_start", month_start("order_ts"))
        .groupBy("order_id", "truck_id", *statement_keys, *_ORDER_AMOUNTS.values())
        .agg(F.sum("price").alias("line_sales"))
        .groupBy("truck_id", *statement_keys)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("line_sales").alias("line_sales"),
            *(F.sum(column).alias(name) for name, column in _ORDER_AMOUNTS.items()),
        )
    )
    return (
        monthly_truck_totals.join(
            select_franchisees(franchise).distinct(), "franchise_id"
        )
        .groupBy(*statement_keys, "franchisee_first_name", "franchisee_last_name")
        .agg(
            F.count("*").alias("truck_count"),
            F.sum("order_count").alias("order_count"),
            *(sum_money(name).alias(name) for name in amount_columns),
        )
    )


def get_top_locations(
    orders: DataFrame, truck_location: DataFrame, top_n: int = TOP_LOCATIONS
) -> DataFrame:
    """Return the top locations by revenue per trading day for each city and weekday (Monday=1)."""
    location_cities = truck_location.groupBy("location_id").agg(
        F.min("city_id").alias("city_id")
    )
    mean_revenue = rounded_quotient(F.col("takings"), F.col("trading_days"), 38, 2)
    location_totals = (
        orders.filter("order_ts IS NOT NULL")
        .withColumn("date", F.col("order_ts").cast("date"))
        .groupBy("location_id", (F.weekday("date") + 1).alias("weekday"))
        .agg(
            F.count_distinct("date").alias("trading_days"),
            sum_money("order_total").alias("takings"),
        )
        .join(location_cities, "location_id")
        .withColumn("mean_takings", mean_revenue)
    )
    group_keys = ("city_id", "weekday")
    sort_order = (F.desc("mean_takings"), "location_id")
    return top_per_group(
        location_totals, group_keys, sort_order, top_n, "location_rank"
    ).select(
        *group_keys,
        "location_rank",
        "location_id",
        "trading_days",
        "takings",
        "mean_takings",
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by truck, city, region and country, with subtotals and a grand total."""
    export = Export(spark, data_dir)
    return rollup_sales(read_current_lines(export), export.table("truck"))


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year monthly sales by brand and country."""
    return compute_year_over_year(read_current_lines(Export(spark, data_dir)))


def franchise_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders, sales, tax, discounts and revenue for each franchisee."""
    export = Export(spark, data_dir)
    return build_franchise_statements(
        read_current_lines(export), export.table("franchise")
    )


def top_locations_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten locations by mean daily revenue for each city and weekday."""
    export = Export(spark, data_dir)
    return get_top_locations(
        read_latest_headers(export), export.table("truck_location")
    )


ROLLUP_SALES_SQL = f"""
SELECT (4 - bit_count(grouping(country, region, primary_city, truck_id)))::INTEGER AS depth,
       country, region, primary_city, truck_id, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(price), 0)::DECIMAL(38,2) AS sales_amount
FROM ({CURRENT_LINES_SQL}) GROUP BY ROLLUP (country, region, primary_city, truck_id)
"""

YEAR_OVER_YEAR_SQL = f"""
WITH months AS (
    SELECT country, truck_brand_name, date_trunc('month', order_ts)::DATE AS month_start,
           coalesce(sum(price), 0)::DECIMAL(38,2) AS sales_amount
    FROM ({CURRENT_LINES_SQL}) WHERE order_ts IS NOT NULL GROUP BY ALL)
SELECT m.*, p.sales_amount AS prior_sales,
       IF(p.sales_amount > 0, m.sales_amount::DOUBLE / p.sales_amount, NULL) AS growth_factor
FROM months m LEFT JOIN months p
  ON p.country IS NOT DISTINCT FROM m.country
 AND p.truck_brand_name IS NOT DISTINCT FROM m.truck_brand_name
 AND p.month_start = m.month_start - INTERVAL 12 MONTH
"""

FRANCHISE_STATEMENTS_SQL = f"""
SELECT franchise_id, date_trunc('month', order_ts)::DATE AS month_start, franchisee_first_name,
       franchisee_last_name, count(DISTINCT truck_id) AS truck_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0)::DECIMAL(38,2) AS line_sales,
       coalesce(sum(order_tax_amount) FILTER (is_first), 0)::DECIMAL(38,2) AS tax,
       coalesce(sum(order_discount_amount) FILTER (is_first), 0)::DECIMAL(38,2) AS discount,
       coalesce(sum(order_total) FILTER (is_first), 0)::DECIMAL(38,2) AS takings
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) = 1 AS is_first
      FROM ({CURRENT_LINES_SQL}))
GROUP BY ALL
"""

TOP_LOCATIONS_SQL = f"""
WITH places AS (
    SELECT city_id, isodow(order_ts)::INTEGER AS weekday, location_id,
           count(DISTINCT order_ts::DATE) AS trading_days,
           coalesce(sum(order_total), 0)::DECIMAL(38,2) AS takings
    FROM ({LATEST_HEADERS_SQL})
    JOIN (SELECT location_id, min(city_id) AS city_id FROM truck_location GROUP BY ALL)
        USING (location_id)
    WHERE order_ts IS NOT NULL GROUP BY ALL),
means AS (
    SELECT *, ({ROUNDED_QUOTIENT_SQL.format(total="takings", count="trading_days", scale=2)}
              )::DECIMAL(38,2) AS mean_takings
    FROM places)
SELECT city_id, weekday,
       (row_number() OVER (PARTITION BY city_id, weekday
                           ORDER BY mean_takings DESC, location_id))::INTEGER AS location_rank,
       location_id, trading_days, takings, mean_takings
FROM means QUALIFY location_rank <= {TOP_LOCATIONS}
"""
