"""Reconciliation of stored daily sales against the source orders to detect drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import timestamp_ntz_lit
from curbside.functions.exact import money_or_zero, sum_money
from curbside.plans.city_days import (
    CITY_SALES_SQL,
    PENDING_ONLY_SALES_SQL,
    line_city_day_columns,
    aggregate_city_sales,
)
from curbside.plans.orders import get_current_lines, mark_changed_lines
from curbside.plans.weather import CITY_DAY_KEYS
from curbside.session import materialize
from curbside.sources.export import Export, DimensionTables
from curbside.sources.replay import CUTOVER


def detect_sales_drift(stored_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return city-days that are incorrect, duplicated or missing in ``stored_df``."""
    combined_df = stored_df.selectExpr(
        *CITY_DAY_KEYS, "true AS is_stored", "daily_sales"
    ).union(actual_df.selectExpr(*CITY_DAY_KEYS, "false AS is_stored", "daily_sales"))
    return (
        combined_df.groupBy(*CITY_DAY_KEYS)
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            sum_money(F.when(F.col("is_stored"), F.col("daily_sales"))).alias(
                "stored_sales"
            ),
            F.sum(F.when(~F.col("is_stored"), F.col("daily_sales"))).alias(
                "true_sales"
            ),
        )
        .withColumn(
            "difference",
            money_or_zero(F.col("stored_sales") - money_or_zero("true_sales")),
        )
        .filter("stored_rows != 1 OR true_sales IS NULL OR difference != 0")
    )


def compute_pending_only_drift(
    lines: DataFrame, headers: DataFrame, masters: DimensionTables, cutover: datetime
) -> DataFrame:
    """Compute the drift from summing only pending changes in runs before and after ``cutover``.

    Both runs are simulated from the source records, without running the jobs or storing orders.
    """
    pre_cutover = F.col("landed_at") < timestamp_ntz_lit(cutover)
    initial_sales = aggregate_city_sales(
        get_current_lines(
            lines.filter(pre_cutover), headers.filter(pre_cutover), masters
        )
    )
    sales_subtotals = materialize(
        mark_changed_lines(lines, headers, masters, cutover)
        .join(masters.truck, "truck_id")
        .groupBy(*line_city_day_columns(), "has_changed")
        .agg(sum_money("price").alias("daily_sales")),
        "city-sales",
    )
    incremental_sales = sales_subtotals.filter("has_changed")
    unchanged_sales = initial_sales.join(
        incremental_sales, [*CITY_DAY_KEYS], "left_anti"
    )
    return detect_sales_drift(
        unchanged_sales.unionByName(incremental_sales, allowMissingColumns=True),
        sales_subtotals,
    )


def metrics_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city-days that would be incorrect if incremental totals overwrote bulk load totals."""
    export = Export(spark, data_dir)
    lines = export.table("order_detail")
    headers = export.table("order_header")
    return compute_pending_only_drift(lines, headers, export.masters(), CUTOVER)


SALES_DRIFT_SQL = f"""
WITH stored AS (
    SELECT date, city_name, country_desc, count(*) AS stored_rows, sum(daily_sales) AS sales
    FROM ({PENDING_ONLY_SALES_SQL}) GROUP BY ALL)
SELECT * FROM (
    SELECT coalesce(s.date, a.date) AS date, coalesce(s.city_name, a.city_name) AS city_name,
           coalesce(s.country_desc, a.country_desc) AS country_desc,
           coalesce(s.stored_rows, 0) AS stored_rows,
           coalesce(s.sales, 0)::DECIMAL(38,2) AS stored_sales, a.daily_sales AS true_sales,
           (stored_sales - coalesce(true_sales, 0))::DECIMAL(38,2) AS difference
    FROM stored s FULL JOIN ({CITY_SALES_SQL}) a
      ON s.date IS NOT DISTINCT FROM a.date AND s.city_name IS NOT DISTINCT FROM a.city_name
     AND s.country_desc IS NOT DISTINCT FROM a.country_desc)
WHERE stored_rows != 1 OR true_sales IS NULL OR difference != 0
"""
