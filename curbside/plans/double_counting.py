"""Sales overstatement from join fan-out in the denormalized view, broken down by cause.

The view duplicates a line for each delivered version of the line or its header, and for each
duplicate franchise or location record. Summing its prices in SQL counts all of these duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import month_start
from curbside.functions.exact import sum_money
from curbside.operators.latest import get_latest_with_sums
from curbside.plans.orders import (
    CURRENT_LINES_SQL,
    JOINED_ROWS_SQL,
    join_on_order,
    filter_joinable_lines,
    get_weighted_headers,
)
from curbside.sources.export import Export, DimensionTables

# Each line version's contribution to the per-line sums.
_SUM_EXPRESSIONS = {
    "with_lines": "price",
    "with_headers": "price * deliveries",
    "with_lists": "price * copies",
}
# Reported amounts, derived from a line's price and sums that each add one source of duplicates.
_AMOUNT_EXPRESSIONS = {
    "true_sales": "price",
    "from_line_repeats": "with_lines - zeroifnull(price)",
    "from_header_repeats": "with_headers - with_lines",
    "from_list_repeats": "with_lists - with_headers",
    "view_sales": "with_lists",
}


def compute_overstated_sales(
    lines: DataFrame, headers: DataFrame, masters: DimensionTables
) -> DataFrame:
    """Compute monthly sales and the overstatement per duplicate source, without building the view.

    All rows for a line are attributed to the month of its current version.
    """
    weighted_headers = get_weighted_headers(headers, masters).select(
        "order_id",
        "header_landed_at",
        "copies",
        month_start("order_ts").alias("month_start"),
    )
    orders = get_latest_with_sums(
        weighted_headers.selectExpr("*", "1L AS deliveries"),
        "order_id",
        by="header_landed_at",
        summed=["deliveries", "copies"],
    ).drop("header_landed_at")

    def add_weighted_prices(line_versions: DataFrame) -> DataFrame:
        line_prices = filter_joinable_lines(line_versions, masters).select(
            "order_detail_id", "order_id", "price", "line_landed_at"
        )
        weighted_exprs = (f"{sql} AS {name}" for name, sql in _SUM_EXPRESSIONS.items())
        return join_on_order(line_prices, orders).selectExpr("*", *weighted_exprs)

    current_lines = get_latest_with_sums(
        lines,
        "order_detail_id",
        by="line_landed_at",
        summed=[*_SUM_EXPRESSIONS],
        prepare=add_weighted_prices,
    )
    amounts = (
        sum_money(F.expr(sql)).alias(name) for name, sql in _AMOUNT_EXPRESSIONS.items()
    )
    return current_lines.groupBy("month_start").agg(*amounts)


def view_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual monthly sales and the denormalized view's overstatement by cause."""
    export = Export(spark, data_dir)
    lines = export.table("order_detail")
    headers = export.table("order_header")
    return compute_overstated_sales(lines, headers, export.masters())


OVERSTATED_SALES_SQL = f"""
WITH headers AS (
    SELECT order_id FROM order_header JOIN truck USING (truck_id)
    SEMI JOIN franchise USING (franchise_id) SEMI JOIN truck_location USING (location_id)),
lines AS (FROM order_detail SEMI JOIN menu USING (menu_item_id)),
steps AS (
    SELECT 0 AS step, order_detail_id, price FROM ({CURRENT_LINES_SQL})
    UNION ALL SELECT 1, order_detail_id, price FROM lines SEMI JOIN headers USING (order_id)
    UNION ALL SELECT 2, order_detail_id, price FROM lines JOIN headers USING (order_id)
    UNION ALL SELECT 3, order_detail_id, price FROM ({JOINED_ROWS_SQL})),
totals AS (
    SELECT date_trunc('month', order_ts)::DATE AS month_start, step,
           coalesce(sum(steps.price), 0) AS total
    FROM steps JOIN ({CURRENT_LINES_SQL}) USING (order_detail_id) GROUP BY ALL)
SELECT month_start, t[1] AS true_sales, t[2] - t[1] AS from_line_repeats,
       t[3] - t[2] AS from_header_repeats, t[4] - t[3] AS from_list_repeats, t[4] AS view_sales
FROM (SELECT month_start, list(total ORDER BY step) AS t FROM totals GROUP BY ALL)
"""
