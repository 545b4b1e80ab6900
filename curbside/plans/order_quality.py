"""Order data quality checks, including how late and duplicate records affect incremental jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.clock import (
    month_start,
    timestamp_ntz_lit,
    whole_seconds_between,
)
from curbside.functions.exact import money_or_zero, safe_divide
from curbside.plans.orders import (
    FLAT_COLUMNS,
    FLAT_COLUMNS_SQL,
    LATEST_DETAILS_SQL,
    LATEST_HEADERS_SQL,
    ROWS_BY_RUN_SQL,
    join_on_order,
    filter_joinable_lines,
    read_latest_details,
    read_latest_headers,
    get_weighted_headers,
)
from curbside.sources.export import Export, DimensionTables
from curbside.sources.replay import CUTOVER

# Inclusive upper bound of each delay bucket, in seconds; longer delays fall into "later".
DELAY_BUCKETS = {"negative": -1, "hour": 3_600, "day": 86_400, "week": 604_800}


def find_key_conflicts(
    lines: DataFrame, headers: DataFrame, masters: DimensionTables, cutover: datetime
) -> DataFrame:
    """Find order lines with multiple flat rows in the run before (1) or after (2) ``cutover``.

    ``distinct_rows`` of 1 means harmless exact duplicates; ``in_target`` means the line is already
    in the target. Both sides are aggregated before the join, so flat rows are never materialized.
    """

    def count_by_version(
        df: DataFrame, landed_at_col: str, weight_sql: str
    ) -> DataFrame:
        published_columns = [name for name in df.columns if name in FLAT_COLUMNS]
        return (
            df.withColumn("is_new", F.col(landed_at_col) >= timestamp_ntz_lit(cutover))
            .groupBy(published_columns)
            .agg(
                F.expr(f"sum(IF(is_new, 0, {weight_sql})) AS old"),
                F.expr(f"sum(IF(is_new, {weight_sql}, 0)) AS new"),
            )
        )

    header_counts = (
        count_by_version(
            get_weighted_headers(headers, masters), "header_landed_at", "copies"
        )
        .groupBy("order_id")
        .agg(
            F.expr("sum(old) AS old_headers"),
            F.expr("sum(new) AS new_headers"),
            F.expr("count_if(old > 0) AS old_variants"),
            F.expr("count_if(new > 0) AS new_variants"),
            F.expr("count(*) AS all_variants"),
        )
    )
    return (
        join_on_order(
            count_by_version(
                filter_joinable_lines(lines, masters), "line_landed_at", "1"
            ),
            header_counts,
        )
        .groupBy("order_detail_id")
        .agg(
            F.expr("sum(old * old_headers) AS rows_1"),
            F.expr("sum(IF(old > 0, old_variants, 0)) AS distinct_1"),
            F.expr("sum(new * old_headers + (old + new) * new_headers) AS rows_2"),
            F.expr("sum(IF(new > 0, all_variants, new_variants)) AS distinct_2"),
        )
        .selectExpr(
            """stack(2, 1, order_detail_id, rows_1, distinct_1, false,
                        2, order_detail_id, rows_2, distinct_2, rows_1 > 0)
               AS (run_number, order_detail_id, source_rows, distinct_rows, in_target)"""
        )
        .filter("source_rows > 1")
    )


def find_unreconciled_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose header and lines don't reconcile; ``problem`` is the first failed check."""
    line_totals = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.sum("price").alias("line_sum"))
    )
    problem_sql = """
        CASE WHEN landed_at IS NULL THEN 'no_header'
             WHEN line_count IS NULL THEN 'no_lines'
             WHEN order_amount IS NULL OR order_total IS NULL THEN 'missing_amount'
             WHEN order_amount != zeroifnull(line_sum) THEN 'amount_differs'
             WHEN order_total != order_amount - zeroifnull(order_discount_amount)
                                              + zeroifnull(order_tax_amount) THEN 'total_differs'
        END"""
    return (
        orders.join(line_totals, "order_id", "full")
        .select(
            "order_id",
            F.expr(problem_sql).alias("problem"),
            F.zeroifnull("line_count").alias("line_count"),
            money_or_zero("line_sum").alias("line_sum"),
            "order_amount",
            "order_total",
        )
        .filter("problem IS NOT NULL")
    )


def compute_arrival_delays(orders: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Count orders per month, bucketed by the delay from order time until their last row landed."""
    last_line_arrivals = order_detail.groupBy("order_id").agg(
        F.max("landed_at").alias("last_line_at")
    )
    delay_seconds = whole_seconds_between(
        F.col("order_ts"), F.greatest("landed_at", "last_line_at")
    )
    bucket_exprs = (
        F.when(F.col("delay") <= max_delay, bucket)
        for bucket, max_delay in DELAY_BUCKETS.items()
    )
    month_total = F.sum("order_count").over(Window.partitionBy("month_start"))
    return (
        orders.filter("order_ts IS NOT NULL")
        .join(last_line_arrivals.hint("merge"), "order_id", "left")
        .select(
            month_start("order_ts").alias("month_start"), delay_seconds.alias("delay")
        )
        .groupBy(
            "month_start", F.coalesce(*bucket_exprs, F.lit("later")).alias("delay_band")
        )
        .agg(
            F.count("*").alias("order_count"), F.max("delay").alias("max_delay_seconds")
        )
        .withColumn("share", safe_divide("order_count", month_total))
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with multiple upsert source rows in the bulk or incremental load."""
    export = Export(spark, data_dir)
    lines = export.table("order_detail")
    headers = export.table("order_header")
    return find_key_conflicts(lines, headers, export.masters(), CUTOVER)


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose latest header and latest lines don't reconcile."""
    export = Export(spark, data_dir)
    return find_unreconciled_orders(
        read_latest_headers(export), read_latest_details(export)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long orders take to arrive in full, to size the window of a time-bounded join."""
    export = Export(spark, data_dir)
    return compute_arrival_delays(
        read_latest_headers(export), export.table("order_detail")
    )


KEY_CONFLICTS_SQL = f"""
WITH offered AS (
    SELECT run_number, order_detail_id, sum(copies)::BIGINT AS source_rows,
           count(*) AS distinct_rows
    FROM (SELECT run_number, {FLAT_COLUMNS_SQL}, count(*) AS copies
          FROM ({ROWS_BY_RUN_SQL}) GROUP BY ALL)
    GROUP BY ALL)
SELECT *, run_number > min(run_number) OVER (PARTITION BY order_detail_id) AS in_target
FROM offered QUALIFY source_rows > 1
"""

UNRECONCILED_ORDERS_SQL = f"""
WITH compared AS (
    SELECT order_id, o.order_id IS NOT NULL AS has_header, count(d.order_detail_id) AS line_count,
           coalesce(sum(price), 0)::DECIMAL(38,2) AS line_sum, order_amount, order_total,
           order_amount::DECIMAL(38,2) - coalesce(order_discount_amount, 0)
               + coalesce(order_tax_amount, 0) AS expected_total
    FROM ({LATEST_HEADERS_SQL}) o FULL JOIN ({LATEST_DETAILS_SQL}) d USING (order_id)
    WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id,
       CASE WHEN NOT has_header THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN order_amount IS NULL OR order_total IS NULL THEN 'missing_amount'
            WHEN order_amount != line_sum THEN 'amount_differs'
            WHEN order_total != expected_total THEN 'total_differs' END AS problem,
       line_count, line_sum, order_amount, order_total
FROM compared WHERE problem IS NOT NULL
"""

ARRIVAL_DELAYS_SQL = f"""
WITH settled AS (
    SELECT order_id, max(landed_at) AS settled_at
    FROM (SELECT order_id, landed_at FROM order_header
          UNION ALL SELECT order_id, landed_at FROM order_detail)
    GROUP BY ALL),
banded AS (
    SELECT date_trunc('month', order_ts)::DATE AS month_start,
           date_sub('second', order_ts, settled_at) AS delay,
           CASE WHEN delay < 0 THEN 'negative' WHEN delay <= 3600 THEN 'hour'
                WHEN delay <= 86400 THEN 'day' WHEN delay <= 604800 THEN 'week'
                ELSE 'later' END AS delay_band
    FROM ({LATEST_HEADERS_SQL}) JOIN settled USING (order_id) WHERE order_ts IS NOT NULL)
SELECT month_start, delay_band, count(*) AS order_count, max(delay) AS max_delay_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM banded GROUP BY month_start, delay_band
"""
