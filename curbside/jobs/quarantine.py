"""Quarantine for order lines dropped by the flat view's inner joins, with the reason for each."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.exact import sum_money
from curbside.operators.joins import flag_matching_keys
from curbside.plans.orders import join_on_order
from curbside.sources.export import Export, DimensionTables
from curbside.warehouse import OPS, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "dropped_lines"
REASON_COUNTS = "dropped_line_counts"
# The first failed join, indexed by the number of joins that succeed for the best-matching header.
_UNMATCHED_REASONS = ("no_header", "no_truck", "no_franchise", "no_location")


def find_unmatched_lines(
    lines_df: DataFrame, headers_df: DataFrame, masters: DimensionTables
) -> DataFrame:
    """Return the order line rows that produce no flat view row, with a ``reason`` column.

    One joinable header version is enough, so each order is first reduced to the maximum join depth
    (truck, then franchise, then location) across its versions.
    """
    joined_df = headers_df.join(
        masters.truck.withColumn("has_truck", F.lit(True)), "truck_id", "left"
    )
    joined_df = flag_matching_keys(
        joined_df, masters.franchise, "franchise_id", "has_franchise"
    )
    joined_df = flag_matching_keys(
        joined_df, masters.truck_location, "location_id", "has_location"
    )
    join_depth = F.expr(
        "CASE WHEN has_franchise AND has_location THEN 4 WHEN has_franchise THEN 3"
        " WHEN has_truck THEN 2 ELSE 1 END"
    )
    order_depth_df = joined_df.groupBy("order_id").agg(F.max(join_depth).alias("links"))
    reason = F.coalesce(
        F.get(F.lit(list(_UNMATCHED_REASONS)), F.zeroifnull("links")),
        F.when(~F.col("on_menu"), "no_menu_item"),
    )
    line_depth_df = join_on_order(lines_df, order_depth_df, "left")
    return (
        flag_matching_keys(line_depth_df, masters.menu, "menu_item_id", "on_menu")
        .select(*lines_df.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def summarize_dropped_lines(dropped_df: DataFrame) -> DataFrame:
    """Return the row count and total price of the dropped lines for each reason."""
    return dropped_df.groupBy("reason").agg(
        F.count("*").alias("row_count"), sum_money("price").alias("amount")
    )


def rebuild_quarantine(
    warehouse: Warehouse,
    lines_df: DataFrame,
    headers_df: DataFrame,
    masters: DimensionTables,
) -> DataFrame:
    """Overwrite the quarantine table and its counts per reason, and return the quarantined rows.

    Overwrites rather than appends, because a line leaves quarantine once its header arrives.
    """
    quarantine = warehouse.table(OPS, QUARANTINE)
    version = quarantine.replace(find_unmatched_lines(lines_df, headers_df, masters))
    dropped_df = quarantine.read(version.number)
    warehouse.table(OPS, REASON_COUNTS).replace(summarize_dropped_lines(dropped_df))
    log.info("%d order lines are in quarantine", version.note["rows"])
    return dropped_df


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table from an export and return its contents."""
    export = Export(spark, data_dir)
    lines_df = export.table("order_detail")
    headers_df = export.table("order_header")
    return rebuild_quarantine(
        Warehouse.scratch(spark), lines_df, headers_df, export.masters()
    )


def dropped_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and total price of the lines the flat view drops, by reason."""
    export = Export(spark, data_dir)
    lines_df = export.table("order_detail")
    headers_df = export.table("order_header")
    return summarize_dropped_lines(
        find_unmatched_lines(lines_df, headers_df, export.masters())
    )


UNMATCHED_LINES_SQL = """
WITH with_truck AS (SELECT * FROM order_header JOIN truck USING (truck_id)),
with_franchise AS (SELECT * FROM with_truck SEMI JOIN franchise USING (franchise_id)),
with_location AS (SELECT * FROM with_franchise SEMI JOIN truck_location USING (location_id))
SELECT * FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM order_header h WHERE h.order_id = d.order_id) THEN 'no_header'
        WHEN NOT EXISTS (FROM with_truck h WHERE h.order_id = d.order_id) THEN 'no_truck'
        WHEN NOT EXISTS (FROM with_franchise h WHERE h.order_id = d.order_id) THEN 'no_franchise'
        WHEN NOT EXISTS (FROM with_location h WHERE h.order_id = d.order_id) THEN 'no_location'
        WHEN NOT EXISTS (FROM menu m WHERE m.menu_item_id = d.menu_item_id) THEN 'no_menu_item'
    END AS reason
    FROM order_detail d)
WHERE reason IS NOT NULL
"""

DROPPED_LINES_SUMMARY_SQL = f"""
SELECT reason, count(*) AS row_count, coalesce(sum(price), 0)::DECIMAL(38,2) AS amount
FROM ({UNMATCHED_LINES_SQL}) GROUP BY reason
"""
