"""SCD Type 2 history of order lines, with the validity period of each version."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import time_bucket_index
from curbside.operators.history import build_scd2_history
from curbside.sources.export import Export
from curbside.tables.table import Table
from curbside.warehouse import HARMONIZED, Warehouse


def rebuild_line_history(history_table: Table, order_detail_df: DataFrame) -> None:
    """Overwrite ``history_table`` with the versions of all lines in ``order_detail_df``."""
    minute_bucket = time_bucket_index(F.col("landed_at"), timedelta(minutes=1))
    history_table.replace(
        build_scd2_history(
            order_detail_df, "order_detail_id", "landed_at", minute_bucket
        )
    )


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table from an export and return its contents."""
    history_table = Warehouse.scratch(spark).table(HARMONIZED, "line_history")
    rebuild_line_history(history_table, Export(spark, data_dir).table("order_detail"))
    return history_table.read()


LINE_HISTORY_SQL = """
WITH starts AS (
    SELECT * FROM (
        SELECT DISTINCT *,
               [line_number, menu_item_id, quantity, unit_price, price, order_id]::VARCHAR AS state
        FROM order_detail)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_detail_id ORDER BY landed_at))
SELECT * EXCLUDE (state, landed_at), (row_number() OVER line)::INTEGER AS version_number,
       landed_at AS valid_from, lead(landed_at) OVER line AS valid_to
FROM starts WINDOW line AS (PARTITION BY order_detail_id ORDER BY landed_at)
"""
