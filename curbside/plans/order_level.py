"""Views with one row per order, so order amounts can be summed without double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.orders import (
    FLAT_COLUMNS,
    get_current_headers,
    flat_expressions,
    with_truck_and_franchisee,
)
from curbside.sources.export import Export, DimensionTables
from curbside.sources.schemas import SCHEMAS

_LINE_COLUMNS = {*SCHEMAS["order_detail"].names, *SCHEMAS["menu"].names} - {"order_id"}
ORDER_COLUMNS = tuple(name for name in FLAT_COLUMNS if name not in _LINE_COLUMNS)


def enrich_orders(headers: DataFrame, masters: DimensionTables) -> DataFrame:
    """Return current headers with truck and franchisee columns, including orders without lines."""
    orders = with_truck_and_franchisee(get_current_headers(headers, masters), masters)
    return orders.selectExpr(*flat_expressions(ORDER_COLUMNS))


def placed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its amounts, truck and franchisee."""
    export = Export(spark, data_dir)
    return enrich_orders(export.table("order_header"), export.masters())


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order dates, which a weather backfill needs to cover."""
    dates = placed_orders(spark, data_dir).select(F.col("order_ts_date").alias("date"))
    return dates.dropna().distinct()


ENRICHED_ORDERS_SQL = f"""
SELECT {", ".join(ORDER_COLUMNS)} FROM (
    SELECT *, order_ts::DATE AS order_ts_date, first_name AS franchisee_first_name,
           last_name AS franchisee_last_name
    FROM order_header JOIN truck USING (truck_id) JOIN franchise USING (franchise_id)
    JOIN truck_location USING (location_id))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
"""

ORDER_DATES_SQL = f"""
SELECT DISTINCT order_ts_date AS date FROM ({ENRICHED_ORDERS_SQL}) WHERE order_ts IS NOT NULL
"""
