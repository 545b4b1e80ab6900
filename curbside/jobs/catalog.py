"""Catalog setup for SQL access: external tables, the flattened view and unit conversion UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.units import register_conversions
from curbside.plans.orders import FLAT_COLUMNS_SQL, JOINED_ROWS_SQL
from curbside.sources.export import Export
from curbside.sources.schemas import SCHEMAS
from curbside.warehouse import (
    ANALYTICS,
    EXTERNAL,
    HARMONIZED,
    LAYERS,
    RAW_POS,
    Warehouse,
)

FLAT_VIEW = "pos_flattened"
PROVIDER_TABLES = ("history_day", "postal_codes")
PREVIEW_ROWS = 100

_FLAT_VIEW_INPUTS = (
    "order_detail",
    "order_header",
    "truck",
    "franchise",
    "truck_location",
    "menu",
)
# Join the two fact tables first to keep the dimension string columns out of the shuffle.
_FLAT_VIEW_DEFINITION = """
SELECT /*+ MERGE(order_detail) */ {columns}
FROM {raw}.order_detail
JOIN (SELECT *, CAST(order_ts AS date) AS order_ts_date FROM {raw}.order_header) USING (order_id)
JOIN (SELECT location_id FROM {raw}.truck_location) USING (location_id)
JOIN {raw}.truck USING (truck_id)
JOIN (
    SELECT franchise_id, first_name AS franchisee_first_name, last_name AS franchisee_last_name
    FROM {raw}.franchise
) USING (franchise_id)
JOIN {raw}.menu USING (menu_item_id)
"""


def set_up_catalog(warehouse: Warehouse) -> None:
    """Create any missing namespaces and register both unit conversion UDFs in ``analytics``."""
    warehouse.create_namespaces(*LAYERS)
    register_conversions(warehouse.spark, warehouse.namespace(ANALYTICS))


def register_export_tables(
    warehouse: Warehouse, layer: str, export: Export, tables: Sequence[str]
) -> None:
    """Register an export's ``tables`` in ``layer``. They are read in place and never written."""
    warehouse.create_namespaces(layer)
    for name in tables:
        warehouse.attach(layer, name, export.path(name), SCHEMAS[name])


def create_flat_view(warehouse: Warehouse) -> None:
    """Create or replace the ``harmonized.pos_flattened`` view over the raw tables."""
    warehouse.create_namespaces(HARMONIZED)
    raw_namespace = warehouse.namespace(RAW_POS)
    view_sql = _FLAT_VIEW_DEFINITION.format(columns=FLAT_COLUMNS_SQL, raw=raw_namespace)
    warehouse.publish_view(HARMONIZED, FLAT_VIEW, view_sql)


def pos_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read the flattened view, using an export's files as the raw tables."""
    with Warehouse.trial(spark) as warehouse:
        register_export_tables(
            warehouse, RAW_POS, Export(spark, data_dir), _FLAT_VIEW_INPUTS
        )
        create_flat_view(warehouse)
        return warehouse.from_catalog(HARMONIZED, FLAT_VIEW)


def weather_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the weather provider's postal codes to verify that its data is registered."""
    with Warehouse.trial(spark) as warehouse:
        register_export_tables(
            warehouse, EXTERNAL, Export(spark, data_dir), ["postal_codes"]
        )
        return warehouse.from_catalog(EXTERNAL, "postal_codes").limit(PREVIEW_ROWS)


FLAT_VIEW_SQL = f"SELECT {FLAT_COLUMNS_SQL} FROM ({JOINED_ROWS_SQL})"
