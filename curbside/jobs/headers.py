"""Maintain the ``current_orders`` table: one header per order, upserted by ``order_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.operators.latest import latest
from curbside.operators.merge import INSERT, UPDATE, MergeRule
from curbside.sources.export import Export
from curbside.sources.replay import build_yearly_load_predicates
from curbside.sources.schemas import INT, SCHEMAS, TEXT, columns
from curbside.tables.keyed import KeyedTable, TableSpec
from curbside.tables.table import BatchId
from curbside.warehouse import HARMONIZED, Warehouse

HEADERS_LAYOUT = TableSpec(
    schema=StructType(
        [*SCHEMAS["order_header"], *columns(times_written=INT, last_action=TEXT)]
    ),
    keys=("order_id",),
    cluster_by=("landed_at", "order_id"),
)

_COUNT_WRITES = MergeRule(
    update={"times_written": "stored.times_written + 1", "last_action": f"'{UPDATE}'"}
)


def upsert_headers(table: KeyedTable, headers_df: DataFrame, batch_id: BatchId) -> None:
    """Upsert the latest row per order in ``headers_df``, always overwriting any existing row."""
    insert_values = {"times_written": F.lit(1), "last_action": F.lit(INSERT)}
    table.merge(
        latest(headers_df, "order_id").withColumns(insert_values),
        _COUNT_WRITES,
        batch_id,
    )


def backfill_headers(table: KeyedTable, headers_df: DataFrame) -> None:
    """Upsert ``headers_df`` in one batch per ``landed_at`` year. Reruns skip completed years."""
    for year, predicate in build_yearly_load_predicates(headers_df).items():
        upsert_headers(
            table, headers_df.filter(predicate), BatchId("yearly_backfill", year)
        )


def order_header_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current orders table from an export and return its rows."""
    table = Warehouse.scratch(spark).keyed_table(
        HARMONIZED, "current_orders", HEADERS_LAYOUT
    )
    backfill_headers(table, Export(spark, data_dir).table("order_header"))
    return table.read()


CURRENT_ORDERS_SQL = """
SELECT *, (count(DISTINCT year(landed_at)) OVER (PARTITION BY order_id))::INTEGER AS times_written,
       IF(times_written = 1, 'insert', 'update') AS last_action
FROM order_header
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
"""
