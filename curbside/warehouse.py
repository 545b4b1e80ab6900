"""Warehouse layers, with their storage paths and catalog names."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.files import HadoopFileSystem
from curbside.operators.columns import quoted
from curbside.session import create_scratch_dir
from curbside.tables.keyed import KeyedTable, TableSpec
from curbside.tables.table import VERSION_COLUMN, Table
from curbside.tables.versions import VersionLog

EXTERNAL = "external"
RAW_POS = "raw_pos"
RAW_CUSTOMER = "raw_customer"
HARMONIZED = "harmonized"
ANALYTICS = "analytics"
OPS = "ops"
LAYERS = (EXTERNAL, RAW_POS, RAW_CUSTOMER, HARMONIZED, ANALYTICS, OPS)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<layer>/<table>`` and registered as ``<prefix><layer>.<table>``.

    The prefix lets several warehouses, such as production and a temporary one, share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique root and prefix to avoid collisions."""
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    @classmethod
    @contextmanager
    def trial(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield a scratch warehouse and drop its namespaces on exit.

        Its files remain until the application ends, so DataFrames created in the block stay valid.
        """
        warehouse = cls.scratch(spark)
        try:
            yield warehouse
        finally:
            for layer in LAYERS:
                spark.sql(
                    f"DROP NAMESPACE IF EXISTS {warehouse.namespace(layer)} CASCADE"
                )

    @contextmanager
    def using(self, layer: str) -> Iterator[None]:
        """Temporarily make ``layer`` the current namespace for resolving unqualified names."""
        previous_namespace = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace(layer))
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_namespace)

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def log(self, layer: str, table: str) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/{layer}/{table}")

    def table(self, layer: str, table: str) -> Table:
        return Table(self.log(layer, table))

    def keyed_table(self, layer: str, table: str, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.log(layer, table), spec)

    def create_namespaces(self, *layers: str) -> None:
        """Create a namespace for each layer if it does not exist.

        Dropping a namespace deletes its location, so that is kept separate from the layer's data.
        """
        root = HadoopFileSystem(self.spark, self.root).absolute(self.root)
        for layer in layers:
            self.spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
                args={
                    "name": self.namespace(layer),
                    "folder": f"{root}/catalog/{layer}",
                },
            )

    def in_catalog(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def from_catalog(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def attach(
        self, layer: str, table: str, path: str, schema: StructType, **options: str
    ) -> None:
        """Register or refresh an external table over the Parquet files at or under ``path``."""
        qualified_name = self.name(layer, table)
        if self.in_catalog(layer, table):
            self.spark.catalog.refreshTable(qualified_name)
        else:
            location = HadoopFileSystem(self.spark, path).absolute(path)
            self.spark.catalog.createTable(
                qualified_name,
                location,
                "parquet",
                schema,
                recursiveFileLookup="true",
                **options,
            )

    def publish_table(
        self, layer: str, table: str, latest_by: str | None = None, comment: str = ""
    ) -> None:
        """Create a view over the table's appends, or refresh it for this session.

        With ``latest_by``, the view matches ``Table.read_latest``. Republish it after a rollback.
        """
        source_table = self.table(layer, table)
        files_table = f"{table}_files"
        schema = source_table.schema.add(VERSION_COLUMN, "integer")
        self.attach(
            layer,
            files_table,
            source_table.log.published,
            schema,
            pathGlobFilter="*.parquet",
        )
        source_sql = self.name(layer, files_table)
        if rolled_back := ", ".join(map(str, source_table.withdrawn())):
            source_sql += f" WHERE {VERSION_COLUMN} NOT IN ({rolled_back})"
        if latest_by:
            rank_expr = (
                f"rank() OVER (PARTITION BY {latest_by} ORDER BY {VERSION_COLUMN} DESC)"
            )
            source_sql = (
                f"(SELECT *, {rank_expr} AS _place FROM {source_sql}) WHERE _place = 1"
            )
        select_list = ", ".join(map(quoted, source_table.schema.names))
        self.publish_view(
            layer, table, f"SELECT {select_list} FROM {source_sql}", comment
        )

    def publish_keyed_table(self, layer: str, table: str, spec: TableSpec) -> None:
        """Create the ``<table>`` and ``<table>_changes`` views, or refresh them after merges."""
        source_table = self.keyed_table(layer, table, spec)
        files_table = f"{table}_files"
        schema = spec.file_schema.add("replaced_in", "integer")
        self.attach(
            layer,
            files_table,
            source_table.log.published,
            schema,
            pathGlobFilter="*.parquet",
        )
        current_sql, changes_sql = source_table.view_definitions(
            self.name(layer, files_table)
        )
        self.publish_view(layer, table, current_sql)
        self.publish_view(layer, f"{table}_changes", changes_sql)

    def publish_view(
        self, layer: str, view: str, query: str, comment: str = ""
    ) -> None:
        escaped_comment = comment.replace("\\", "\\\\").replace("'", "\\'")
        qualified_name = self.name(layer, view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} COMMENT '{escaped_comment}' AS {query}"
        )
