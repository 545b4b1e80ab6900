"""Load the raw tables from a stage."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import __version__
from curbside.functions.exact import sum_counts, sum_money
from curbside.operators.columns import quoted
from curbside.session import run_concurrently, create_scratch_dir
from curbside.sources.export import Export
from curbside.sources.schemas import DIMENSION_KEYS, SCHEMAS
from curbside.sources.stage import Stage, copy_into
from curbside.tables.table import BatchId, Table
from curbside.warehouse import HARMONIZED, RAW_CUSTOMER, RAW_POS, Warehouse

log = logging.getLogger(__name__)

BULK_YEARS = (2019, 2020, 2021)
INCREMENT_YEARS = (2022,)


@dataclass(frozen=True)
class RawTable:
    """A raw table staged at ``<area>/<name>``, with ``year=YYYY`` partitions if ``by_year``.

    Dimension tables are keyed by ``entry_id``. A later load of a key supersedes earlier ones.
    """

    name: str
    area: str = "pos"
    layer: str = RAW_POS
    by_year: bool = False
    entry_id: str | None = None

    @property
    def folder(self) -> str:
        return f"{self.area}/{self.name}"

    def folders(self, years: Sequence[int] | None) -> list[str]:
        if not self.by_year or years is None:
            return [self.folder]
        return [f"{self.folder}/year={year}" for year in years]

    def stored(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the loaded rows, excluding superseded dimension records."""
        table = self.stored(warehouse)
        snapshot = warehouse.table(HARMONIZED, self.name)
        if not self.entry_id:
            return table.read()
        version = snapshot.applied(BatchId("loads", table.version().number))
        return (
            snapshot.read(version.number)
            if version
            else table.read_latest(self.entry_id)
        )

    def store_edition(self, warehouse: Warehouse) -> None:
        """Materialize a snapshot of an updated dimension so jobs don't have to recompute it."""
        table = self.stored(warehouse)
        snapshot = warehouse.table(HARMONIZED, self.name)
        batch_id = BatchId("loads", table.version().number)
        if batch_id.number > 1 and not snapshot.applied(batch_id):
            snapshot.replace(
                table.read_latest(self.entry_id, batch_id.number), batch_id
            )
            self.publish(warehouse)

    def publish(self, warehouse: Warehouse) -> None:
        """Register the result of :meth:`read` in the catalog, tagged with a JSON comment."""
        tag = json.dumps(
            {"loaded_by": f"curbside {__version__}", "source": self.folder}
        )
        warehouse.publish_table(self.layer, self.name, self.entry_id, tag)


RAW_TABLES = {
    table.name: table
    for table in (
        RawTable("order_detail", by_year=True),
        RawTable("order_header", by_year=True),
        *(RawTable(name, entry_id=key) for name, key in DIMENSION_KEYS.items()),
        RawTable("customer_loyalty", area="customer", layer=RAW_CUSTOMER),
    )
}
ALL_RAW_TABLES = tuple(RAW_TABLES.values())
YEARLY_RAW_TABLES = tuple(table for table in ALL_RAW_TABLES if table.by_year)
MASTER_DATA_UPDATES = RawTable("list_update", by_year=True)

# The key and amount columns used for each order table's control totals.
_CONTROL_COLUMNS = {
    "order_detail": ("order_detail_id", "price"),
    "order_header": ("order_id", "order_total"),
}


def stage_export(
    export: Export, stage: Stage, tables: Sequence[RawTable] = ALL_RAW_TABLES
) -> None:
    """Write an export's rows unchanged to ``stage``, in the directory layout the loader expects."""

    def stage_table(table: RawTable) -> None:
        df = export.as_stored(table.name)
        if table.by_year:
            stage.put(
                df.withColumn("year", F.year("landed_at")), table.folder, ["year"]
            )
        else:
            stage.put(df, table.folder)

    run_concurrently(export.spark, stage_table, tables)


def load_raw_tables(
    warehouse: Warehouse,
    stage: Stage,
    years: Sequence[int] | None = None,
    tables: Sequence[RawTable] = ALL_RAW_TABLES,
    name: str | None = None,
) -> dict[str, int]:
    """Load new staged files for ``years`` (default: all) and return the row count added per table.

    If ``name`` is given, the load can later be rolled back by that name.
    """
    warehouse.create_namespaces(*{table.layer for table in tables})

    def load_table(table: RawTable) -> int:
        target = table.stored(warehouse)
        rows_added = copy_into(target, stage, table.folders(years), name=name)
        # Downstream jobs need the table to exist even if no files have arrived yet.
        target.create(SCHEMAS[table.name])
        table.publish(warehouse)
        log.info(
            "%s: %d rows added, columns %s", table.name, rows_added, target.schema.names
        )
        return rows_added

    row_counts = run_concurrently(warehouse.spark, load_table, tables)
    return {table.name: count for table, count in zip(tables, row_counts)}


def profile_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct row count and column count of each raw table."""

    def profile_table(table: RawTable) -> DataFrame:
        df = warehouse.from_catalog(table.layer, table.name)
        counts_df = df.groupBy(*map(quoted, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return counts_df.agg(
            F.lit(table.layer).alias("schema_name"),
            F.lit(table.name).alias("table_name"),
            sum_counts("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return reduce(DataFrame.union, map(profile_table, ALL_RAW_TABLES))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, distinct ID count and total amount per raw order table and landing year."""

    def compute_table_totals(table_name: str) -> DataFrame:
        key_col, amount_col = _CONTROL_COLUMNS[table_name]
        return (
            warehouse.from_catalog(RAW_POS, table_name)
            .groupBy(
                F.lit(table_name).alias("table_name"),
                F.year("landed_at").alias("landed_year"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(key_col).alias("distinct_ids"),
                sum_money(amount_col).alias("amount"),
            )
        )

    return reduce(DataFrame.union, map(compute_table_totals, _CONTROL_COLUMNS))


def create_temp_stage(
    export: Export, tables: Sequence[RawTable] = ALL_RAW_TABLES
) -> Stage:
    """Create a stage in a scratch directory and populate it from ``export``."""
    stage = Stage(create_scratch_dir(export.spark, "stage"))
    stage_export(export, stage, tables)
    return stage


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load a new warehouse from an export and profile its raw tables."""
    with Warehouse.trial(spark) as warehouse:
        load_raw_tables(
            warehouse, create_temp_stage(Export(spark, data_dir)), BULK_YEARS
        )
        return profile_raw_tables(warehouse)


def raw_load_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals after running the bulk load once and the incremental load twice."""
    stage = create_temp_stage(Export(spark, data_dir), YEARLY_RAW_TABLES)
    with Warehouse.trial(spark) as warehouse:
        for years in (BULK_YEARS, INCREMENT_YEARS, INCREMENT_YEARS):
            load_raw_tables(warehouse, stage, years, YEARLY_RAW_TABLES)
        return compute_control_totals(warehouse)


RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.layer}' AS schema_name, '{table.name}' AS table_name,
           coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_rows,
           (SELECT count(*) FROM (DESCRIBE {table.name}))::INTEGER AS column_count
    FROM (SELECT *, count(*) AS copies FROM {table.name}
          WHERE {f"year(landed_at) IN {BULK_YEARS}" if table.by_year else "true"} GROUP BY ALL)
    """ for table in ALL_RAW_TABLES)

CONTROL_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, year(landed_at)::INTEGER AS landed_year, count(*) AS row_count,
           count(DISTINCT {key_col}) AS distinct_ids,
           coalesce(sum({amount_col}), 0)::DECIMAL(38,2) AS amount
    FROM {name} WHERE year(landed_at) IN {BULK_YEARS + INCREMENT_YEARS} GROUP BY ALL
    """ for name, (key_col, amount_col) in _CONTROL_COLUMNS.items())
