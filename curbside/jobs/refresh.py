"""End-to-end refresh from staged files to daily city metrics; the entry point for schedulers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbside.jobs.catalog import (
    PROVIDER_TABLES,
    register_export_tables,
    create_flat_view,
    set_up_catalog,
)
from curbside.jobs.chain import Pipeline
from curbside.jobs.ledger import TASK_HISTORY, TaskHistory
from curbside.jobs.metrics import METRICS, METRICS_LAYOUT, TotalsStrategy
from curbside.jobs.orders import ORDERS, ORDERS_LAYOUT
from curbside.jobs.outcome import JobResult
from curbside.jobs.raw_tables import (
    ALL_RAW_TABLES,
    BULK_YEARS,
    INCREMENT_YEARS,
    MASTER_DATA_UPDATES,
    RAW_TABLES,
    YEARLY_RAW_TABLES,
    RawTable,
    load_raw_tables,
    create_temp_stage,
)
from curbside.jobs.rework import apply_master_data_updates
from curbside.plans.city_days import CITY_METRICS_SQL
from curbside.plans.raw_quality import require_valid_foreign_keys
from curbside.session import run_concurrently
from curbside.sources.export import Export
from curbside.sources.stage import Stage
from curbside.warehouse import ANALYTICS, EXTERNAL, HARMONIZED, Warehouse


@dataclass(frozen=True)
class Deployment:
    """A warehouse and the directory containing the weather provider's shared tables.

    If ``max_broken_share`` is set, a refresh fails after loading when a larger fraction of raw rows
    have a null or orphaned foreign key. The load can then be rolled back before it affects results.
    """

    warehouse: Warehouse
    provider: Export
    totals: TotalsStrategy = TotalsStrategy.RECOMPUTE
    max_broken_share: float | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw table or a provider table."""
        if name in PROVIDER_TABLES:
            return self.provider.table(name)
        return RAW_TABLES[name].read(self.warehouse)

    def stream(self, name: str) -> DataFrame:
        """Read a raw table, a provider table or the task history as a file stream."""
        if name in PROVIDER_TABLES:
            return self.provider.stream(name)
        if name == TASK_HISTORY:
            return TaskHistory(self.warehouse).table.stream()
        return RAW_TABLES[name].stored(self.warehouse).stream()

    def chain(self) -> Pipeline:
        """Open the pipeline over the current raw tables, which must already be loaded."""
        return Pipeline.open(self, self.totals)

    def load(
        self, stage: Stage, years: Sequence[int] | None = None, name: str | None = None
    ) -> dict[str, int]:
        """Load new staged files, update the dimensions and return the row count added per table."""
        has_updates = bool(
            stage.locate(self.warehouse.spark, [MASTER_DATA_UPDATES.folder])
        )
        tables = (
            (*ALL_RAW_TABLES, MASTER_DATA_UPDATES) if has_updates else ALL_RAW_TABLES
        )
        rows_added = load_raw_tables(self.warehouse, stage, years, tables, name)
        if has_updates:
            apply_master_data_updates(
                self.warehouse, MASTER_DATA_UPDATES.stored(self.warehouse)
            )
        dimensions = [table for table in ALL_RAW_TABLES if table.entry_id]
        run_concurrently(
            self.warehouse.spark,
            lambda table: table.store_edition(self.warehouse),
            dimensions,
        )
        return rows_added

    def refresh(
        self, stage: Stage, years: Sequence[int] | None = None, name: str | None = None
    ) -> list[JobResult]:
        """Run :meth:`load`, then propagate new orders and dimension updates to the metrics.

        Missing objects are created as needed. Rerunning without new data changes nothing.
        """
        set_up_catalog(self.warehouse)
        self.load(stage, years, name)
        if self.max_broken_share is not None:
            require_valid_foreign_keys(self.table, self.max_broken_share)
        self._publish_inputs()
        return self._run_chain()

    def withdraw(self, name: str) -> list[JobResult]:
        """Roll back the order rows of load ``name`` from the raw and downstream tables.

        Its files are then treated as not loaded. Rollbacks do not propagate to live tables.
        """
        set_up_catalog(self.warehouse)
        for table in YEARLY_RAW_TABLES:
            table.stored(self.warehouse).withdraw(name)
        self._publish_raw(YEARLY_RAW_TABLES)
        return self._run_chain()

    def publish(self) -> None:
        """Register all tables, views and functions in the catalog without running any job."""
        set_up_catalog(self.warehouse)
        self._publish_raw(ALL_RAW_TABLES)
        self._publish_inputs()
        self._publish_results()

    def _run_chain(self) -> list[JobResult]:
        results = self.chain().run()
        self._publish_results()
        return results

    def _publish_raw(self, tables: Sequence[RawTable]) -> None:
        run_concurrently(
            self.warehouse.spark, lambda table: table.publish(self.warehouse), tables
        )

    def _publish_inputs(self) -> None:
        register_export_tables(self.warehouse, EXTERNAL, self.provider, PROVIDER_TABLES)
        create_flat_view(self.warehouse)

    def _publish_results(self) -> None:
        self.warehouse.publish_keyed_table(HARMONIZED, ORDERS, ORDERS_LAYOUT)
        self.warehouse.publish_keyed_table(ANALYTICS, METRICS, METRICS_LAYOUT)
        TaskHistory(self.warehouse).publish()


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse with the bulk and incremental loads, and return its metrics."""
    export = Export(spark, data_dir)
    with Warehouse.trial(spark) as warehouse:
        deployment = Deployment(warehouse, export)
        stage = create_temp_stage(export)
        for years in (BULK_YEARS, INCREMENT_YEARS):
            deployment.refresh(stage, years)
        return deployment.chain().metrics.read()


_LOADED_SQL = f"year(landed_at) IN {BULK_YEARS + INCREMENT_YEARS}"

LOADED_YEARS_METRICS_SQL = f"""
WITH order_detail AS (SELECT * FROM main.order_detail WHERE {_LOADED_SQL}),
     order_header AS (SELECT * FROM main.order_header WHERE {_LOADED_SQL})
{CITY_METRICS_SQL}
"""
