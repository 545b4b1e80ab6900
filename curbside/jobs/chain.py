"""Two-job pipeline: apply flattened view changes to orders, then order changes to city metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import ntz_to_utc_timestamp
from curbside.jobs.ledger import TaskHistory
from curbside.jobs.metrics import (
    TotalsStrategy,
    open_metrics_table,
    find_restatements,
    update_metrics,
)
from curbside.jobs.orders import open_orders_table, update_orders
from curbside.jobs.outcome import BeginCallback, JobResult, unannounced
from curbside.jobs.rework import Revisions, reprocess_orders, reprocess_weather
from curbside.plans.city_days import (
    CITY_SALES_SQL,
    PENDING_ONLY_SALES_SQL,
    SALES_BY_RUN_SQL,
)
from curbside.plans.orders import ROWS_BY_RUN_SQL
from curbside.plans.weather import WEATHER_DAILY_SQL
from curbside.sources.export import Export, DimensionTables, WeatherTables
from curbside.sources.replay import CUTOVER_SQL, Replay
from curbside.sources.site import Environment
from curbside.streaming.view_changes import ViewChanges
from curbside.tables.keyed import AUDIT_COLUMN, KeyedTable

ORDERS_TASK = "orders_update_task"
METRICS_TASK = "daily_city_metrics_update_task"


@dataclass(frozen=True)
class Pipeline:
    """Inputs and target tables for both jobs. Progress is persisted, so the object is stateless."""

    changes: ViewChanges
    weather: WeatherTables
    totals: TotalsStrategy
    orders: KeyedTable
    metrics: KeyedTable
    ledger: TaskHistory
    order_revisions: Revisions
    city_revisions: Revisions

    @classmethod
    def open(
        cls, env: Environment, totals: TotalsStrategy = TotalsStrategy.RECOMPUTE
    ) -> Pipeline:
        """Open the pipeline for ``env`` with its current dimensions, creating missing tables."""
        warehouse = env.warehouse
        # Capture revisions before reading dimensions, so the next run picks up any load in between.
        revisions = Revisions.of_orders(warehouse), Revisions.of_cities(warehouse)
        return cls(
            ViewChanges.open(warehouse, DimensionTables.read(env.table)),
            WeatherTables.read(env.table),
            totals,
            open_orders_table(warehouse),
            open_metrics_table(warehouse),
            TaskHistory(warehouse),
            *revisions,
        )

    def update_orders(self, on_begin: BeginCallback = unannounced) -> JobResult:
        """Apply new order rows, then dimension corrections and load rollbacks."""
        result = update_orders(self.changes, self.orders, on_begin)
        result.add(
            *reprocess_orders(self.order_revisions, self.changes, self.orders, on_begin)
        )
        return result

    def update_metrics(self, on_begin: BeginCallback = unannounced) -> JobResult:
        """Apply order line changes, then corrections to the city dimension."""
        result = update_metrics(
            self.orders, self.metrics, self.weather, self.totals, on_begin
        )
        result.add(
            *reprocess_weather(
                self.city_revisions, self.weather, self.metrics, on_begin
            )
        )
        return result

    def run(self) -> list[JobResult]:
        """Run both jobs on their pending changes and record the runs in the task history."""
        tasks = {ORDERS_TASK: self.update_orders, METRICS_TASK: self.update_metrics}
        return self.ledger.run_in_order(tasks)


def replay_pipeline(
    replay: Replay, totals: TotalsStrategy = TotalsStrategy.RECOMPUTE
) -> Pipeline:
    """Run both jobs after each load of ``replay``."""
    pipeline = Pipeline.open(replay, totals)
    for _ in replay.loads():
        pipeline.update_orders()
        pipeline.update_metrics()
    return pipeline


def daily_city_metrics_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics after the bulk and incremental loads, totaling pending changes only."""
    replay = Replay.in_two(Export(spark, data_dir))
    return replay_pipeline(replay, TotalsStrategy.PENDING_ONLY).metrics.read()


def daily_city_metrics_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics after one load per year, fully recomputing each affected city-day."""
    return replay_pipeline(Replay.by_year(Export(spark, data_dir))).metrics.read()


def daily_city_metrics_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics after the bulk and incremental loads, adjusted from the change log alone."""
    replay = Replay.in_two(Export(spark, data_dir))
    return (
        replay_pipeline(replay, TotalsStrategy.ADJUST).metrics.read().drop(AUDIT_COLUMN)
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-days published after the bulk load whose sales the incremental load changed."""
    return find_restatements(
        replay_pipeline(Replay.in_two(Export(spark, data_dir))).metrics
    )


def task_chain_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task history for three executions: bulk load, incremental load and no new data."""
    replay = Replay.in_two(Export(spark, data_dir))
    pipeline = Pipeline.open(replay, TotalsStrategy.PENDING_ONLY)
    for _ in replay.loads():
        pipeline.run()
    pipeline.run()
    return pipeline.ledger.read().select(
        F.col("batch_id").cast("int").alias("execution"),
        "task_name",
        "state",
        "rows_in",
        "rows_out",
        # Skipped tasks have no start time; fall back to the completion time for a zero duration.
        F.coalesce(
            ntz_to_utc_timestamp("started_at"), ntz_to_utc_timestamp("completed_at")
        ).alias("started_at"),
        ntz_to_utc_timestamp("completed_at").alias("completed_at"),
    )


PENDING_ONLY_METRICS_SQL = f"""
SELECT * FROM ({PENDING_ONLY_SALES_SQL})
LEFT JOIN ({WEATHER_DAILY_SQL}) USING (date, city_name, country_desc)
"""

PIPELINE_TASK_HISTORY_SQL = f"""
WITH work AS (
    SELECT run_number AS execution, '{ORDERS_TASK}' AS task_name, count(*) AS rows_in,
           count(DISTINCT order_detail_id) AS rows_out
    FROM ({ROWS_BY_RUN_SQL}) GROUP BY ALL
    UNION ALL
    SELECT run_number, '{METRICS_TASK}', sum(changes), count(*)
    FROM ({SALES_BY_RUN_SQL}) GROUP BY ALL),
runs AS (
    SELECT execution, unnest(['{ORDERS_TASK}', '{METRICS_TASK}']) AS task_name
    FROM (VALUES (1), (2), (3)) AS executions(execution))
SELECT execution, task_name, IF(rows_in > 0, 'SUCCEEDED', 'SKIPPED') AS state,
       coalesce(rows_in, 0)::BIGINT AS rows_in, coalesce(rows_out, 0) AS rows_out
FROM runs LEFT JOIN work USING (execution, task_name)
"""

RESTATEMENTS_SQL = f"""
SELECT 2 AS run_number, p.date, p.city_name, p.country_desc, p.daily_sales AS published_sales,
       r.daily_sales AS restated_sales,
       (coalesce(r.daily_sales, 0) - p.daily_sales)::DECIMAL(38,2) AS difference
FROM (WITH order_detail AS (FROM main.order_detail WHERE landed_at < {CUTOVER_SQL}),
           order_header AS (FROM main.order_header WHERE landed_at < {CUTOVER_SQL})
      {CITY_SALES_SQL}) p
LEFT JOIN ({CITY_SALES_SQL}) r
  ON r.date IS NOT DISTINCT FROM p.date AND r.city_name IS NOT DISTINCT FROM p.city_name
 AND r.country_desc IS NOT DISTINCT FROM p.country_desc
WHERE r.daily_sales IS DISTINCT FROM p.daily_sales
"""
