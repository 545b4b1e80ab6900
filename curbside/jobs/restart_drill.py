"""Recovery drill: inject failures around the pipeline's commits and audit the resulting tables."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.exact import sum_counts
from curbside.jobs.chain import Pipeline
from curbside.operators.joins import join_nulls_equal
from curbside.operators.merge import CHANGE_TYPE, INSERT, UPDATE
from curbside.plans.city_days import line_city_day_columns
from curbside.plans.orders import CURRENT_LINES_SQL, ORDER_CHANGES_SQL
from curbside.plans.weather import CITY_DAY_KEYS
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.tables.keyed import KeyedTable
from curbside.tables.versions import Version, VersionLog

_JOB_OF_TABLE = {"orders": Pipeline.update_orders, "metrics": Pipeline.update_metrics}
_AUDIT_COUNTS = ("stored_lines", "logged_inserts", "logged_updates")


class InjectedFailure(Exception):
    """Raised by a drill to fail a job at a chosen point."""


class _FaultInjectingLog(VersionLog):
    """Version log that fails just after the commit if ``visible``, otherwise just before it."""

    def __init__(self, version_log: VersionLog, visible: bool):
        super().__init__(version_log.spark, version_log.root)
        self._visible = visible
        self.has_stopped = False

    def publish(
        self, staging_dir: str, number: int, metadata: dict[str, Any]
    ) -> Version:
        if self._visible:
            super().publish(staging_dir, number, metadata)
        self.has_stopped = True
        raise InjectedFailure(
            f"the drill stopped the write of version {number} of {self.root}"
        )


def inject_failure(pipeline: Pipeline, table_name: str, visible: bool) -> bool:
    """Run the job that writes ``table_name`` and fail it before its changes are marked consumed.

    ``visible`` controls whether the write is committed first. Returns False if the job had nothing
    to write and therefore completed normally.
    """
    target: KeyedTable = getattr(pipeline, table_name)
    failing_log = _FaultInjectingLog(target.log, visible)
    try:
        _JOB_OF_TABLE[table_name](
            replace(pipeline, **{table_name: KeyedTable(failing_log, target.layout)})
        )
    except StreamingQueryException:
        if not failing_log.has_stopped:
            raise
    return failing_log.has_stopped


def run_with_failures(pipeline: Pipeline) -> None:
    """Fail each job once before and once after its commit, then run it to completion."""
    for table_name, job in _JOB_OF_TABLE.items():
        inject_failure(pipeline, table_name, visible=False)
        inject_failure(pipeline, table_name, visible=True)
        job(pipeline)


def audit_pipeline(pipeline: Pipeline) -> DataFrame:
    """Return each metrics row with counts of its stored lines and their logged inserts and updates.

    If every change was applied exactly once, each stored line has exactly one insert.
    """
    # Window partitions are small, as each run logs a line once. The ordering matches the join's sort.
    line_window = Window.partitionBy("order_detail_id").orderBy("order_detail_id")
    changes_df = pipeline.orders.changes().select(
        "order_detail_id",
        (F.col(CHANGE_TYPE) == INSERT).cast("int").alias("inserts"),
        (F.col(CHANGE_TYPE) == UPDATE).cast("int").alias("updates"),
        F.row_number().over(line_window).alias("entry"),
    )
    line_count = F.expr("count_if(entry = 1 OR entry IS NULL)")
    counts_df = (
        pipeline.orders.read(by_key=True)
        .join(changes_df.hint("merge"), "order_detail_id", "left")
        .groupBy(*line_city_day_columns())
        .agg(line_count, sum_counts("inserts"), sum_counts("updates"))
        .toDF(*CITY_DAY_KEYS, *_AUDIT_COUNTS)
    )
    sales_df = pipeline.metrics.read().select(*CITY_DAY_KEYS, "daily_sales")
    return join_nulls_equal(sales_df, counts_df, CITY_DAY_KEYS, "left").fillna(
        0, _AUDIT_COUNTS
    )


def chain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the pipeline after a clean bulk load and an incremental load with four failures."""
    replay = Replay.in_two(Export(spark, data_dir))
    pipeline = Pipeline.open(replay)
    loads = replay.loads()
    next(loads)
    pipeline.update_orders()
    pipeline.update_metrics()
    next(loads)
    run_with_failures(pipeline)
    return audit_pipeline(pipeline)


PIPELINE_AUDIT_SQL = f"""
SELECT order_ts_date AS date, primary_city AS city_name, country AS country_desc,
       coalesce(sum(price), 0)::DECIMAL(38,2) AS daily_sales, count(*) AS stored_lines,
       sum(inserts)::BIGINT AS logged_inserts, sum(updates)::BIGINT AS logged_updates
FROM ({CURRENT_LINES_SQL})
JOIN (SELECT order_detail_id, count_if(change_type = 'insert') AS inserts,
             count_if(change_type = 'update') AS updates
      FROM ({ORDER_CHANGES_SQL}) GROUP BY ALL) USING (order_detail_id)
GROUP BY ALL
"""
