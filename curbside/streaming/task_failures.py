"""Monitor task failures over one-hour windows that slide every 15 minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.plans.monitoring import EXPORTED_AT
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, columns
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, replay_into, upsert_updates
from curbside.tables.keyed import KeyedTable, TableSpec
from curbside.warehouse import OPS

FAILURES_LAYOUT = TableSpec(
    columns(
        task_name=TEXT, window_start=TIMESTAMP_NTZ, run_count=BIGINT, failed=BIGINT
    ),
    keys=("task_name", "window_start"),
    cluster_by=("window_start", "task_name"),
)


def find_failure_windows(runs: DataFrame) -> DataFrame:
    """Count completed and failed runs per task for each sliding window that contains a failure.

    Works on both batch and streaming DataFrames.
    """
    return (
        runs.filter("completed_at IS NOT NULL AND state IN ('SUCCEEDED', 'FAILED')")
        .groupBy("task_name", F.window("completed_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("run_count"),
            F.expr("count_if(state = 'FAILED') AS failed"),
        )
        .filter("failed > 0")
        .selectExpr("task_name", "window.start AS window_start", "run_count", "failed")
    )


def build_failure_writer(runs: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a stream writer that upserts a window as soon as it contains a failure.

    Late-arriving runs are never dropped.
    """
    return upsert_updates(find_failure_windows(runs), table, "runs")


def live_task_failures(site: Environment) -> LiveTable:
    """Build the live table of sliding windows with task failures."""
    table = site.warehouse.keyed_table(OPS, "task_failures", FAILURES_LAYOUT)
    return LiveTable(
        build_failure_writer(site.stream("task_history"), table), table.read
    )


def stream_task_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the task history with a restart before its last day and return the failure windows."""
    last_day = EXPORTED_AT - timedelta(days=1)
    replay = Replay.in_two(
        Export(spark, data_dir), ["task_history"], "scheduled_time", last_day
    )
    return replay_into(live_task_failures, replay)


HOURLY_FAILURES_SQL = """
SELECT task_name, window_start, count(*) AS run_count, count(*) FILTER (state = 'FAILED') AS failed
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, completed_at)
                - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM task_history WHERE completed_at IS NOT NULL AND state IN ('SUCCEEDED', 'FAILED'))
GROUP BY ALL HAVING failed > 0
"""
