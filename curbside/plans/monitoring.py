"""Monitoring reports on completed, running and scheduled tasks, built from the task run history.

A graph is the set of runs that share a ``root_run_id``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import (
    duration_seconds,
    timestamp_ntz_lit,
    whole_seconds_between,
)
from curbside.functions.exact import sum_counts
from curbside.operators.graphs import find_root_paths
from curbside.operators.joins import join_aggregate
from curbside.operators.ranking import exact_median
from curbside.sources.export import Export

# Snapshot time of the exported logs. For a live log, pass the current time as ``now`` instead.
EXPORTED_AT = datetime(2023, 1, 1)
REPORT_ROW_LIMIT = 100
GRACE_PERIOD = timedelta(minutes=5)
# Terminal run states, in order of precedence. A graph takes the first one found among its runs.
FINAL_STATES = ("FAILED", "CANCELLED", "SUCCEEDED", "SKIPPED")


def get_recent_runs(
    runs: DataFrame, now: datetime, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the latest runs scheduled since 24 hours before ``now``, including future runs."""
    return (
        runs.filter(
            F.col("scheduled_time") >= timestamp_ntz_lit(now - timedelta(days=1))
        )
        .orderBy(F.desc("scheduled_time"), F.desc("run_id"))
        .limit(limit)
    )


def get_scheduled_runs(runs: DataFrame, now: datetime) -> DataFrame:
    """Return scheduled runs; ``next_run`` is the seconds until each is due, negative if overdue."""
    seconds_until_due = whole_seconds_between(
        timestamp_ntz_lit(now), F.col("scheduled_time")
    )
    return (
        runs.filter("state = 'SCHEDULED'")
        .orderBy(F.desc_nulls_first("completed_at"), "run_id")
        .select(
            "run_id",
            seconds_until_due.alias("next_run"),
            "scheduled_time",
            "task_name",
            "state",
        )
    )


def find_stalled_runs(
    runs: DataFrame, now: datetime, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Find runs at least ``grace_period`` late to start (``overdue``) or to finish (``stuck``).

    A run is expected to finish within the duration of its task's longest successful run.
    """
    max_durations = (
        runs.filter("state = 'SUCCEEDED' AND completed_at >= started_at")
        .groupBy("task_name")
        .agg(F.expr("max(completed_at - started_at) AS longest"))
    )
    expected_at_sql = """
        IF(state = 'SCHEDULED', scheduled_time,
           coalesce(started_at, scheduled_time) + coalesce(longest, INTERVAL 0 SECOND))"""
    return (
        join_aggregate(
            runs.filter("state IN ('SCHEDULED', 'EXECUTING')"),
            max_durations,
            "task_name",
            how="left",
        )
        .selectExpr(
            "run_id",
            "task_name",
            "IF(state = 'SCHEDULED', 'overdue', 'stuck') AS problem",
            f"{expected_at_sql} AS expected_at",
        )
        .filter(F.col("expected_at") <= timestamp_ntz_lit(now - grace_period))
        .withColumn(
            "late_seconds",
            whole_seconds_between(F.col("expected_at"), timestamp_ntz_lit(now)),
        )
    )


def get_active_graphs(runs: DataFrame) -> DataFrame:
    """Return graphs with an unfinished run. A graph is EXECUTING once any run has started."""
    return (
        _summarize_graphs(runs)
        .filter("open_runs > 0")
        .withColumn("state", F.expr("nvl2(started_at, 'EXECUTING', 'SCHEDULED')"))
        .drop("completed_at")
    )


def get_finished_graphs(runs: DataFrame) -> DataFrame:
    """Return graphs whose runs have all finished, with each graph's final state."""
    return _summarize_graphs(runs).filter("open_runs = 0").drop("open_runs")


def _summarize_graphs(runs: DataFrame) -> DataFrame:
    final_states = F.lit(list(FINAL_STATES))
    state_rank = F.nullifzero(F.array_position(final_states, F.col("state"))).cast(
        "int"
    )
    return (
        runs.groupBy("root_run_id")
        .agg(
            F.expr("max(IF(run_id = root_run_id, task_name, NULL)) AS root_task_name"),
            F.element_at(final_states, F.min(state_rank)).alias("state"),
            F.min("scheduled_time").alias("scheduled_time"),
            F.min("started_at").alias("started_at"),
            F.max("completed_at").alias("completed_at"),
            F.count("*").alias("run_count"),
            F.count_if(state_rank.isNull()).alias("open_runs"),
        )
        .orderBy("scheduled_time", "root_run_id")
    )


def compute_daily_health(runs: DataFrame, statements: DataFrame) -> DataFrame:
    """Aggregate run outcomes, successful run durations and statement metrics per task and day."""
    group_keys = ["task_name", "date"]
    run_durations = runs.select(
        "run_id",
        "task_name",
        "state",
        F.col("scheduled_time").cast("date").alias("date"),
        F.when(F.col("state") == "SUCCEEDED", _run_seconds()).alias("seconds"),
    )
    statement_metrics = statements.groupBy("run_id").agg(
        F.count("*").alias("statement_count"),
        F.sum("bytes_scanned").alias("bytes_scanned"),
    )
    outcome_columns = {
        state.lower(): state for state in ("SUCCEEDED", "FAILED", "SKIPPED")
    }
    return (
        run_durations.join(statement_metrics, "run_id", "left")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("run_count"),
            *(
                F.count_if(F.col("state") == state).alias(name)
                for name, state in outcome_columns.items()
            ),
            F.max("seconds").cast("double").alias("max_seconds"),
            sum_counts("statement_count").alias("statement_count"),
            sum_counts("bytes_scanned").alias("bytes_scanned"),
        )
        .join(
            exact_median(run_durations, group_keys, "seconds", "median_seconds"),
            group_keys,
            "left",
        )
        .select(
            *group_keys,
            "run_count",
            *outcome_columns,
            "median_seconds",
            "max_seconds",
            "statement_count",
            "bytes_scanned",
        )
    )


def build_run_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's earliest known ancestor, with the depth and total run time of that path.

    The lineage columns are null for a run whose ancestors form a cycle.
    """
    run_seconds = F.zeroifnull(_run_seconds()).cast("decimal(28,6)")
    root_paths = find_root_paths(
        runs.select("run_id", "parent_run_id", run_seconds)
    ).selectExpr(
        "node AS run_id",
        "top AS top_run_id",
        "depth",
        "beyond IS NOT NULL AS parent_lost",
        "CAST(weight AS double) AS path_seconds",
    )
    return runs.select("run_id").join(root_paths, "run_id", "left")


def _run_seconds() -> Column:
    return duration_seconds("started_at", "completed_at")


def runs_last_day(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the 100 latest task runs scheduled since 24 hours before ``now``."""
    return get_recent_runs(Export(spark, data_dir).table("task_history"), now)


def runs_scheduled(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return scheduled task runs, with the seconds remaining until each starts."""
    return get_scheduled_runs(Export(spark, data_dir).table("task_history"), now)


def runs_stalled(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return task runs that are overdue or have exceeded their task's longest successful run."""
    return find_stalled_runs(Export(spark, data_dir).table("task_history"), now)


def run_graphs_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task run graphs that are scheduled or in progress."""
    return get_active_graphs(Export(spark, data_dir).table("task_history"))


def run_graphs_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished task run graphs with their final state."""
    return get_finished_graphs(Export(spark, data_dir).table("task_history"))


def task_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run outcomes, durations and bytes scanned per task and day."""
    export = Export(spark, data_dir)
    return compute_daily_health(
        export.table("task_history"), export.table("query_history")
    )


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each task run back through its upstream runs."""
    return build_run_lineage(Export(spark, data_dir).table("task_history"))


NOW_SQL = f"TIMESTAMP '{EXPORTED_AT}'"

RECENT_RUNS_SQL = f"""
SELECT * FROM task_history WHERE scheduled_time >= {NOW_SQL} - INTERVAL 24 HOUR
ORDER BY scheduled_time DESC, run_id DESC LIMIT {REPORT_ROW_LIMIT}
"""

SCHEDULED_RUNS_SQL = f"""
SELECT run_id, date_sub('second', {NOW_SQL}, scheduled_time) AS next_run, scheduled_time,
       task_name, state
FROM task_history WHERE state = 'SCHEDULED' ORDER BY completed_at DESC NULLS FIRST, run_id
"""

STALLED_RUNS_SQL = f"""
WITH open AS (
    SELECT run_id, task_name, IF(state = 'SCHEDULED', 'overdue', 'stuck') AS problem,
           IF(state = 'SCHEDULED', scheduled_time, coalesce(started_at, scheduled_time) + coalesce(
               (SELECT max(s.completed_at - s.started_at) FROM task_history s
                WHERE s.task_name = r.task_name AND s.state = 'SUCCEEDED'
                  AND s.completed_at >= s.started_at), INTERVAL 0 SECOND)) AS expected_at
    FROM task_history r WHERE state IN ('SCHEDULED', 'EXECUTING'))
SELECT *, date_sub('second', expected_at, {NOW_SQL}) AS late_seconds
FROM open WHERE late_seconds >= {GRACE_PERIOD.total_seconds()}
"""

_GRAPHS_SQL = f"""
SELECT root_run_id, max(task_name) FILTER (run_id = root_run_id) AS root_task_name,
       list(state) AS states, min(scheduled_time) AS scheduled_time, min(started_at) AS started_at,
       max(completed_at) AS completed_at, count(*) AS run_count,
       count(*) - count(*) FILTER (state IN {FINAL_STATES}) AS open_runs
FROM task_history GROUP BY root_run_id
"""

ACTIVE_GRAPHS_SQL = f"""
SELECT root_run_id, root_task_name, IF(started_at IS NULL, 'SCHEDULED', 'EXECUTING') AS state,
       scheduled_time, started_at, run_count, open_runs
FROM ({_GRAPHS_SQL}) WHERE open_runs > 0 ORDER BY scheduled_time, root_run_id
"""

FINISHED_GRAPHS_SQL = f"""
SELECT root_run_id, root_task_name,
       CASE WHEN list_contains(states, 'FAILED') THEN 'FAILED'
            WHEN list_contains(states, 'CANCELLED') THEN 'CANCELLED'
            WHEN list_contains(states, 'SUCCEEDED') THEN 'SUCCEEDED' ELSE 'SKIPPED' END AS state,
       scheduled_time, started_at, completed_at, run_count
FROM ({_GRAPHS_SQL}) WHERE open_runs = 0 ORDER BY scheduled_time, root_run_id
"""

_TIMED_RUNS_SQL = """
SELECT *, IF(completed_at >= started_at, epoch_us(completed_at) - epoch_us(started_at), NULL) / 1e6
          AS seconds
FROM task_history
"""

DAILY_HEALTH_SQL = f"""
SELECT task_name, scheduled_time::DATE AS date, count(*) AS run_count,
       count(*) FILTER (state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (state = 'FAILED') AS failed,
       count(*) FILTER (state = 'SKIPPED') AS skipped,
       median(seconds) FILTER (state = 'SUCCEEDED') AS median_seconds,
       max(seconds) FILTER (state = 'SUCCEEDED') AS max_seconds,
       coalesce(sum(statements), 0)::BIGINT AS statement_count,
       coalesce(sum(bytes), 0)::BIGINT AS bytes_scanned
FROM ({_TIMED_RUNS_SQL})
LEFT JOIN (SELECT run_id, count(*) AS statements, sum(bytes_scanned) AS bytes
           FROM query_history GROUP BY ALL) USING (run_id)
GROUP BY ALL
"""

LINEAGE_SQL = f"""
WITH RECURSIVE runs AS ({_TIMED_RUNS_SQL}),
walk AS (
    SELECT run_id, [run_id] AS path, parent_run_id AS beyond, coalesce(seconds, 0) AS total
    FROM runs
    UNION ALL
    SELECT w.run_id, list_append(path, r.run_id), r.parent_run_id, total + coalesce(r.seconds, 0)
    FROM walk w JOIN runs r ON r.run_id = w.beyond WHERE NOT list_contains(path, r.run_id))
SELECT * FROM (SELECT run_id FROM runs) LEFT JOIN (
    SELECT run_id, path[-1] AS top_run_id, (len(path) - 1)::INTEGER AS depth,
           beyond IS NOT NULL AS parent_lost, total AS path_seconds
    FROM walk WHERE NOT EXISTS (FROM runs r WHERE r.run_id = walk.beyond)) USING (run_id)
"""
