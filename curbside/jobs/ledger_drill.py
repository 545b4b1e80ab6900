"""Monitoring drill: inject a task failure and a crash, and snapshot the task history throughout."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import ntz_to_utc_timestamp
from curbside.jobs.chain import METRICS_TASK, ORDERS_TASK, Pipeline
from curbside.jobs.ledger import TaskHistory, TaskRun
from curbside.jobs.metrics import TotalsStrategy
from curbside.jobs.restart_drill import InjectedFailure
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.warehouse import Warehouse


class _FaultInjectingTaskHistory(TaskHistory):
    """Task history that takes a snapshot at each task start, then fails ``failing_task``.

    If ``dies`` is set, nothing is recorded after the failure, simulating a process crash.
    """

    def __init__(self, warehouse: Warehouse, failing_task: str | None, dies: bool):
        super().__init__(warehouse)
        self._victim, self._dies = failing_task, dies
        self.has_stopped = False
        self.readings: list[DataFrame] = []

    def record(self, *runs: TaskRun, **counters: int) -> None:
        if self.has_stopped and self._dies:
            return
        super().record(*runs, **counters)
        if runs[0]["state"] == "EXECUTING":
            self.readings.append(self.read())
            if runs[0]["task_name"] == self._victim:
                self.has_stopped = True
                raise InjectedFailure(f"the drill stopped {self._victim}")


def run_with_history_snapshots(
    pipeline: Pipeline, failing_task: str | None = None, dies: bool = False
) -> list[DataFrame]:
    """Run the pipeline once and return task history snapshots from each task start and the end."""
    history = _FaultInjectingTaskHistory(pipeline.ledger.warehouse, failing_task, dies)
    try:
        replace(pipeline, ledger=history).run()
    except (StreamingQueryException, InjectedFailure):
        if not history.has_stopped:
            raise
    return [*history.readings, history.read()]


def chain_live_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task history snapshots across successful, failed, crashed and recovery runs."""
    replay = Replay.in_two(Export(spark, data_dir))
    pipeline = Pipeline.open(replay, TotalsStrategy.PENDING_ONLY)
    loads = replay.loads()
    next(loads)
    snapshots = run_with_history_snapshots(pipeline)
    next(loads)
    snapshots += run_with_history_snapshots(pipeline, ORDERS_TASK)
    snapshots += run_with_history_snapshots(pipeline, METRICS_TASK, dies=True)
    snapshots += run_with_history_snapshots(pipeline)
    numbered_dfs = (
        df.withColumn("look", F.lit(i)) for i, df in enumerate(snapshots, start=1)
    )
    return reduce(DataFrame.unionByName, numbered_dfs).select(
        "look",
        F.col("batch_id").cast("int").alias("execution"),
        "task_name",
        "state",
        "rows_in",
        "rows_out",
        *(
            ntz_to_utc_timestamp(name).alias(name)
            for name in ("started_at", "completed_at")
        ),
    )
