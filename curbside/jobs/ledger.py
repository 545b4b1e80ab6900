"""Task run history. Uses the ``task_history`` schema so the monitoring reports can query it.

State transitions are persisted immediately, so readers see scheduled and running tasks. A task
whose process crashes stays EXECUTING until the next execution cancels it. Timestamps are in UTC.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbside.jobs.outcome import BeginCallback, JobResult
from curbside.sources.schemas import SCHEMAS
from curbside.warehouse import OPS, Warehouse

TASK_HISTORY = "task_history"

TaskRun = dict[str, Any]
Task = Callable[[BeginCallback], JobResult]


class TaskHistory:
    """A warehouse's task history table, created on initialization if it does not exist."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(OPS, TASK_HISTORY)
        self.table.create(SCHEMAS[TASK_HISTORY])

    def read(self) -> DataFrame:
        """Return a snapshot of the latest state of each run, unaffected by later writes."""
        return self.table.read_latest("run_id")

    def publish(self) -> None:
        """Expose the latest state of each run in the catalog, as :meth:`read` returns it."""
        self.warehouse.publish_table(OPS, TASK_HISTORY, latest_by="run_id")

    def run_in_order(self, tasks: Mapping[str, Task]) -> list[JobResult]:
        """Run ``tasks`` sequentially as one execution, identified by ``batch_id``.

        A task is EXECUTING once it invokes its begin callback, and SKIPPED if it never does. If a
        task raises, it is marked FAILED, later tasks are CANCELLED, and the exception is re-raised.
        """
        runs, results = self._schedule(list(tasks)), []
        for index, (run, task) in enumerate(zip(runs, tasks.values())):
            try:
                result = task(lambda: self._begin(run))
            except Exception:
                cancelled_runs = (
                    _mark_completed(pending, "CANCELLED")
                    for pending in runs[index + 1 :]
                )
                self.record(_mark_completed(run, "FAILED"), *cancelled_runs)
                raise
            run.update(rows_in=result.rows_in, rows_out=result.rows_out)
            self.record(
                _mark_completed(
                    run, "SUCCEEDED" if run["state"] == "EXECUTING" else "SKIPPED"
                )
            )
            results.append(result)
        return results

    def record(self, *runs: TaskRun, **counters: int) -> None:
        """Append the states of ``runs`` in one commit whose metadata lists all unfinished runs."""
        schema = ArrayType(SCHEMAS[TASK_HISTORY])
        parsed_runs = F.from_json(F.lit(json.dumps(runs)), schema, {"mode": "FAILFAST"})
        runs_df = self.table.spark.range(1, numPartitions=1).select(
            F.inline(parsed_runs)
        )
        runs_by_id = {run["run_id"]: run for run in (*self._unfinished(), *runs)}
        unfinished_runs = [
            run for run in runs_by_id.values() if "completed_at" not in run
        ]
        self.table.append(runs_df, unfinished=unfinished_runs, **counters)

    def _schedule(self, task_names: list[str]) -> list[TaskRun]:
        """Cancel unfinished runs from earlier executions and schedule one run per task."""
        metadata = self.table.version().note
        root_run_id = metadata.get("runs", 0) + 1
        batch_id = metadata.get("executions", 0) + 1
        now = _utc_now_iso()
        runs = [
            {
                "run_id": run_id,
                "root_run_id": root_run_id,
                "parent_run_id": run_id - 1 if run_id > root_run_id else None,
                "task_name": task_name,
                "state": "SCHEDULED",
                "scheduled_time": now,
                "batch_id": batch_id,
            }
            for run_id, task_name in enumerate(task_names, start=root_run_id)
        ]
        cancelled_runs = (
            _mark_completed(run, "CANCELLED") for run in self._unfinished()
        )
        self.record(
            *cancelled_runs, *runs, runs=runs[-1]["run_id"], executions=batch_id
        )
        return runs

    def _begin(self, run: TaskRun) -> None:
        if run["state"] == "SCHEDULED":
            run.update(state="EXECUTING", started_at=_utc_now_iso())
            self.record(run)

    def _unfinished(self) -> list[TaskRun]:
        return self.table.version().note.get("unfinished", [])


def _mark_completed(run: TaskRun, state: str) -> TaskRun:
    return {**run, "state": state, "completed_at": _utc_now_iso()}


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
