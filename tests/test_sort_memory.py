"""Tests for the memory a keyed table uses to sort its rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbside.session import clone_session
from curbside.sources.schemas import BIGINT, TEXT, columns
from curbside.tables.keyed import TableSpec
from curbside.warehouse import HARMONIZED, Warehouse

ROW_COUNT = 1_000_000


def measure_peak_stage_memory(spark, action) -> int:
    """Run ``action`` and return the highest per-stage sum of task peak execution memory."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stage_ids = [
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    ]
    return max(
        sc.statusStore().lastStageAttempt(stage_id).peakExecutionMemory()
        for stage_id in stage_ids
    )


def test_rows_are_sorted_before_enrichment(spark):
    cluster = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    spec = TableSpec(
        columns(k=BIGINT, day=BIGINT, name=TEXT), ("k",), cluster_by=("day", "k")
    )
    table = Warehouse.scratch(cluster).keyed_table(HARMONIZED, "named", spec)
    source_df = cluster.range(ROW_COUNT).selectExpr("-id AS k", "id % 5 AS day")
    names_df = cluster.range(5).selectExpr(
        "id AS day", "repeat(string(id), 500) AS name"
    )

    def enrich_with_names(changes_df):
        return changes_df.drop("name").join(F.broadcast(names_df), "day", "left")

    assert (
        measure_peak_stage_memory(
            spark, lambda: table.merge(source_df, describe=enrich_with_names)
        )
        / ROW_COUNT
        < 300
    )
    stored = (
        table.read()
        .filter("name = repeat(string(day), 500)")
        .select("day", "k")
        .toArrow()
    )
    assert len(stored) == ROW_COUNT
    assert stored == stored.sort_by([("day", "ascending"), ("k", "ascending")])
