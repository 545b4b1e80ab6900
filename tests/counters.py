"""Collect Spark stage metrics for an action."""

from __future__ import annotations


def sum_stage_metric(spark, metric: str, action) -> int:
    """Run ``action`` and sum a metric, such as ``inputRecords``, over all of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in tracked_ids
    )
