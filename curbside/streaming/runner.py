"""Helpers for writing streams to tables.

Streaming jobs return an unstarted writer. :func:`run_available_now` processes all available data
and stops; ``writer.trigger(processingTime="1 minute").start()`` keeps the same job running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbside.sources.replay import Replay
from curbside.sources.site import Environment
from curbside.tables.keyed import AUDIT_COLUMN, KeyedTable
from curbside.tables.table import BatchId, VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """A streaming job's ``writer`` and a function to ``read`` its current output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def for_each_batch(
    stream_df: DataFrame,
    table: VersionedTable,
    stream_name: str,
    process_batch: Callable[[DataFrame, BatchId], object],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``process_batch`` on each micro-batch.

    The callback is expected to write to ``table`` using the batch ID it receives.
    """
    return stream_df.writeStream.option(
        "checkpointLocation", table.checkpoint(stream_name)
    ).foreachBatch(
        lambda batch_df, batch_number: process_batch(
            batch_df, BatchId(stream_name, batch_number)
        )
    )


def upsert_updates(
    updates_df: DataFrame, table: KeyedTable, stream_name: str
) -> DataStreamWriter:
    """Return an update-mode writer that upserts a stateful stream's changed rows into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.applied(batch_id):
            # The output is already committed, but the batch must be evaluated to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, batch=batch_id)

    return for_each_batch(updates_df, table, stream_name, upsert_batch).outputMode(
        "update"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. No batch runs if there is no new data."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_into(job: Callable[[Environment], LiveTable], replay: Replay) -> DataFrame:
    """Run ``job`` from its checkpoint after each replayed load and return the final output."""
    live_table = job(replay)
    for _ in replay.loads():
        run_available_now(live_table.writer)
    return live_table.read().drop(AUDIT_COLUMN)
