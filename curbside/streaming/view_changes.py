"""Change stream for the denormalized order view.

An order line may arrive months before or after its header, so a stream-stream join would need
unbounded state for both tables. The raw tables already hold those rows, so each batch is instead
joined to the previously loaded rows with matching order IDs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.operators.narrowing import KeyFilter
from curbside.plans.orders import FLAT_COLUMNS_SQL, ROWS_BY_RUN_SQL
from curbside.plans.view_delta import ViewDelta
from curbside.session import Materializer, run_concurrently, interim, materialize
from curbside.sources.export import Export, DimensionTables
from curbside.sources.replay import Replay
from curbside.streaming.runner import run_available_now
from curbside.tables.table import VERSION_COLUMN, BatchId, Table
from curbside.tables.versions import VersionLog
from curbside.warehouse import HARMONIZED, RAW_POS, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceOffsets:
    """Read offsets for the two raw order tables, expressed as table version numbers."""

    lines: int = 0
    headers: int = 0


@dataclass(frozen=True)
class ViewChanges:
    """Change stream for one consumer; ``progress`` records its offsets after each batch."""

    lines: Table
    headers: Table
    masters: DimensionTables
    progress: VersionLog

    @classmethod
    def open(
        cls, warehouse: Warehouse, masters: DimensionTables, name: str = "pos_stream"
    ) -> ViewChanges:
        """Open the change stream ``name`` on the raw tables. Each consumer needs a unique name."""
        tables = warehouse.table(RAW_POS, "order_detail"), warehouse.table(
            RAW_POS, "order_header"
        )
        return cls(*tables, masters, warehouse.log(HARMONIZED, name))

    def position(self) -> SourceOffsets:
        """Return the last committed offsets."""
        last_commit = self.progress.latest()
        return SourceOffsets(**last_commit.note) if last_commit else SourceOffsets()

    def pending(self) -> ViewDelta:
        """Return the changes the next run would consume, without advancing the offsets."""
        latest_offsets = SourceOffsets(
            self.lines.version().number, self.headers.version().number
        )
        return self._delta(self.position(), latest_offsets, materialize)

    def consumer(
        self,
        apply_delta: Callable[[ViewDelta, int], object],
        recover: Callable[[int], bool] = lambda batch_number: False,
    ) -> DataStreamWriter:
        """Return a stream writer that calls ``apply_delta(delta, batch_number)`` for each batch.

        The first delta is the full view. Offsets are committed once ``apply_delta`` returns. A
        failed batch is retried, so its writes must be idempotent on the batch number. If
        ``recover(batch_number)`` finds an existing write, the offsets are committed without
        recomputing the delta.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            last_commit = self.progress.latest()
            if last_commit and last_commit.number >= batch_number:
                return
            start = self.position()
            ((lines_version, headers_version),) = batch_df.selectExpr(
                "max(lines)", "max(headers)"
            ).collect()
            end = SourceOffsets(
                lines_version or start.lines, headers_version or start.headers
            )
            if not recover(batch_number):
                # A micro-batch gets no pruning or filter pushdown, so the delta rereads its files.
                with interim(self.lines.spark) as materializer:
                    apply_delta(self._delta(start, end, materializer), batch_number)
            self.progress.publish(self.progress.draft(), batch_number, asdict(end))

        lines = self.lines.stream().selectExpr(
            f"{VERSION_COLUMN} AS lines", "0 AS headers"
        )
        headers = self.headers.stream().selectExpr(
            "0 AS lines", f"{VERSION_COLUMN} AS headers"
        )
        writer = lines.union(headers).writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.progress.root}/checkpoint")

    def skip_pending(self) -> None:
        """Advance the offsets past all pending changes so that only future ones are processed."""
        run_available_now(self.consumer(lambda delta, batch_number: None))

    def _delta(
        self, start: SourceOffsets, end: SourceOffsets, materializer: Materializer
    ) -> ViewDelta:
        new_lines = self.lines.appended(start.lines, end.lines)
        new_headers = self.headers.appended(start.headers, end.headers)
        join_sides = [
            (new_lines, self.lines, start.lines, new_headers, materializer),
            (new_headers, self.headers, start.headers, new_lines, materializer),
        ]
        lines, headers = run_concurrently(
            self.lines.spark, lambda args: _with_join_candidates(*args), join_sides
        )
        return ViewDelta(lines, headers, self.masters)


def _with_join_candidates(
    new_rows: DataFrame,
    table: Table,
    consumed_version: int,
    other_side: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Union ``new_rows`` with already consumed rows of ``table`` that may match ``other_side``."""
    flagged_rows = new_rows.selectExpr("*", "true AS is_new")
    if not consumed_version:
        return flagged_rows
    candidates = KeyFilter.of(other_side, "order_id", materializer).narrow(
        table.read(consumed_version)
    )
    return flagged_rows.union(candidates.selectExpr("*", "false AS is_new"))


def build_changes_writer(changes: ViewChanges, table: Table) -> DataStreamWriter:
    """Return a stream writer that appends new view rows to ``table`` with a 1-based run number."""

    def append_delta(delta: ViewDelta, batch_number: int) -> None:
        df = delta.rows().withColumn("run_number", F.lit(batch_number + 1))
        table.append(df, BatchId("view_changes", batch_number))

    return changes.consumer(append_delta)


def summarize_pending_changes(changes: ViewChanges) -> DataFrame:
    """Count pending rows per order date and in total, without consuming them."""
    daily_counts = materialize(changes.pending().rows_per_date(), "pending-dates")
    total = daily_counts.agg(F.sum("pending_rows")).first()[0] or 0
    log.info("the flat view has %s pending rows", total or "no")
    return daily_counts.withColumn("total_pending", F.lit(total).cast("bigint"))


def pos_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes emitted for the bulk load, the incremental load and an empty run."""
    replay = Replay.in_two(Export(spark, data_dir))
    sink = replay.warehouse.table(HARMONIZED, "pos_changes")
    writer = build_changes_writer(
        ViewChanges.open(replay.warehouse, replay.export.masters()), sink
    )
    for _ in replay.loads():
        run_available_now(writer)
    run_available_now(writer)
    return sink.read()


def pending_changes_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending rows per date after consuming the bulk load and ingesting the increment."""
    replay = Replay.in_two(Export(spark, data_dir))
    changes = ViewChanges.open(replay.warehouse, replay.export.masters())
    loads = replay.loads()
    next(loads)
    changes.skip_pending()
    next(loads)
    return summarize_pending_changes(changes)


VIEW_CHANGES_SQL = f"SELECT {FLAT_COLUMNS_SQL}, run_number FROM ({ROWS_BY_RUN_SQL})"

PENDING_CHANGES_SQL = f"""
SELECT order_ts_date AS date, count(*) AS pending_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_pending
FROM ({ROWS_BY_RUN_SQL}) WHERE run_number = 2 GROUP BY order_ts_date
"""
