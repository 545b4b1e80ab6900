"""Join order lines to headers that arrive within a week of them, using bounded state.

A native stream-stream join would put all lines of an order in a single state partition and would
not expose pending lines. This job buffers pending rows in a small state table that each micro-batch
overwrites, so Spark runs a batch join whose skewed partitions it can split, and pending lines can
be queried.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.clock import timestamp_ntz_lit
from curbside.operators.interval_join import IntervalJoin
from curbside.session import cached
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.tables.table import BatchId, Table
from curbside.warehouse import HARMONIZED, Warehouse

_LINE_COLUMNS = ("order_detail_id", "order_id", "price", "line_landed_at")
_HEADER_COLUMNS = ("order_id", "header_landed_at", "truck_id", "order_ts")
_LANDED_COLUMNS = ("line_landed_at", "header_landed_at")


@dataclass(frozen=True)
class BoundedOrderJoin:
    """A time-bounded left join of the order line and order header streams.

    Both streams must arrive in ``landed_at`` order, though one may lag behind the other. Matches
    are appended to ``joined`` immediately; unmatched lines once their join window has expired.
    """

    joined: Table
    waiting: Table
    max_wait: timedelta = timedelta(days=7)

    @classmethod
    def open(cls, warehouse: Warehouse) -> BoundedOrderJoin:
        return cls(
            warehouse.table(HARMONIZED, "joined_lines"),
            warehouse.table(HARMONIZED, "waiting_rows"),
        )

    def writer(self, lines_df: DataFrame, headers_df: DataFrame) -> DataStreamWriter:
        renamed_lines_df = lines_df.withColumnRenamed("landed_at", "line_landed_at")
        renamed_headers_df = headers_df.withColumnRenamed(
            "landed_at", "header_landed_at"
        )
        combined_df = renamed_lines_df.selectExpr(
            *_LINE_COLUMNS, "false AS matched"
        ).unionByName(
            renamed_headers_df.select(*_HEADER_COLUMNS), allowMissingColumns=True
        )
        self.waiting.create(combined_df.schema)
        self.joined.create(combined_df.drop("matched").schema)

        def join_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            with cached(batch_df):
                self._join_batch(batch_df, batch_id)

        return for_each_batch(combined_df, self.joined, "orders", join_batch)

    def result(self) -> DataFrame:
        """Return the join output as if the streams ended now, including pending unmatched lines."""
        state_version = self.waiting.version()
        unmatched_df = (
            self.waiting.read(state_version.number)
            .filter("NOT matched")
            .drop("matched")
        )
        return self.joined.read(
            state_version.note.get("joined_version", 0)
        ).unionByName(unmatched_df)

    def _join_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        watermarks = self._clocks(batch_df)
        interval_join = IntervalJoin("order_id", *_LANDED_COLUMNS, self.max_wait)
        combined_df = batch_df.selectExpr("*", "true AS is_new").unionByName(
            self.waiting.read().selectExpr("*", "false AS is_new")
        )
        lines_df = combined_df.filter("line_landed_at IS NOT NULL").select(
            *_LINE_COLUMNS, "matched", "is_new"
        )
        headers_df = combined_df.filter("header_landed_at IS NOT NULL").selectExpr(
            *_HEADER_COLUMNS, "is_new AS header_is_new"
        )
        line_watermark, header_watermark = (
            watermarks.get(name) for name in _LANDED_COLUMNS
        )
        is_line_pending = _is_recent("line_landed_at", header_watermark, self.max_wait)
        is_header_pending = _is_recent(
            "header_landed_at", line_watermark, self.max_wait
        )

        new_matches_df = interval_join.pairs(lines_df, headers_df).filter(
            "is_new OR header_is_new"
        )
        expired_lines_df = interval_join.unmatched(
            lines_df.filter(~F.col("matched") & ~is_line_pending), headers_df
        )
        output_version = self.joined.append(
            new_matches_df.unionByName(expired_lines_df, allowMissingColumns=True),
            batch_id,
        )

        pending_lines_df = lines_df.filter(is_line_pending)
        candidate_headers_df = headers_df.filter(
            _is_recent("header_landed_at", header_watermark, 2 * self.max_wait)
        )
        state_df = (
            interval_join.matched(pending_lines_df, candidate_headers_df)
            .withColumn("matched", F.lit(True))
            .unionByName(
                interval_join.unmatched(pending_lines_df, candidate_headers_df)
            )
            .unionByName(headers_df.filter(is_header_pending), allowMissingColumns=True)
        )
        self.waiting.replace(
            state_df, batch_id, clocks=watermarks, joined_version=output_version.number
        )

    def _clocks(self, batch_df: DataFrame) -> dict[str, str]:
        """Return each stream's high watermark (its latest ``landed_at`` so far) in ISO format."""
        watermarks = dict(self.waiting.version().note.get("clocks", {}))
        for name, batch_max in zip(
            _LANDED_COLUMNS,
            batch_df.agg(*map(F.max, _LANDED_COLUMNS)).first(),
            strict=True,
        ):
            if batch_max is not None:
                watermarks[name] = max(watermarks.get(name, ""), batch_max.isoformat())
        return watermarks


def _is_recent(
    timestamp_column: str, watermark: str | None, max_age: timedelta
) -> Column:
    """Match rows at most ``max_age`` behind ``watermark``, or all rows if it isn't set yet."""
    if watermark is None:
        return F.lit(True)
    return (
        F.col(timestamp_column)
        >= timestamp_ntz_lit(datetime.fromisoformat(watermark)) - max_age
    )


def live_joined_lines(site: Environment) -> LiveTable:
    """Build the live table of order lines left-joined to headers that landed within a week."""
    order_join = BoundedOrderJoin.open(site.warehouse)
    writer = order_join.writer(site.stream("order_detail"), site.stream("order_header"))
    return LiveTable(writer, order_join.result)


def stream_bounded_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a restart in between and return the lines left-joined to headers."""
    return replay_into(live_joined_lines, Replay.in_two(Export(spark, data_dir)))


BOUNDED_JOIN_SQL = """
SELECT order_detail_id, d.order_id, price, d.landed_at AS line_landed_at,
       h.landed_at AS header_landed_at, truck_id, order_ts
FROM order_detail d LEFT JOIN order_header h
  ON h.order_id = d.order_id
 AND h.landed_at BETWEEN d.landed_at - INTERVAL 168 HOUR AND d.landed_at + INTERVAL 168 HOUR
"""
