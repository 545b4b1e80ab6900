"""Sessionize each truck's orders into shifts based on inactivity gaps.

Spark's session windows emit a session only once a watermark has closed it. Here a row can arrive
arbitrarily late and bridge two stored shifts, so each batch is merged with the stored shifts
instead.

Orders are bucketed into time slots as long as the session gap. A truck's orders in one slot always
belong to the same shift, so sessionization runs on slots and does not scale with order volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.clock import time_bucket_index
from curbside.operators.merge import MergeRule
from curbside.operators.narrowing import KeyFilter
from curbside.session import Materializer, interim
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import BIGINT, TIMESTAMP_NTZ, columns
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.tables.keyed import KeyedTable, TableSpec
from curbside.tables.table import BatchId, Table
from curbside.warehouse import ANALYTICS, HARMONIZED

SHIFT_GAP_DURATION = timedelta(hours=2)

SHIFTS_LAYOUT = TableSpec(
    columns(
        truck_id=BIGINT,
        shift_start=TIMESTAMP_NTZ,
        shift_end=TIMESTAMP_NTZ,
        order_count=BIGINT,
    ),
    keys=("shift_start", "truck_id"),
    cluster_by=("truck_id", "shift_start"),
    log_previous=("shift_end",),
)
_UPSERT_OR_DELETE_RULE = MergeRule(delete_if="source.order_count IS NULL")


def track_shifts(
    headers: DataFrame, shifts: KeyedTable, slot_orders: Table
) -> DataStreamWriter:
    """Return a stream writer that incrementally updates ``shifts``.

    ``slot_orders`` stores the order IDs per slot. Versions of one order can fall in two shifts, so
    a merged shift needs a distinct count rather than the sum of the original counts.
    """
    order_events = headers.dropna(subset=["truck_id", "order_ts"]).select(
        "truck_id", _slot("order_ts").alias("slot"), "order_id", "order_ts"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        slot_orders.append(batch_df.drop("order_ts"), batch_id)
        with interim(shifts.spark) as materializer:
            slot_spans = materializer(
                batch_df.groupBy("truck_id", "slot").agg(
                    F.min("order_ts").alias("shift_start"),
                    F.max("order_ts").alias("shift_end"),
                )
            )
            extended_shifts = materializer(
                _extend_shifts(slot_spans, find_adjacent_shifts(shifts, slot_spans))
            )
            superseded_keys = extended_shifts.selectExpr(
                "truck_id",
                "explode(array_remove(stored_starts, shift_start)) AS shift_start",
            )
            upserts = _with_order_counts(
                extended_shifts, slot_orders.read(), materializer
            )
            source = upserts.unionByName(superseded_keys, allowMissingColumns=True)
            shifts.merge(source, _UPSERT_OR_DELETE_RULE, batch_id)

    return for_each_batch(order_events, shifts, "headers", process_batch)


def _slot(timestamp_col: str) -> Column:
    return time_bucket_index(F.col(timestamp_col), SHIFT_GAP_DURATION)


def find_adjacent_shifts(shifts: KeyedTable, slots: DataFrame) -> DataFrame:
    """Return stored shifts that overlap or adjoin ``slots``; only these can be extended."""

    def filter_adjacent(stored_shifts: DataFrame) -> DataFrame:
        candidate_slots = F.explode(
            F.sequence(_slot("shift_start") - 1, _slot("shift_end") + 1)
        )
        adjacent = stored_shifts.withColumn("slot", candidate_slots).join(
            slots, ["truck_id", "slot"], "left_semi"
        )
        return adjacent.drop("slot").distinct()

    return shifts.read_part(filter_adjacent)


def _extend_shifts(slot_spans: DataFrame, stored_shifts: DataFrame) -> DataFrame:
    """Merge new slot spans with stored shifts and return the shifts that contain a new order.

    ``stored_starts`` lists the start times of the stored shifts merged into each result.
    """
    truck_window = Window.partitionBy("truck_id").orderBy("shift_start")
    max_previous_end = F.max("shift_end").over(
        truck_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slot_spans.unionByName(stored_shifts, allowMissingColumns=True)
        .withColumn(
            "after_pause", F.col("shift_start") - max_previous_end > SHIFT_GAP_DURATION
        )
        .withColumn("shift", F.count_if("after_pause").over(truck_window))
        .groupBy("truck_id", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.count("slot").alias("new_slots"),
            F.expr(
                "collect_list(IF(slot IS NULL, shift_start, NULL)) AS stored_starts"
            ),
        )
        .filter("new_slots > 0")
    )


def _with_order_counts(
    shifts: DataFrame, slot_orders: DataFrame, materializer: Materializer
) -> DataFrame:
    shift_cols = ("truck_id", "shift_start", "shift_end")
    slots = shifts.select(
        *shift_cols,
        F.explode(F.sequence(_slot("shift_start"), _slot("shift_end"))).alias("slot"),
    )
    return (
        KeyFilter.of(slots, "slot", materializer)
        .narrow(slot_orders)
        .join(slots, ["truck_id", "slot"])
        .groupBy(*shift_cols)
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def live_truck_shifts(site: Environment) -> LiveTable:
    """Build the live table of truck shifts, including those still open."""
    shifts = site.warehouse.keyed_table(ANALYTICS, "truck_shifts", SHIFTS_LAYOUT)
    slot_orders = site.warehouse.table(HARMONIZED, "truck_slot_orders")
    return LiveTable(
        track_shifts(site.stream("order_header"), shifts, slot_orders), shifts.read
    )


def stream_truck_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a stream restart in between and return the shifts."""
    return replay_into(
        live_truck_shifts, Replay.in_two(Export(spark, data_dir), ["order_header"])
    )


SHIFTS_SQL = """
WITH marked AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY truck_id ORDER BY order_ts)
                         + INTERVAL 2 HOUR AS starts_shift
    FROM order_header WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (starts_shift) OVER (PARTITION BY truck_id ORDER BY order_ts) AS shift
    FROM marked)
SELECT truck_id, min(order_ts) AS shift_start, max(order_ts) AS shift_end,
       count(DISTINCT order_id) AS order_count
FROM numbered GROUP BY truck_id, shift
"""
