"""Inactivity alerts for active trucks whose point-of-sale system stops sending orders.

Every ingested order counts as a heartbeat, regardless of its event time. Trucks keep different
hours, so inactivity alone is not a useful signal: it usually means that a shift has ended. Each
delivery is therefore compared with the truck's history for the same hour of the day: how often it
stayed active, and how soon the next delivery arrived.

The current time is the stream's maximum ``landed_at``, so a replay raises the same alerts as a live
run, and each batch raises those that have become due. A stateful stream would have to drop
deliveries behind its watermark; here they are persisted, and late data updates the affected alerts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.functions.clock import bucket_index_to_timestamp, time_bucket_index
from curbside.operators.merge import MergeRule
from curbside.session import cached
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, columns
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.tables.keyed import AUDIT_COLUMN, KeyedTable, TableSpec
from curbside.tables.table import BatchId, Table
from curbside.warehouse import OPS

# Deliveries are deduplicated per truck and minute, so storage is bounded by time, not order volume.
MINUTE = timedelta(minutes=1)

ALERTS_LAYOUT = TableSpec(
    columns(
        truck_id=BIGINT,
        primary_city=TEXT,
        **dict.fromkeys(("last_delivery_at", "raised_at", "cleared_at"), TIMESTAMP_NTZ),
        continued_percent=BIGINT,
    ),
    keys=("last_delivery_at", "truck_id"),
    cluster_by=("truck_id", "last_delivery_at"),
)
_ALERT_MERGE_RULE = MergeRule(
    insert_if="source.is_due",
    delete_if="NOT source.is_due",
    update_if=" OR ".join(
        f"source.{name} IS DISTINCT FROM stored.{name}"
        for name in ("raised_at", "cleared_at", "continued_percent")
    ),
)


@dataclass(frozen=True)
class InactivityRule:
    """Thresholds for raising an inactivity alert.

    Attributes:
        shift_break: Maximum gap between deliveries that counts as continued activity.
        usual_percent: Minimum percentage of past deliveries in the same hour of the day that were
            followed by continued activity, for a truck to count as active. Increase it for fewer,
            higher-confidence alerts.
        min_history: Minimum number of past deliveries in that hour required to raise an alert.
        memory: Lookback period for past deliveries.
        patience: Multiplier on the mean gap that sets the alert timeout, capped at ``shift_break``.
    """

    shift_break: timedelta = timedelta(hours=6)
    usual_percent: int = 50
    min_history: int = 3
    memory: timedelta = timedelta(days=365)
    patience: int = 3


DEFAULT_RULE = InactivityRule()


def get_delivery_minutes(headers: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``truck_id`` and minute index in which orders were ingested."""
    minute = time_bucket_index(F.col("landed_at"), MINUTE)
    return headers.select("truck_id", minute.alias("minute")).distinct()


def evaluate_inactivity_alerts(
    deliveries: DataFrame, current_minute: int, rule: InactivityRule = DEFAULT_RULE
) -> DataFrame:
    """Return one candidate alert per delivery, with ``is_due`` as of ``current_minute``."""
    truck_window = Window.partitionBy("truck_id").orderBy("minute")
    truck_hour_window = Window.partitionBy(
        "truck_id", F.expr("minute DIV 60 % 24")
    ).orderBy("minute")
    max_gap = rule.shift_break // MINUTE
    gap = F.col("next") - F.col("minute")
    has_continued = F.coalesce(gap <= max_gap, F.lit(False))

    def rolling_sum(value: Column) -> Column:
        """Sum ``value`` over the lookback window as the difference of two cumulative sums.

        Cumulative sums take linear time, whereas Spark recomputes a sliding frame for every row.
        """
        cumulative_sum, expired_sum = (
            F.zeroifnull(
                F.sum(value).over(
                    truck_hour_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (max_gap, rule.memory // MINUTE + 1)
        )
        return cumulative_sum - expired_sum

    history_stats = {
        "seen": rolling_sum(F.lit(1)),
        "continued": rolling_sum(has_continued.cast("int")),
        "waited": rolling_sum(F.when(has_continued, gap)),
    }
    continued_percent = F.expr("100 * continued DIV greatest(seen, 1)")
    timeout = F.expr(f"{rule.patience} * waited DIV greatest(continued, 1)")
    due_minute = F.col("minute") + F.least(timeout, F.lit(max_gap))
    is_active = (F.col("seen") >= rule.min_history) & (
        continued_percent >= rule.usual_percent
    )
    return (
        deliveries.withColumn("next", F.lead("minute").over(truck_window))
        .withColumns(history_stats)
        .select(
            "truck_id",
            bucket_index_to_timestamp(F.col("minute"), MINUTE).alias(
                "last_delivery_at"
            ),
            bucket_index_to_timestamp(due_minute, MINUTE).alias("raised_at"),
            bucket_index_to_timestamp(F.col("next"), MINUTE).alias("cleared_at"),
            continued_percent.alias("continued_percent"),
            (
                is_active
                & F.coalesce(F.col("next") > due_minute, due_minute <= current_minute)
            ).alias("is_due"),
        )
    )


def track_inactive_trucks(
    headers: DataFrame,
    truck: DataFrame,
    alerts: KeyedTable,
    deliveries: Table,
    rule: InactivityRule = DEFAULT_RULE,
) -> DataStreamWriter:
    """Return a stream writer that maintains ``alerts`` for the trucks in the ``truck`` dimension.

    An alert is open while its ``cleared_at`` is null.
    """
    truck_cities = truck.select("truck_id", "primary_city")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(get_delivery_minutes(batch_df)) as new_deliveries:
            min_minute, max_minute = new_deliveries.agg(
                F.min("minute"), F.max("minute")
            ).first()
            if min_minute is None:
                return
            high_water_mark = deliveries.create(new_deliveries.schema).note.get(
                "now", min_minute
            )
            # Whether a delivery triggers an alert is final once a shift break has elapsed after it.
            recompute_from = (
                min(min_minute, high_water_mark) - rule.shift_break // MINUTE
            )
            metadata = deliveries.append(
                new_deliveries,
                batch_id,
                now=max(max_minute, high_water_mark),
                unsettled=recompute_from,
            ).note

            in_lookback = (
                F.col("minute") >= metadata["unsettled"] - rule.memory // MINUTE
            )
            candidates = evaluate_inactivity_alerts(
                deliveries.read().filter(in_lookback).distinct(), metadata["now"], rule
            )
            is_recent = F.col("last_delivery_at") >= bucket_index_to_timestamp(
                F.lit(metadata["unsettled"]), MINUTE
            )
            recent_alerts = candidates.filter(is_recent).join(truck_cities, "truck_id")
            clearable_alerts = _find_clearable_alerts(
                alerts.read().filter(~is_recent), new_deliveries, min_minute
            )
            alerts.merge(
                recent_alerts.unionByName(clearable_alerts), _ALERT_MERGE_RULE, batch_id
            )

    return for_each_batch(
        headers.select("truck_id", "landed_at"), alerts, "headers", process_batch
    )


def _find_clearable_alerts(
    alerts: DataFrame, deliveries: DataFrame, min_minute: int
) -> DataFrame:
    """Return the ``alerts`` that ``deliveries`` may clear earlier, with ``cleared_at`` updated.

    ``min_minute`` is the earliest minute index in ``deliveries``.
    """
    first_deliveries = deliveries.groupBy("truck_id").agg(
        bucket_index_to_timestamp(F.min("minute"), MINUTE).alias("at")
    )
    is_cleared_later = F.col("cleared_at") > bucket_index_to_timestamp(
        F.lit(min_minute), MINUTE
    )
    return (
        alerts.filter(F.isnull("cleared_at") | is_cleared_later)
        .join(first_deliveries, "truck_id")
        .withColumns({"cleared_at": F.least("cleared_at", "at"), "is_due": F.lit(True)})
        .drop("at", AUDIT_COLUMN)
    )


def live_silent_trucks(site: Environment) -> LiveTable:
    """Build the live table of open and cleared inactivity alerts."""
    alerts = site.warehouse.keyed_table(OPS, "silent_trucks", ALERTS_LAYOUT)
    deliveries = site.warehouse.table(OPS, "truck_deliveries")
    writer = track_inactive_trucks(
        site.stream("order_header"), site.table("truck"), alerts, deliveries
    )
    return LiveTable(writer, alerts.read)


def stream_silent_truck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a stream restart in between and return all open and cleared alerts."""
    return replay_into(
        live_silent_trucks, Replay.in_two(Export(spark, data_dir), ["order_header"])
    )


_SHIFT_BREAK_MINUTES = DEFAULT_RULE.shift_break // MINUTE

INACTIVITY_ALERTS_SQL = f"""
WITH deliveries AS (
    SELECT *, lead(landed) OVER (PARTITION BY truck_id ORDER BY landed) AS next_delivery,
           date_diff('minute', landed, next_delivery) AS gap, max(landed) OVER () AS clock
    FROM (SELECT DISTINCT truck_id, date_trunc('minute', landed_at) AS landed FROM order_header)),
habits AS (
    SELECT *, count(*) OVER habit AS seen,
           count(*) FILTER (gap <= {_SHIFT_BREAK_MINUTES}) OVER habit AS continued,
           (sum(gap) FILTER (gap <= {_SHIFT_BREAK_MINUTES}) OVER habit)::BIGINT AS waited
    FROM deliveries
    WINDOW habit AS (PARTITION BY truck_id, hour(landed) ORDER BY landed
                     RANGE BETWEEN INTERVAL {DEFAULT_RULE.memory.days} DAY PRECEDING
                               AND INTERVAL {_SHIFT_BREAK_MINUTES} MINUTE PRECEDING))
SELECT truck_id, primary_city, landed AS last_delivery_at,
       landed + to_minutes(least({DEFAULT_RULE.patience} * waited // greatest(continued, 1),
                                 {_SHIFT_BREAK_MINUTES})) AS raised_at,
       next_delivery AS cleared_at, 100 * continued // greatest(seen, 1) AS continued_percent
FROM habits JOIN truck USING (truck_id)
WHERE seen >= {DEFAULT_RULE.min_history} AND continued_percent >= {DEFAULT_RULE.usual_percent}
  AND coalesce(next_delivery > raised_at, raised_at <= clock)
"""
