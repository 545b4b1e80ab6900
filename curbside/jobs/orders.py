"""The orders table: one denormalized row per order line, upserted from the flat view's changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.jobs.outcome import BeginCallback, JobResult, unannounced
from curbside.operators.merge import CHANGE_TYPE, MergeRule
from curbside.plans.city_days import LINE_CITY_DAY_KEYS
from curbside.plans.orders import FLAT_COLUMNS, FLAT_SCHEMA, LANDED_COLUMNS, describe
from curbside.plans.view_delta import ViewDelta
from curbside.session import interim
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import TIMESTAMP_NTZ, columns
from curbside.streaming.runner import run_available_now, for_each_batch
from curbside.streaming.view_changes import ViewChanges
from curbside.tables.keyed import RUN_COLUMN, KeyedTable, TableSpec
from curbside.tables.table import BatchId
from curbside.tables.versions import Version
from curbside.warehouse import HARMONIZED, Warehouse

ORDERS = "orders"

ORDERS_LAYOUT = TableSpec(
    schema=StructType(
        [*FLAT_SCHEMA, *columns(**dict.fromkeys(LANDED_COLUMNS, TIMESTAMP_NTZ))]
    ),
    keys=("order_detail_id",),
    cluster_by=("order_ts_date", "order_detail_id"),
    internal=LANDED_COLUMNS,
    # If a correction moves a line, the metrics must subtract its old price from its old city-day.
    log_previous=(*LINE_CITY_DAY_KEYS, "price"),
)

# A late-arriving header can rejoin a stale version of a line. The row still counts as written, but
# keeps its newer values.
KEEP_NEWEST = MergeRule(
    keep_if="(stored.line_landed_at, stored.header_landed_at)"
    " > (source.line_landed_at, source.header_landed_at)"
)


def open_orders_table(warehouse: Warehouse) -> KeyedTable:
    """Open the orders table, creating it and its change log if they are missing."""
    return warehouse.keyed_table(HARMONIZED, ORDERS, ORDERS_LAYOUT)


def update_orders(
    changes: ViewChanges, orders: KeyedTable, on_begin: BeginCallback = unannounced
) -> JobResult:
    """Consume the flat view's pending changes and upsert them into ``orders``.

    New files that produce no view rows are consumed without writing to the table.
    """
    result = JobResult(ORDERS)
    make_batch_id = partial(BatchId, "view_changes")

    def record_counts(version: Version) -> None:
        result.add(
            version.note["tallies"]["view_rows"], sum(version.note["written"].values())
        )

    def recover_batch(batch_number: int) -> bool:
        if committed := orders.applied(make_batch_id(batch_number)):
            on_begin()
            record_counts(committed)
        return committed is not None

    def upsert_batch(delta: ViewDelta, batch_number: int) -> None:
        with interim(orders.spark) as materialize:
            delta = delta.stored(materialize)
            if not delta.has_rows():
                return
            on_begin()
            latest_df = delta.newest_rows()
            enrich = partial(describe, masters=delta.masters)
            record_counts(
                orders.merge(
                    latest_df,
                    KEEP_NEWEST,
                    make_batch_id(batch_number),
                    ["view_rows"],
                    enrich,
                )
            )

    run_available_now(changes.consumer(upsert_batch, recover_batch))
    return result


def replay_orders(replay: Replay) -> KeyedTable:
    """Run the orders job after each load of ``replay``."""
    changes = ViewChanges.open(replay.warehouse, replay.export.masters())
    orders = open_orders_table(replay.warehouse)
    for _ in replay.loads():
        update_orders(changes, orders)
    return orders


def orders_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table after the bulk and incremental loads."""
    return replay_orders(Replay.in_two(Export(spark, data_dir))).read()


def orders_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order changes a downstream job receives across the bulk and incremental loads."""
    replay = Replay.in_two(Export(spark, data_dir))
    changes_df = replay_orders(replay).change_stream()
    output_df = changes_df.selectExpr(
        f"{RUN_COLUMN} AS run_number", CHANGE_TYPE, *FLAT_COLUMNS
    )
    sink = replay.warehouse.table(HARMONIZED, "order_changes")
    run_available_now(for_each_batch(output_df, sink, "order_changes", sink.append))
    return sink.read()
