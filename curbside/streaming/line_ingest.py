"""Streaming ingestion of order lines, deduplicated on all columns except ``landed_at``.

Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would keep a second copy of the
largest table in its state store. Each micro-batch is deduplicated against the target table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from curbside.operators.narrowing import KeyFilter
from curbside.session import interim
from curbside.sources.export import Export
from curbside.sources.replay import Replay
from curbside.sources.schemas import SCHEMAS
from curbside.sources.site import Environment
from curbside.streaming.runner import LiveTable, for_each_batch, replay_into
from curbside.tables.table import BatchId, Table
from curbside.warehouse import HARMONIZED

LINE_VALUE_COLUMNS = tuple(
    name for name in SCHEMAS["order_detail"].names if name != "landed_at"
)


def ingest_lines(lines_df: DataFrame, table: Table) -> DataStreamWriter:
    """Return a writer that appends the distinct order lines not already in ``table``."""
    values_df = lines_df.select(*LINE_VALUE_COLUMNS)
    table.create(values_df.schema)

    def append_new_lines(batch_df: DataFrame, batch_id: BatchId) -> None:
        with interim(table.spark) as materialize:
            existing_df = KeyFilter.of(batch_df, "order_detail_id", materialize).narrow(
                table.read()
            )
            combined_df = batch_df.selectExpr("*", "false AS is_stored").union(
                existing_df.selectExpr("*", "true")
            )
            # A single aggregation deduplicates both within the batch and against the target table.
            deduplicated_df = combined_df.groupBy(*LINE_VALUE_COLUMNS).agg(
                F.expr("any(is_stored) AS is_stored")
            )
            table.append(deduplicated_df.filter("NOT is_stored"), batch_id)

    return for_each_batch(values_df, table, "line_ingest", append_new_lines)


def live_distinct_lines(site: Environment) -> LiveTable:
    """Build the live table of deduplicated order lines."""
    table = site.warehouse.table(HARMONIZED, "distinct_lines")
    return LiveTable(ingest_lines(site.stream("order_detail"), table), table.read)


def stream_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two loads with a restart in between and return the ingested lines."""
    replay = Replay.in_two(Export(spark, data_dir), ["order_detail"])
    return replay_into(live_distinct_lines, replay)


DISTINCT_LINES_SQL = "SELECT DISTINCT * EXCLUDE (landed_at) FROM order_detail"
