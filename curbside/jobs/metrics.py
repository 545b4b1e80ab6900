"""The daily city metrics table, updated incrementally from the orders table's change log."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from curbside.functions.exact import money_or_zero, sum_money
from curbside.jobs.outcome import BeginCallback, JobResult, unannounced
from curbside.operators.joins import join_nulls_equal
from curbside.operators.merge import CHANGE_TYPE, DELETE, INSERT, MergeRule
from curbside.operators.narrowing import build_date_predicate
from curbside.plans.city_days import line_city_day_columns, aggregate_city_sales
from curbside.plans.orders import read_current_lines
from curbside.plans.weather import CITY_DAY_KEYS, WEATHER_COLUMNS, with_weather
from curbside.session import cached
from curbside.sources.export import Export, WeatherTables
from curbside.sources.schemas import BIGINT, DATE, TEXT, columns
from curbside.streaming.runner import run_available_now, for_each_batch
from curbside.tables.keyed import AUDIT_COLUMN, RUN_COLUMN, KeyedTable, TableSpec
from curbside.tables.table import BatchId
from curbside.tables.versions import Version
from curbside.warehouse import ANALYTICS, Warehouse

log = logging.getLogger(__name__)

METRICS = "daily_city_metrics"
DATES_IN_REPORT = 5

METRICS_LAYOUT = TableSpec(
    schema=columns(
        date=DATE,
        city_name=TEXT,
        country_desc=TEXT,
        daily_sales=DecimalType(38, 2),
        **dict.fromkeys(WEATHER_COLUMNS, DecimalType(18, 2)),
        line_count=BIGINT,
    ),
    keys=CITY_DAY_KEYS,
    cluster_by=CITY_DAY_KEYS,
    nulls_match=True,
    internal=("line_count",),
    log_previous=("daily_sales",),
)


class TotalsStrategy(StrEnum):
    """How a run computes the sales total of a changed city-day.

    Attributes:
        RECOMPUTE: Re-aggregate all stored lines for the day. Handles any late-arriving data and
            repairs totals that were previously incorrect.
        ADJUST: Add the change log's new prices to the stored total and subtract its old prices.
            Also handles late data and never scans the orders table, so it suits frequent runs over
            a long history. Assumes the stored totals are correct.
        PENDING_ONLY: Aggregate only the pending changes. Correct only if no city-day spans two
            runs: a later run overwrites the total with its partial sum, or inserts another row if
            the key contains a null.
    """

    RECOMPUTE = "recompute"
    ADJUST = "adjust"
    PENDING_ONLY = "pending-only"


_INCREMENT_EXPRS = {
    name: f"stored.{name} + source.{name}" for name in ("daily_sales", "line_count")
}
_MERGE_RULES = {
    # Sales are null when all of a city-day's lines have moved to other keys.
    TotalsStrategy.RECOMPUTE: MergeRule(
        insert_if="source.daily_sales IS NOT NULL",
        delete_if="source.daily_sales IS NULL",
    ),
    TotalsStrategy.ADJUST: MergeRule(
        update=_INCREMENT_EXPRS,
        insert_if="source.line_count > 0",
        delete_if=f"{_INCREMENT_EXPRS['line_count']} = 0",
    ),
    TotalsStrategy.PENDING_ONLY: MergeRule(
        match_if=" AND ".join(f"source.{key} IS NOT NULL" for key in CITY_DAY_KEYS)
    ),
}


def open_metrics_table(warehouse: Warehouse) -> KeyedTable:
    """Open the metrics table, creating it empty if it is missing."""
    return warehouse.keyed_table(ANALYTICS, METRICS, METRICS_LAYOUT)


def rebuild_metrics(
    metrics: KeyedTable, lines_df: DataFrame, weather: WeatherTables
) -> Version:
    """Rebuild the metrics table from all current order lines, for an initial load or a repair."""
    return metrics.rebuild(with_weather(aggregate_city_sales(lines_df), weather))


def update_metrics(
    orders: KeyedTable,
    metrics: KeyedTable,
    weather: WeatherTables,
    strategy: TotalsStrategy = TotalsStrategy.RECOMPUTE,
    on_begin: BeginCallback = unannounced,
) -> JobResult:
    """Consume the pending changes from ``orders`` and refresh the affected city-days."""
    result = JobResult(METRICS)

    def process_batch(deltas_df: DataFrame, batch_id: BatchId) -> None:
        if (committed := metrics.applied(batch_id)) and "consumed" in committed.note:
            on_begin()
            result.add(
                committed.note["consumed"], sum(committed.note["written"].values())
            )
            return
        affected_df = deltas_df.groupBy(*CITY_DAY_KEYS).agg(
            F.expr("count_if(is_counted) AS changes"),
            F.sum("lines").alias("line_count"),
            sum_money("price").alias("daily_sales"),
        )
        with cached(affected_df):
            change_counts = _count_changes_by_date(affected_df)
            if not change_counts:
                return
            on_begin()
            dates = list(change_counts)
            consumed = sum(change_counts.values())
            sales_df = (
                _recompute_daily_sales(affected_df, orders, dates)
                if strategy is TotalsStrategy.RECOMPUTE
                else affected_df
            )
            weather_df = weather.history_day.filter(
                build_date_predicate("date_valid_std", dates)
            )
            updates_df = with_weather(
                sales_df, replace(weather, history_day=weather_df)
            )
            metadata = metrics.merge(
                updates_df, _MERGE_RULES[strategy], batch_id, consumed=consumed
            ).note
        result.add(consumed, sum(metadata["written"].values()))

    run_available_now(
        for_each_batch(
            _city_day_deltas(orders.change_stream(), strategy),
            metrics,
            "orders",
            process_batch,
        )
    )
    return result


def find_restatements(metrics: KeyedTable) -> DataFrame:
    """Return the changes that revised the sales of an already published city-day or deleted it."""
    difference = money_or_zero(
        money_or_zero("daily_sales") - F.col("previous_daily_sales")
    )
    return (
        metrics.changes()
        .filter(
            f"{CHANGE_TYPE} != '{INSERT}' AND daily_sales IS DISTINCT FROM previous_daily_sales"
        )
        .select(
            F.col(RUN_COLUMN).alias("run_number"),
            *CITY_DAY_KEYS,
            F.col("previous_daily_sales").alias("published_sales"),
            F.col("daily_sales").alias("restated_sales"),
            difference.alias("difference"),
        )
    )


def with_sales_text(metrics_df: DataFrame) -> DataFrame:
    """Add ``daily_sales_text``, for consumers that expect the total as a string."""
    return metrics_df.withColumn(
        "daily_sales_text", F.col("daily_sales").cast("string")
    )


def _city_day_deltas(changes_df: DataFrame, strategy: TotalsStrategy) -> DataFrame:
    """Expand line changes into city-day deltas that add new values and retract previous ones."""
    is_insert = F.col(CHANGE_TYPE) == INSERT
    is_delete = F.col(CHANGE_TYPE) == DELETE
    addition = F.struct(
        *line_city_day_columns(),
        "price",
        F.expr("1 AS lines"),
        F.expr("true AS is_counted"),
    )
    if strategy is TotalsStrategy.PENDING_ONLY:
        return changes_df.filter(~is_delete).select(F.inline(F.array(addition)))
    retraction = F.struct(
        *line_city_day_columns("previous_"),
        F.expr("-previous_price AS price"),
        F.expr("-1 AS lines"),
        is_delete.alias("is_counted"),
    )
    single_delta = F.when(is_insert, F.array(addition)).when(
        is_delete, F.array(retraction)
    )
    return changes_df.select(
        F.inline(single_delta.otherwise(F.array(addition, retraction)))
    )


def _count_changes_by_date(affected_df: DataFrame) -> dict[date | None, int]:
    """Collect change counts by date and log a summary. One row per date is safe to collect."""
    counts = dict(affected_df.groupBy("date").agg(F.sum("changes")).collect())
    sample_dates = sorted(str(day) for day, count in counts.items() if count)[
        :DATES_IN_REPORT
    ]
    log.info(
        "%d order changes are pending, on dates such as %s",
        sum(counts.values()),
        sample_dates,
    )
    return counts


def _recompute_daily_sales(
    affected_df: DataFrame, orders: KeyedTable, dates: list[date | None]
) -> DataFrame:
    sales_df = aggregate_city_sales(
        orders.read_where(build_date_predicate("order_ts_date", dates))
    )
    return join_nulls_equal(
        affected_df.select(*CITY_DAY_KEYS), sales_df, CITY_DAY_KEYS, "left"
    )


def daily_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metrics table from all orders in an export in one run and return its contents."""
    export = Export(spark, data_dir)
    metrics = open_metrics_table(Warehouse.scratch(spark))
    rebuild_metrics(metrics, read_current_lines(export), export.weather())
    return metrics.read().drop(AUDIT_COLUMN)
