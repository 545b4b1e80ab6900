"""Export replays that include master data corrections or a load rollback."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.jobs.raw_tables import (
    ALL_RAW_TABLES,
    MASTER_DATA_UPDATES,
    RawTable,
    create_temp_stage,
)
from curbside.jobs.refresh import Deployment
from curbside.operators.joins import join_nulls_equal
from curbside.operators.merge import CHANGE_TYPE, DELETE, UPDATE
from curbside.operators.narrowing import KeyFilter
from curbside.plans.city_days import (
    CITY_METRICS_SQL,
    LINE_CITY_DAY_KEYS,
    line_city_day_columns,
)
from curbside.plans.orders import CURRENT_LINES_SQL, FLAT_COLUMNS
from curbside.plans.weather import CITY_DAY_KEYS, WEATHER_COLUMNS
from curbside.sources.export import Export
from curbside.sources.replay import build_yearly_load_predicates
from curbside.sources.schemas import DIMENSION_KEYS, SCHEMAS
from curbside.tables.keyed import AUDIT_COLUMN
from curbside.tables.table import VERSION_COLUMN
from curbside.warehouse import Warehouse

BAD_YEAR = 2021
_LINE_COUNTS = ("lines_before", "lines_after", "lines_deleted", "lines_reverted")


def summarize_line_changes(
    before: DataFrame, after: DataFrame, change_log: DataFrame | None = None
) -> DataFrame:
    """Count the lines in two orders snapshots, and those deleted or reverted, per city and day.

    Only lines written between the snapshots are compared. If the snapshots are one merge apart,
    pass its ``change_log`` to identify them. Otherwise the snapshots are joined to find the lines
    whose audit column changed.
    """
    key = "order_detail_id"
    if change_log is None:
        written_lines = after.join(
            before.hint("merge"), [key, AUDIT_COLUMN], "left_anti"
        )
        key_filter = KeyFilter.of(written_lines, key)
        updated = key_filter.narrow(after)
        deleted = before.join(after.hint("merge"), key, "left_anti")
    else:
        updated = change_log.filter(F.col(CHANGE_TYPE) == UPDATE)
        key_filter = KeyFilter.of(updated, key)
        previous_keys = (f"previous_{name} AS {name}" for name in LINE_CITY_DAY_KEYS)
        # A line with a null ID cannot be matched across snapshots, so it counts as deleted.
        null_id_lines = before.filter(F.isnull(key)).select(*LINE_CITY_DAY_KEYS)
        deleted = (
            change_log.filter(F.col(CHANGE_TYPE) == DELETE)
            .selectExpr(*previous_keys)
            .union(null_id_lines)
        )
    new_values = updated.select(key, F.struct(*FLAT_COLUMNS).alias("later"))
    matched = key_filter.narrow(before).join(new_values.hint("merge"), key)
    lines_by_metric = {
        "lines_before": before,
        "lines_after": after,
        "lines_deleted": deleted,
        "lines_reverted": matched.filter(F.col("later") != F.struct(*FLAT_COLUMNS)),
    }
    labeled_dfs = (
        df.select(*line_city_day_columns(), F.lit(name).alias("kind"))
        for name, df in lines_by_metric.items()
    )
    counts = (F.count_if(F.col("kind") == name).alias(name) for name in lines_by_metric)
    return reduce(DataFrame.union, labeled_dfs).groupBy(*CITY_DAY_KEYS).agg(*counts)


def list_correction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay yearly orders and master data updates; return each line with its daily metrics."""
    export = Export(spark, data_dir)
    tables = (*ALL_RAW_TABLES, MASTER_DATA_UPDATES)
    stage = create_temp_stage(export, tables)
    with Warehouse.trial(spark) as warehouse:
        deployment = Deployment(warehouse, export)
        for years in _yearly_load_batches(export, tables):
            deployment.refresh(stage, years)
        pipeline = deployment.chain()
    lines = pipeline.orders.read().select("*", *line_city_day_columns())
    with_metrics = join_nulls_equal(
        lines, pipeline.metrics.read(), CITY_DAY_KEYS, "left"
    )
    return with_metrics.select(*FLAT_COLUMNS, "daily_sales", *WEATHER_COLUMNS)


def load_withdrawal(
    spark: SparkSession, data_dir: str, year: int = BAD_YEAR
) -> DataFrame:
    """Return sales and line counts per city and day, before and after rolling back a yearly load."""
    export = Export(spark, data_dir)
    stage = create_temp_stage(export)
    with Warehouse.trial(spark) as warehouse:
        deployment = Deployment(warehouse, export)
        for years in _yearly_load_batches(export, ALL_RAW_TABLES):
            deployment.load(stage, years, name="".join(map(str, years)))
        pipeline = deployment.chain()
        pipeline.run()
        lines = pipeline.orders.read()
        metrics = pipeline.metrics.read()
        version = pipeline.orders.version().number
        deployment.withdraw(str(year))

    before = metrics.selectExpr(*CITY_DAY_KEYS, "daily_sales AS sales_before")
    after = pipeline.metrics.read().selectExpr(
        *CITY_DAY_KEYS, "daily_sales AS sales_after"
    )
    sales = join_nulls_equal(before, after, CITY_DAY_KEYS, "full")
    # No other changes were pending, so the rollback took at most one merge.
    change_log = pipeline.orders.changes().filter(F.col(VERSION_COLUMN) > version)
    summary = join_nulls_equal(
        sales,
        summarize_line_changes(lines, pipeline.orders.read(), change_log),
        CITY_DAY_KEYS,
        "left",
    )
    return summary.select(*sales.columns, *_LINE_COUNTS).fillna(0, _LINE_COUNTS)


def _yearly_load_batches(export: Export, tables: Sequence[RawTable]) -> list[list[int]]:
    """Return one batch per landing year, or a single master-data-only batch if there are none."""
    predicates = build_yearly_load_predicates(
        *(export.table(table.name) for table in tables if table.by_year)
    )
    return [[year] for year in predicates] or [[]]


_CORRECTED_MASTER_DATA_SQL = ", ".join(
    f"""{name} AS (
        WITH updates AS (
            SELECT {", ".join(SCHEMAS[name].names)} FROM list_update
            WHERE list_name = '{name}' AND {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC) = 1)
        FROM updates UNION ALL BY NAME FROM main.{name} ANTI JOIN updates USING ({key}))"""
    for name, key in DIMENSION_KEYS.items()
)

CORRECTED_LINES_SQL = f"""
WITH {_CORRECTED_MASTER_DATA_SQL}
SELECT l.*, daily_sales, {", ".join(WEATHER_COLUMNS)}
FROM ({CURRENT_LINES_SQL}) l
LEFT JOIN ({CITY_METRICS_SQL}) m
  ON date IS NOT DISTINCT FROM order_ts_date AND city_name IS NOT DISTINCT FROM primary_city
 AND country_desc IS NOT DISTINCT FROM country
"""

WITHDRAWAL_EFFECT_SQL = f"""
WITH earlier AS ({CURRENT_LINES_SQL}),
later AS (
    WITH order_detail AS (FROM main.order_detail WHERE year(landed_at) != {BAD_YEAR}),
         order_header AS (FROM main.order_header WHERE year(landed_at) != {BAD_YEAR})
    {CURRENT_LINES_SQL}),
sides AS (
    SELECT e.*, true AS is_before, l.order_id IS NULL AS is_deleted,
           l.order_id IS NOT NULL AND e IS DISTINCT FROM l AS is_reverted
    FROM earlier e LEFT JOIN later l ON e.order_detail_id = l.order_detail_id
    UNION ALL SELECT *, false, false, false FROM later)
SELECT order_ts_date AS date, primary_city AS city_name, country AS country_desc,
       (sum(coalesce(price, 0)) FILTER (is_before))::DECIMAL(38,2) AS sales_before,
       (sum(coalesce(price, 0)) FILTER (NOT is_before))::DECIMAL(38,2) AS sales_after,
       count(*) FILTER (is_before) AS lines_before, count(*) FILTER (NOT is_before) AS lines_after,
       count(*) FILTER (is_deleted) AS lines_deleted,
       count(*) FILTER (is_reverted) AS lines_reverted
FROM sides GROUP BY ALL
"""
