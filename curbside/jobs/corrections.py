"""Propagate master data and weather corrections to existing tables.

These jobs handle changes that arrive outside a load, and write only the rows whose values change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.text import normalize_name
from curbside.jobs.metrics import open_metrics_table, rebuild_metrics, update_metrics
from curbside.jobs.orders import open_orders_table
from curbside.operators.joins import join_nulls_equal
from curbside.operators.merge import MergeRule
from curbside.plans.city_days import CITY_METRICS_SQL
from curbside.plans.orders import (
    DIMENSION_COLUMNS,
    read_current_lines,
    with_truck_and_franchisee,
)
from curbside.plans.weather import CITY_DAY_KEYS, WEATHER_COLUMNS, with_weather
from curbside.session import materialize
from curbside.sources.export import Export, DimensionTables, WeatherTables
from curbside.tables.keyed import AUDIT_COLUMN, KeyedTable
from curbside.tables.versions import Version
from curbside.warehouse import Warehouse

_UPDATE_ONLY = MergeRule(insert_if="false")
_UPDATE_CHANGED_WEATHER = MergeRule(
    insert_if="false",
    update_if=" OR ".join(
        f"source.{c} IS DISTINCT FROM stored.{c}" for c in WEATHER_COLUMNS
    ),
)


def standardize_city_names(
    truck_df: DataFrame, country_city_df: DataFrame
) -> DataFrame:
    """Map truck cities to their canonical names, ignoring case and leading or trailing spaces.

    The result is materialized; otherwise Spark would estimate this join as larger than the orders.
    """
    city_lookup_df = country_city_df.groupBy(
        normalize_name("city").alias("folded")
    ).agg(F.min("city").alias("listed"))
    standardized_df = (
        truck_df.join(
            city_lookup_df, normalize_name("primary_city") == F.col("folded"), "left"
        )
        .withColumn("primary_city", F.coalesce("listed", "primary_city"))
        .select(*truck_df.columns)
    )
    return materialize(standardized_df, "respelt-trucks")


def apply_master_data_corrections(
    orders: KeyedTable,
    masters: DimensionTables,
    dimension_cols: Sequence[str] = DIMENSION_COLUMNS,
) -> Version:
    """Update order lines whose ``dimension_cols`` differ from the current values in ``masters``.

    The updates are written to the change log as usual, so the next metrics run refreshes both the
    old and the new city-day of each affected line.
    """
    struct_expr = f"struct({', '.join(dimension_cols)})"
    stored_df = orders.read().selectExpr(
        "order_detail_id",
        "truck_id",
        "menu_item_id",
        f"{struct_expr} AS stored_details",
    )
    enriched_df = with_truck_and_franchisee(stored_df, masters).join(
        masters.menu, "menu_item_id"
    )
    updates_df = enriched_df.filter(f"{struct_expr} != stored_details")
    return orders.merge(
        updates_df.select("order_detail_id", *dimension_cols), _UPDATE_ONLY
    )


def update_weather_for_days(
    metrics: KeyedTable, city_days_df: DataFrame, weather: WeatherTables
) -> Version:
    """Update stale weather values in the existing metrics rows that match ``city_days_df``."""
    updates_df = with_weather(city_days_df.select(*CITY_DAY_KEYS).dropna(), weather)
    return metrics.merge(updates_df, _UPDATE_CHANGED_WEATHER)


def refresh_weather(metrics: KeyedTable, weather: WeatherTables) -> DataFrame:
    """Update the metrics with the provider's latest weather data, without reading any orders.

    Returns the metrics table with a ``refreshed`` flag marking the rows that changed.
    """
    version = update_weather_for_days(metrics, metrics.read(), weather).number
    changed_df = metrics.changes(version).select(
        *CITY_DAY_KEYS, F.lit(True).alias("refreshed")
    )
    flagged_df = join_nulls_equal(
        metrics.read(version), changed_df, CITY_DAY_KEYS, "left"
    )
    return flagged_df.fillna(False, ["refreshed"])


def truck_correction_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, correct misspelled truck cities and return the updated metrics."""
    export = Export(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    orders = open_orders_table(warehouse)
    metrics = open_metrics_table(warehouse)
    weather = export.weather()
    orders.rebuild(read_current_lines(export))
    rebuild_metrics(metrics, orders.read(), weather)

    corrected_truck_df = standardize_city_names(
        export.table("truck"), weather.country_city
    )
    apply_master_data_corrections(
        orders, replace(export.masters(), truck=corrected_truck_df), ["primary_city"]
    )
    update_metrics(orders, metrics, weather)
    return metrics.read().drop(AUDIT_COLUMN)


STANDARDIZED_CITY_METRICS_SQL = f"""
WITH truck AS (
    SELECT * REPLACE (coalesce(
        (SELECT min(city) FROM country_city
         WHERE lower(trim(city, ' ')) = lower(trim(primary_city, ' '))),
        primary_city) AS primary_city)
    FROM main.truck)
{CITY_METRICS_SQL}
"""
