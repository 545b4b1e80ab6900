"""Sales and weather at the city-day grain, on which most reports are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.exact import sum_money
from curbside.plans.orders import (
    CURRENT_LINES_SQL,
    ORDER_CHANGES_SQL,
    read_current_lines,
)
from curbside.plans.weather import CITY_DAY_KEYS, WEATHER_DAILY_SQL, with_weather
from curbside.sources.export import Export, WeatherTables

# The city-day key columns of an order line, in the same order as CITY_DAY_KEYS.
LINE_CITY_DAY_KEYS = ("order_ts_date", "primary_city", "country")


def line_city_day_columns(prefix: str = "") -> list[Column]:
    """Return an order line's city-day key columns, aliased to the names used in the metrics."""
    return [
        F.col(prefix + source).alias(name)
        for source, name in zip(LINE_CITY_DAY_KEYS, CITY_DAY_KEYS)
    ]


def aggregate_city_sales(lines: DataFrame) -> DataFrame:
    """Sum line prices per city-day. Order amounts repeat on every line, so they are not used."""
    return lines.groupBy(*line_city_day_columns()).agg(
        sum_money("price").alias("daily_sales"), F.count("*").alias("line_count")
    )


def compute_city_metrics(lines: DataFrame, weather: WeatherTables) -> DataFrame:
    """Compute sales and weather metrics for each city-day that has order lines."""
    return with_weather(aggregate_city_sales(lines).drop("line_count"), weather)


def read_city_sales(export: Export) -> DataFrame:
    """Run :func:`aggregate_city_sales` on a full export."""
    return aggregate_city_sales(read_current_lines(export))


def read_known_city_metrics(export: Export) -> DataFrame:
    """Run :func:`compute_city_metrics` on a full export, dropping rows with null city-day keys."""
    return compute_city_metrics(read_current_lines(export), export.weather()).dropna(
        subset=[*CITY_DAY_KEYS]
    )


def daily_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and order line counts per city-day."""
    return read_city_sales(Export(spark, data_dir))


CITY_SALES_SQL = f"""
SELECT order_ts_date AS date, primary_city AS city_name, country AS country_desc,
       coalesce(sum(price), 0)::DECIMAL(38,2) AS daily_sales, count(*) AS line_count
FROM ({CURRENT_LINES_SQL}) GROUP BY ALL
"""

CITY_METRICS_SQL = f"""
SELECT * EXCLUDE (line_count)
FROM ({CITY_SALES_SQL}) LEFT JOIN ({WEATHER_DAILY_SQL}) USING (date, city_name, country_desc)
"""

KNOWN_CITY_METRICS_SQL = f"""
SELECT * FROM ({CITY_METRICS_SQL})
WHERE date IS NOT NULL AND city_name IS NOT NULL AND country_desc IS NOT NULL
"""

SALES_BY_RUN_SQL = f"""
SELECT run_number, order_ts_date AS date, primary_city AS city_name, country AS country_desc,
       coalesce(sum(price), 0)::DECIMAL(38,2) AS daily_sales, count(*) AS changes
FROM ({ORDER_CHANGES_SQL}) GROUP BY ALL
"""

PENDING_ONLY_SALES_SQL = f"""
SELECT date, city_name, country_desc, daily_sales FROM ({SALES_BY_RUN_SQL})
QUALIFY run_number = max(run_number) OVER (PARTITION BY date, city_name, country_desc)
     OR date IS NULL OR city_name IS NULL OR country_desc IS NULL
"""
