"""Weather feed coverage, gap detection, forward filling and monthly normals per city."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.exact import ROUNDED_QUOTIENT_SQL, rounded_quotient, sum_money
from curbside.operators.joins import join_as_of
from curbside.operators.series import find_date_gaps
from curbside.plans.city_days import CITY_SALES_SQL, read_city_sales
from curbside.plans.weather import (
    CITY_KEYS,
    CITY_DAY_KEYS,
    WEATHER_DAILY_SQL,
    city_weather,
)
from curbside.sources.export import Export
from curbside.sources.schemas import WEATHER_MEASURES

MAX_WEATHER_AGE_DAYS = 7
_NORMALS_SCANS = 5
_TEMPERATURE_COLUMNS = ("avg_temperature_fahrenheit", "avg_temperature_celsius")


def compute_weather_coverage(
    sales: DataFrame, weather: DataFrame, country_city: DataFrame
) -> DataFrame:
    """Aggregate sales and day counts by city and ``status``: covered, or why weather is missing."""
    covered_days = weather.selectExpr(*CITY_DAY_KEYS, "true AS has_day")
    cities_with_feed = weather.selectExpr(*CITY_KEYS, "true AS has_feed").distinct()
    known_cities = country_city.selectExpr(
        "city city_name", "country country_desc", "true AS is_listed"
    )
    status_expr = """
        CASE WHEN date IS NULL OR city_name IS NULL OR country_desc IS NULL THEN 'null_key'
             WHEN has_day THEN 'covered'
             WHEN is_listed IS NULL THEN 'city_not_listed'
             WHEN has_feed IS NULL THEN 'no_feed'
             ELSE 'day_missing'
        END"""
    return (
        sales.join(covered_days, [*CITY_DAY_KEYS], "left")
        .join(cities_with_feed, [*CITY_KEYS], "left")
        .join(known_cities.distinct(), [*CITY_KEYS], "left")
        .groupBy(*CITY_KEYS, F.expr(status_expr).alias("status"))
        .agg(
            F.count("*").alias("day_count"),
            sum_money("daily_sales").alias("sales_amount"),
        )
    )


def with_recent_temperature(
    sales: DataFrame, weather: DataFrame, max_age_days: int = MAX_WEATHER_AGE_DAYS
) -> DataFrame:
    """Add the city's latest temperature as of each sales date, if within ``max_age_days``."""
    temperatures = weather.filter("avg_temperature_fahrenheit IS NOT NULL").selectExpr(
        *CITY_KEYS, "date AS weather_date", *_TEMPERATURE_COLUMNS
    )
    null_if_stale_exprs = (
        f"IF(age_days <= {max_age_days:d}, {name}, NULL) AS {name}"
        for name in ("weather_date", "age_days", *_TEMPERATURE_COLUMNS)
    )
    return (
        join_as_of(sales, temperatures, CITY_KEYS, "date", "weather_date")
        .withColumn("age_days", F.datediff("date", "weather_date"))
        .selectExpr(*CITY_DAY_KEYS, "daily_sales", *null_if_stale_exprs)
    )


def compute_monthly_normals(history_day: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of every measure per city and month of the year.

    Measures are unpivoted after aggregation rather than before. Each scan reads and aggregates only
    a subset, because Spark skips whole-stage codegen for an aggregation as wide as the full set.
    """
    group_keys = ("country", "city_name", "month_number")
    grouped_readings = history_day.withColumn(
        "month_number", F.month("date_valid_std")
    ).groupBy(*group_keys)

    def aggregate_measures(measures: Sequence[str]) -> DataFrame:
        summary_structs = ", ".join(
            f"struct('{name}' AS measure, count({name}) AS reading_count,"
            f" min({name}) AS min_value, max({name}) AS max_value, sum({name}) AS total)"
            for name in measures
        )
        return grouped_readings.agg(F.expr(f"inline(array({summary_structs}))"))

    aggregates = (
        aggregate_measures(WEATHER_MEASURES[offset::_NORMALS_SCANS])
        for offset in range(_NORMALS_SCANS)
    )
    mean = rounded_quotient(F.col("total"), F.col("reading_count"), 18, 4)
    return (
        reduce(DataFrame.union, aggregates).withColumn("mean_value", mean).drop("total")
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather coverage of each city's sales days, with reasons for missing data."""
    export = Export(spark, data_dir)
    weather = export.weather()
    return compute_weather_coverage(
        read_city_sales(export), city_weather(weather), weather.country_city
    )


def weather_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges with no readings for each postal code."""
    readings = Export(spark, data_dir).table("history_day")
    return find_date_gaps(readings, ["postal_code", "country"], "date_valid_std")


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily city sales with temperatures forward-filled for up to seven days."""
    export = Export(spark, data_dir)
    return with_recent_temperature(
        read_city_sales(export), city_weather(export.weather())
    )


def weather_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather summary statistics, with one row per city, month of the year and measure."""
    return compute_monthly_normals(Export(spark, data_dir).table("history_day"))


COVERAGE_SQL = f"""
WITH weather AS ({WEATHER_DAILY_SQL})
SELECT city_name, country_desc, status, count(*) AS day_count,
       sum(daily_sales)::DECIMAL(38,2) AS sales_amount
FROM (
    SELECT *, CASE
        WHEN date IS NULL OR city_name IS NULL OR country_desc IS NULL THEN 'null_key'
        WHEN EXISTS (FROM weather w WHERE w.date = s.date AND w.city_name = s.city_name
                                      AND w.country_desc = s.country_desc) THEN 'covered'
        WHEN NOT EXISTS (FROM country_city WHERE city = s.city_name AND country = s.country_desc)
            THEN 'city_not_listed'
        WHEN NOT EXISTS (FROM weather w WHERE w.city_name = s.city_name
                                          AND w.country_desc = s.country_desc) THEN 'no_feed'
        ELSE 'day_missing' END AS status
    FROM ({CITY_SALES_SQL}) s)
GROUP BY ALL
"""

FEED_GAPS_SQL = """
SELECT postal_code, country, date_valid_std + 1 AS gap_start,
       lead(date_valid_std) OVER (PARTITION BY postal_code, country ORDER BY date_valid_std) - 1
           AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS missing_days
FROM (SELECT DISTINCT postal_code, country, date_valid_std FROM history_day)
QUALIFY missing_days > 0
"""

RECENT_TEMPERATURE_SQL = f"""
SELECT s.date, s.city_name, s.country_desc, daily_sales, w.date AS weather_date,
       (s.date - w.date)::INTEGER AS age_days, avg_temperature_fahrenheit, avg_temperature_celsius
FROM ({CITY_SALES_SQL}) s LEFT JOIN ({WEATHER_DAILY_SQL}) w
  ON w.city_name = s.city_name AND w.country_desc = s.country_desc
 AND w.date BETWEEN s.date - {MAX_WEATHER_AGE_DAYS} AND s.date
 AND avg_temperature_fahrenheit IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.date, s.city_name, s.country_desc ORDER BY w.date DESC) = 1
"""

MONTHLY_NORMALS_SQL = f"""
SELECT country, city_name, month(date_valid_std)::INTEGER AS month_number, measure,
       count(value) AS reading_count, min(value) AS min_value, max(value) AS max_value,
       ({ROUNDED_QUOTIENT_SQL.format(total="sum(value)", count="count(value)", scale=4)}
       )::DECIMAL(18,4) AS mean_value
FROM history_day UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(WEATHER_MEASURES)}))
GROUP BY ALL
"""
