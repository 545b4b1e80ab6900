"""Sales trends by city. Windows run over daily city aggregates, never over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.exact import safe_divide
from curbside.operators.series import date_range_window, smooth_exponentially
from curbside.plans.city_days import (
    CITY_SALES_SQL,
    KNOWN_CITY_METRICS_SQL,
    read_city_sales,
    read_known_city_metrics,
)
from curbside.plans.weather import CITY_KEYS, CITY_DAY_KEYS
from curbside.sources.export import Export

HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 5
ANOMALY_Z_SCORE = 3
SMOOTHING_WEIGHT = 0.3


def compute_rolling_sales(sales: DataFrame) -> DataFrame:
    """Compute rolling 7-day, 28-day and year-to-date sales per city, excluding null dates."""
    window_7d, window_28d = (
        date_range_window(CITY_KEYS, "date", 1 - days, 0) for days in (7, 28)
    )
    window_ytd = Window.partitionBy(*CITY_KEYS, F.year("date")).orderBy("date")
    return sales.filter("date IS NOT NULL").select(
        *CITY_DAY_KEYS,
        "daily_sales",
        F.sum("daily_sales").over(window_7d).alias("sales_7d"),
        F.sum("daily_sales").over(window_28d).alias("sales_28d"),
        F.count("*").over(window_28d).alias("trading_days_28d"),
        F.sum("daily_sales").over(window_ytd).alias("sales_ytd"),
    )


def flag_anomalies(metrics: DataFrame) -> DataFrame:
    """Flag daily sales outliers by z-score against the city's trading days in the prior 28 days."""
    history_window = date_range_window(CITY_KEYS, "date", -HISTORY_DAYS, -1)
    day_count = F.count("*").over(history_window)
    total_sales = F.sum("daily_sales").over(history_window)
    has_variance = F.min("daily_sales").over(history_window) < F.max(
        "daily_sales"
    ).over(history_window)
    deviation = safe_divide(F.col("daily_sales") * day_count - total_sales, day_count)
    z_score = safe_divide(deviation, F.stddev_samp("daily_sales").over(history_window))
    return metrics.select(
        *CITY_DAY_KEYS,
        "daily_sales",
        "avg_precipitation_millimeters",
        "max_wind_speed_100m_mph",
        day_count.alias("history_days"),
        safe_divide(total_sales, day_count).alias("expected_sales"),
        F.when((day_count >= MIN_HISTORY_DAYS) & has_variance, z_score).alias(
            "z_score"
        ),
    ).withColumn("is_anomaly", F.zeroifnull(F.abs("z_score")) > ANOMALY_Z_SCORE)


def smooth_sales(sales: DataFrame, alpha: float = SMOOTHING_WEIGHT) -> DataFrame:
    """Apply exponential smoothing to each city's daily sales, excluding null dates.

    ``smoothed_sales`` includes the current day; ``forecast`` uses only earlier days.
    """
    dated_sales = sales.filter("date IS NOT NULL").select(*CITY_DAY_KEYS, "daily_sales")
    smoothed = smooth_exponentially(
        dated_sales, CITY_KEYS, "date", "daily_sales", alpha
    )
    return smoothed.withColumnRenamed("smoothed", "smoothed_sales")


def city_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling and year-to-date sales for each city and trading day."""
    return compute_rolling_sales(read_city_sales(Export(spark, data_dir)))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily city sales with anomaly flags, precipitation and wind speed."""
    return flag_anomalies(read_known_city_metrics(Export(spark, data_dir)))


def city_sales_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's exponentially smoothed sales as a forecast for its next trading day."""
    return smooth_sales(read_city_sales(Export(spark, data_dir)))


ROLLING_SALES_SQL = f"""
SELECT date, city_name, country_desc, daily_sales,
       sum(daily_sales) OVER (city RANGE INTERVAL 6 DAY PRECEDING) AS sales_7d,
       sum(daily_sales) OVER (city RANGE INTERVAL 27 DAY PRECEDING) AS sales_28d,
       count(*) OVER (city RANGE INTERVAL 27 DAY PRECEDING) AS trading_days_28d,
       sum(daily_sales) OVER (PARTITION BY city_name, country_desc, year(date) ORDER BY date)
           AS sales_ytd
FROM ({CITY_SALES_SQL}) WHERE date IS NOT NULL
WINDOW city AS (PARTITION BY city_name, country_desc ORDER BY date)
"""

ANOMALIES_SQL = f"""
SELECT *, coalesce(abs(z_score) > {ANOMALY_Z_SCORE}, false) AS is_anomaly FROM (
    SELECT date, city_name, country_desc, daily_sales, avg_precipitation_millimeters,
           max_wind_speed_100m_mph, count(*) OVER history AS history_days,
           (avg(daily_sales) OVER history)::DOUBLE AS expected_sales,
           IF(history_days >= {MIN_HISTORY_DAYS} AND count(DISTINCT daily_sales) OVER history > 1,
              (daily_sales - expected_sales) / stddev_samp(daily_sales) OVER history, NULL)
               AS z_score
    FROM ({KNOWN_CITY_METRICS_SQL})
    WINDOW history AS (
        PARTITION BY city_name, country_desc ORDER BY date
        RANGE BETWEEN INTERVAL {HISTORY_DAYS} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
"""

SMOOTHED_SALES_SQL = f"""
WITH levels AS (
    SELECT date, city_name, country_desc, daily_sales,
           list_reduce(
               list(daily_sales::DOUBLE) OVER (PARTITION BY city_name, country_desc ORDER BY date),
               lambda level, sales: {SMOOTHING_WEIGHT} * sales + (1 - {SMOOTHING_WEIGHT}) * level
           ) AS smoothed_sales
    FROM ({CITY_SALES_SQL}) WHERE date IS NOT NULL)
SELECT date, city_name, country_desc, daily_sales,
       lag(smoothed_sales) OVER (PARTITION BY city_name, country_desc ORDER BY date) AS forecast,
       smoothed_sales
FROM levels
"""
