"""Reports on how sales vary with the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.exact import safe_divide, sum_counts, sum_money
from curbside.operators.series import find_date_gaps
from curbside.plans.city_days import (
    CITY_METRICS_SQL,
    KNOWN_CITY_METRICS_SQL,
    line_city_day_columns,
    read_city_sales,
    read_known_city_metrics,
)
from curbside.plans.orders import CURRENT_LINES_SQL, read_current_lines
from curbside.plans.weather import (
    CITY_KEYS,
    CITY_DAY_KEYS,
    WEATHER_DAILY_SQL,
    city_weather,
)
from curbside.sources.export import Export

BAND_DEGREES = 5
WET_DAY_MILLIMETERS = 1
# Maps each weather factor correlated with sales to its source column.
WEATHER_FACTORS = {
    "temperature": "avg_temperature_fahrenheit",
    "precipitation": "avg_precipitation_inches",
    "wind": "max_wind_speed_100m_mph",
}


def aggregate_item_sales_by_temperature(
    lines: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate item sales by daily temperature band; a missing temperature gives a null band."""
    band = (
        F.floor(F.col("avg_temperature_celsius") / BAND_DEGREES).cast("bigint")
        * BAND_DEGREES
    )
    return (
        lines.groupBy(*line_city_day_columns(), "menu_item_id")
        .agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("units"), _sum_sales()
        )
        .join(weather, [*CITY_DAY_KEYS], "left")
        .groupBy("menu_item_id", band.alias("band_celsius"))
        .agg(
            F.sum("lines").alias("line_count"),
            sum_counts("units").alias("units"),
            sum_money("sales").alias("sales_amount"),
            F.count("*").alias("city_days"),
        )
    )


def compare_wet_and_dry_sales(lines: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each menu type's mean sales over all wet and all dry trading days in its city."""
    wet_day_flags = weather.select(
        *CITY_DAY_KEYS,
        (F.col("avg_precipitation_millimeters") >= WET_DAY_MILLIMETERS).alias("is_wet"),
    ).dropna()
    # Count each city-day under only its first menu type to avoid a second scan of the lines.
    is_first_menu_type = (
        F.row_number().over(Window.partitionBy(*CITY_DAY_KEYS).orderBy("menu_type"))
        == 1
    )
    city_window = Window.partitionBy(*CITY_KEYS)
    return (
        lines.groupBy(*line_city_day_columns(), "menu_type")
        .agg(_sum_sales())
        .join(wet_day_flags, [*CITY_DAY_KEYS])
        .withColumn("counts_day", is_first_menu_type)
        .groupBy(*CITY_KEYS, "menu_type")
        .agg(
            F.sum(F.expr("count_if(counts_day AND is_wet)"))
            .over(city_window)
            .alias("wet_days"),
            F.sum(F.expr("count_if(counts_day AND NOT is_wet)"))
            .over(city_window)
            .alias("dry_days"),
            sum_money(F.expr("IF(is_wet, sales, NULL)")).alias("wet_sales"),
            sum_money(F.expr("IF(is_wet, NULL, sales)")).alias("dry_sales"),
        )
        .withColumn("wet_mean", safe_divide("wet_sales", "wet_days"))
        .withColumn("dry_mean", safe_divide("dry_sales", "dry_days"))
        .drop("wet_sales", "dry_sales")
    )


def compute_weather_correlations(metrics: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between daily sales and each weather factor per city."""

    def compute_correlation(column: str) -> Column:
        factor = F.col(column)
        sales = F.when(factor.isNotNull(), F.col("daily_sales"))
        both_have_variance = (F.min(factor) < F.max(factor)) & (
            F.min(sales) < F.max(sales)
        )
        stddev_product = F.stddev_pop(sales) * F.stddev_pop(factor)
        return F.when(
            both_have_variance, F.try_divide(F.covar_pop(sales, factor), stddev_product)
        )

    return metrics.groupBy(*CITY_KEYS).agg(
        F.count("*").alias("day_count"),
        *(
            compute_correlation(column).alias(f"{name}_corr")
            for name, column in WEATHER_FACTORS.items()
        ),
    )


def closed_days(sales: DataFrame) -> DataFrame:
    """Return the missing dates in each city's sales date range, numbered within each gap."""
    return (
        find_date_gaps(sales.dropna(subset=[*CITY_DAY_KEYS]), CITY_KEYS, "date")
        .withColumn("date", F.explode(F.sequence("gap_start", "gap_end")))
        .selectExpr(
            *CITY_DAY_KEYS, "datediff(date, gap_start) + 1 AS closed_day_number"
        )
    )


def _sum_sales() -> Column:
    return F.sum("price").alias("sales")


def sales_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report menu item sales by daily temperature, in five-degree Celsius bands."""
    export = Export(spark, data_dir)
    return aggregate_item_sales_by_temperature(
        read_current_lines(export), city_weather(export.weather())
    )


def rain_effect_by_menu_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean daily sales on wet and dry days by city and menu type."""
    export = Export(spark, data_dir)
    return compare_wet_and_dry_sales(
        read_current_lines(export), city_weather(export.weather())
    )


def sales_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each city's daily sales correlate with temperature, precipitation and wind."""
    return compute_weather_correlations(
        read_known_city_metrics(Export(spark, data_dir))
    )


def closed_days_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather for days when an active city had no sales, which the daily metrics omit."""
    export = Export(spark, data_dir)
    weather = city_weather(export.weather()).select(
        *CITY_DAY_KEYS,
        "avg_temperature_celsius",
        "avg_precipitation_millimeters",
        "max_wind_speed_100m_mph",
    )
    return closed_days(read_city_sales(export)).join(weather, [*CITY_DAY_KEYS], "left")


_SAME_CITY_DAY_SQL = (
    "date = order_ts_date AND city_name = primary_city AND country_desc = country"
)

ITEM_SALES_BY_TEMPERATURE_SQL = f"""
SELECT menu_item_id,
       (floor(avg_temperature_celsius / {BAND_DEGREES}) * {BAND_DEGREES})::BIGINT AS band_celsius,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(price), 0)::DECIMAL(38,2) AS sales_amount,
       count(DISTINCT (order_ts_date, primary_city, country)) AS city_days
FROM ({CURRENT_LINES_SQL}) LEFT JOIN ({WEATHER_DAILY_SQL}) ON {_SAME_CITY_DAY_SQL}
GROUP BY ALL
"""

WET_AND_DRY_SALES_SQL = f"""
WITH days AS (
    SELECT *, avg_precipitation_millimeters >= {WET_DAY_MILLIMETERS} AS wet,
           count(*) FILTER (wet) OVER city AS wet_days,
           count(*) FILTER (NOT wet) OVER city AS dry_days
    FROM ({CITY_METRICS_SQL}) WHERE avg_precipitation_millimeters IS NOT NULL
    WINDOW city AS (PARTITION BY city_name, country_desc))
SELECT city_name, country_desc, menu_type, wet_days, dry_days,
       coalesce(sum(price) FILTER (wet), 0)::DOUBLE / nullif(wet_days, 0) AS wet_mean,
       coalesce(sum(price) FILTER (NOT wet), 0)::DOUBLE / nullif(dry_days, 0) AS dry_mean
FROM ({CURRENT_LINES_SQL}) JOIN days ON {_SAME_CITY_DAY_SQL}
GROUP BY city_name, country_desc, menu_type, wet_days, dry_days
"""

_CORRELATIONS_SQL = ", ".join(
    f"nullif(corr(daily_sales, {column}), 'NaN'::DOUBLE) AS {name}_corr"
    for name, column in WEATHER_FACTORS.items()
)

WEATHER_CORRELATIONS_SQL = f"""
SELECT city_name, country_desc, count(*) AS day_count, {_CORRELATIONS_SQL}
FROM ({KNOWN_CITY_METRICS_SQL}) GROUP BY ALL
"""

CLOSED_DAYS_SQL = f"""
WITH sales AS (SELECT date, city_name, country_desc FROM ({KNOWN_CITY_METRICS_SQL})),
calendar AS (
    SELECT unnest(range(min(date), max(date), INTERVAL 1 DAY))::DATE AS date,
           city_name, country_desc
    FROM sales GROUP BY city_name, country_desc),
closed AS (
    SELECT c.*, (c.date - s.date)::INTEGER AS closed_day_number
    FROM calendar c ASOF JOIN sales s
      ON s.city_name = c.city_name AND s.country_desc = c.country_desc AND s.date <= c.date)
SELECT closed.*, avg_temperature_celsius, avg_precipitation_millimeters, max_wind_speed_100m_mph
FROM closed LEFT JOIN ({WEATHER_DAILY_SQL}) USING (date, city_name, country_desc)
WHERE closed_day_number > 0
"""
