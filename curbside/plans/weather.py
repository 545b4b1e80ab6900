"""Aggregation of the provider's postal-code readings into daily weather per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.exact import ROUNDED_QUOTIENT_SQL, rounded_quotient
from curbside.functions.units import (
    FREEZING_POINT_F,
    LENGTH_TYPE,
    to_millimeters,
    register_conversions,
    register_python_conversion,
)
from curbside.operators.joins import join_suffixed, join_aggregate
from curbside.plans.orders import CURRENT_LINES_SQL, JOINED_ROWS_SQL, mark_changed_lines
from curbside.sources.export import Export, WeatherTables
from curbside.sources.replay import CUTOVER, CUTOVER_SQL

CITY_KEYS = ("city_name", "country_desc")
CITY_DAY_KEYS = ("date", *CITY_KEYS)
WEATHER_COLUMNS = (
    "avg_temperature_fahrenheit",
    "avg_temperature_celsius",
    "avg_precipitation_inches",
    "avg_precipitation_millimeters",
    "max_wind_speed_100m_mph",
)
# Source measures used to derive WEATHER_COLUMNS.
CITY_MEASURES = (
    "avg_temperature_air_2m_f",
    "tot_precipitation_in",
    "max_wind_speed_100m_mph",
)
READING_COLUMNS = (
    "postal_code",
    "city_name",
    "country",
    "date_valid_std",
    *CITY_MEASURES,
)
STATION_DAY_KEYS = ("postal_code", "country", "date_valid_std")


def join_reading_locations(weather: WeatherTables) -> DataFrame:
    """Join readings to the postal code and city lookup tables."""
    readings = weather.history_day.select(*READING_COLUMNS)
    with_postal_codes = join_suffixed(
        readings, weather.postal_codes, ["postal_code", "country"], "_pc"
    )
    city_join_keys = [("country", "iso_country"), ("city_name", "city")]
    return join_suffixed(with_postal_codes, weather.country_city, city_join_keys, "_c")


def city_weather(weather: WeatherTables) -> DataFrame:
    """Compute mean temperature and precipitation, max wind and ``reading_count`` per city-day."""
    return with_means(compute_weather_totals(weather)).select(
        *CITY_DAY_KEYS, *WEATHER_COLUMNS, "reading_count"
    )


def compute_weather_totals(weather: WeatherTables) -> DataFrame:
    """Compute the counts and sums needed for each city-day's means, plus its maximum ``wind``.

    Equivalent to aggregating :func:`join_reading_locations`, where a reading appears once per
    combination of matching lookup rows. Match counts are applied as weights here instead, so
    duplicate lookup keys do not cause join fan-out.
    """
    postal_code_counts = weather.postal_codes.groupBy("postal_code", "country").agg(
        F.count("*").alias("code_entries")
    )
    city_counts = weather.country_city.groupBy(
        F.col("iso_country").alias("country"),
        F.col("city").alias("city_name"),
        F.col("country").alias("country_desc"),
    ).agg(F.count("*").alias("city_entries"))
    city_readings = weather.history_day.join(city_counts, ["country", "city_name"])
    weighted_readings = join_aggregate(
        city_readings, postal_code_counts, "postal_code", "country"
    ).select(
        F.col("date_valid_std").alias("date"),
        *CITY_KEYS,
        F.expr("code_entries * city_entries AS weight"),
        F.col("avg_temperature_air_2m_f").alias("fahrenheit"),
        F.col("tot_precipitation_in").alias("inches"),
        to_millimeters("tot_precipitation_in").alias("millimeters"),
        "max_wind_speed_100m_mph",
    )
    return weighted_readings.groupBy(*CITY_DAY_KEYS).agg(
        F.expr("sum(weight) AS reading_count"),
        F.expr("sum(nvl2(fahrenheit, weight, 0)) AS temperatures"),
        F.expr("sum(nvl2(inches, weight, 0)) AS rainfalls"),
        F.expr("sum(fahrenheit * weight) AS fahrenheit"),
        F.expr("sum(inches * weight) AS inches"),
        F.expr("sum(millimeters * weight) AS millimeters"),
        F.expr("max(max_wind_speed_100m_mph) AS wind"),
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add the ``WEATHER_COLUMNS`` to the output of :func:`compute_weather_totals`."""
    expressions = (
        _mean("fahrenheit", "temperatures"),
        # The conversion is linear, so converting the total gives the exact mean in Celsius.
        _mean(
            f"(fahrenheit - {FREEZING_POINT_F} * temperatures) * 5", "temperatures * 9"
        ),
        _mean("inches", "rainfalls"),
        _mean("millimeters", "rainfalls"),
        F.col("wind").cast("decimal(18,2)"),
    )
    return totals.withColumns(dict(zip(WEATHER_COLUMNS, expressions, strict=True)))


def with_weather(city_days: DataFrame, weather: WeatherTables) -> DataFrame:
    """Add the five weather columns; they are null for city-days without weather data."""
    return city_days.join(
        city_weather(weather).drop("reading_count"), [*CITY_DAY_KEYS], "left"
    )


def filter_readings_by_order_dates(
    history_day: DataFrame, lines: DataFrame
) -> DataFrame:
    """Filter readings to the order dates present in ``lines``."""
    order_dates = lines.select(
        F.col("order_ts_date").alias("date_valid_std")
    ).distinct()
    return history_day.join(order_dates, "date_valid_std", "left_semi").select(
        *READING_COLUMNS
    )


def convert_temperatures(history_day: DataFrame, function_name: str) -> DataFrame:
    """Return each reading's mean temperature and its Celsius conversion by ``function_name``."""
    temp_f = F.col("avg_temperature_air_2m_f")
    temp_c = F.call_function(function_name, temp_f.cast("double"))
    return history_day.select(
        *STATION_DAY_KEYS, temp_f.alias("temp_f"), temp_c.alias("temp_c")
    )


def _mean(total_expr: str, count_expr: str) -> Column:
    return rounded_quotient(F.expr(total_expr), F.expr(count_expr), 18, 2)


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily weather per city in imperial and metric units."""
    return city_weather(Export(spark, data_dir).weather()).drop("reading_count")


def weather_geo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings enriched with postal code and city attributes."""
    return join_reading_locations(Export(spark, data_dir).weather())


def weather_for_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings needed to refresh dates whose order lines changed since the bulk load."""
    export = Export(spark, data_dir)
    lines = export.table("order_detail")
    headers = export.table("order_header")
    changed_lines = mark_changed_lines(
        lines, headers, export.masters(), CUTOVER
    ).filter("has_changed")
    return filter_readings_by_order_dates(export.table("history_day"), changed_lines)


def fahrenheit_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's mean temperature in Fahrenheit and Celsius using the SQL UDF."""
    register_conversions(spark)
    return convert_temperatures(
        Export(spark, data_dir).table("history_day"), "fahrenheit_to_celsius"
    )


def fahrenheit_to_celsius_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's mean temperature in Fahrenheit and Celsius using the Python UDF."""
    readings = Export(spark, data_dir).table("history_day")
    return convert_temperatures(readings, register_python_conversion(spark))


def inch_to_millimeter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's precipitation in inches and millimeters using the SQL UDF."""
    register_conversions(spark)
    readings = Export(spark, data_dir).table("history_day")
    return readings.select(
        *STATION_DAY_KEYS,
        F.col("tot_precipitation_in").cast(LENGTH_TYPE).alias("inches"),
    ).withColumn("millimeters", F.call_function("inch_to_millimeter", F.col("inches")))


_READING_SQL = ", ".join(f"w.{name}" for name in READING_COLUMNS)

READING_LOCATIONS_SQL = f"""
SELECT {_READING_SQL}, p.postal_code AS postal_code_pc, p.city_name AS city_name_pc,
       p.country AS country_pc, c.country_id, c.country AS country_c, c.iso_currency,
       c.iso_country, c.city_id, c.city, c.city_population
FROM history_day w
JOIN postal_codes p ON p.postal_code = w.postal_code AND p.country = w.country
JOIN country_city c ON c.iso_country = w.country AND c.city = w.city_name
"""

_MEANS_SQL = ", ".join(
    f"({ROUNDED_QUOTIENT_SQL.format(total=total, count=count, scale=2)})::DECIMAL(18,2) AS {name}"
    for name, total, count in [
        ("avg_temperature_fahrenheit", "sum(f)", "count(f)"),
        ("avg_temperature_celsius", "sum(f - 32) * 5", "count(f) * 9"),
        ("avg_precipitation_inches", "sum(p)", "count(p)"),
        ("avg_precipitation_millimeters", "sum(mm)", "count(mm)"),
    ]
)

CITY_WEATHER_SQL = f"""
SELECT date_valid_std AS date, city_name, country_c AS country_desc, {_MEANS_SQL},
       round(max(max_wind_speed_100m_mph), 2)::DECIMAL(18,2) AS max_wind_speed_100m_mph,
       count(*) AS reading_count
FROM (SELECT *, avg_temperature_air_2m_f AS f, tot_precipitation_in AS p,
             round(tot_precipitation_in::DECIMAL(30,4) * 25.4, 4) AS mm
      FROM ({READING_LOCATIONS_SQL}))
GROUP BY date_valid_std, city_name, country_c
"""

WEATHER_DAILY_SQL = f"SELECT * EXCLUDE (reading_count) FROM ({CITY_WEATHER_SQL})"

CHANGED_DATE_READINGS_SQL = f"""
SELECT {_READING_SQL} FROM history_day w
WHERE date_valid_std IN (
    SELECT order_ts_date FROM ({CURRENT_LINES_SQL})
    WHERE order_detail_id IN (
        SELECT order_detail_id FROM ({JOINED_ROWS_SQL})
        WHERE greatest(line_landed_at, header_landed_at) >= {CUTOVER_SQL}))
"""

CELSIUS_READINGS_SQL = """
SELECT postal_code, country, date_valid_std, avg_temperature_air_2m_f AS temp_f,
       (avg_temperature_air_2m_f::DOUBLE - 32) * 5 / 9 AS temp_c
FROM history_day
"""

MILLIMETER_READINGS_SQL = """
SELECT postal_code, country, date_valid_std, tot_precipitation_in::DECIMAL(35,4) AS inches,
       round(tot_precipitation_in::DECIMAL(30,4) * 25.4, 4)::DECIMAL(35,4) AS millimeters
FROM history_day
"""
