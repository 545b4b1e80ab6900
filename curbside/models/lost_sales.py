"""Estimate each city's lost sales due to worse-than-normal weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.exact import MONEY_TOTAL_TYPE, money_or_zero, sum_money
from curbside.models.demand import WEATHER_FEATURES, DemandModel, feature_column
from curbside.plans.city_days import read_city_sales
from curbside.plans.weather import CITY_KEYS, CITY_DAY_KEYS, city_weather
from curbside.session import materialize
from curbside.sources.export import Export


def build_trading_calendar(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Return all sales days, plus closed days with weather data between a city's first and last sale."""
    city_window = Window.partitionBy(*CITY_KEYS)
    sale_date = F.when(F.isnotnull("daily_sales"), F.col("date"))
    is_trading = F.col("date").between(
        F.min(sale_date).over(city_window), F.max(sale_date).over(city_window)
    )
    return (
        weather.join(sales, [*CITY_DAY_KEYS], "full")
        .withColumn("is_trading", is_trading)
        .filter("is_trading OR daily_sales IS NOT NULL")
        .withColumn("is_judged", F.isnotnull("reading_count"))
        .withColumns(
            {
                "is_closed": F.isnull("daily_sales"),
                "daily_sales": money_or_zero("daily_sales"),
            }
        )
    )


def estimate_lost_sales(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate losses from rain, cold and storms, and fair-weather gains, per city and year.

    Normal weather is the city's mean for the calendar month. The demand model, fitted with zero
    sales on closed days, estimates the sales impact of each day's deviation from that mean.
    ``normal_weather_sales`` is actual sales plus losses minus gains. A factor with a positive
    fitted effect contributes no losses or gains.

    Days without weather data are included in ``actual_sales`` and reported in ``unjudged_days`` and
    ``unjudged_sales``. Losses are null for a year with no weather data.
    """
    calendar = materialize(build_trading_calendar(sales, weather), "trading-calendar")
    model = DemandModel.fit(calendar.filter("is_judged"))
    month_window = Window.partitionBy(*CITY_KEYS, F.month("date"))
    impacts = {
        name: (feature_column(name) - F.avg(feature_column(name)).over(month_window))
        * F.col("baseline_sales")
        * min(model.effects[name], 0.0)
        for name in WEATHER_FEATURES
    }
    loss_cols = [f"lost_to_{name}" for name in impacts]
    gains_sql = " + ".join(f"greatest({name}, 0)" for name in impacts)
    normal_sales_sql = (
        f"actual_sales + {' + '.join(loss_cols)} - gained_in_fair_weather"
    )

    def sum_days_with_weather(amount_sql: str) -> Column:
        return F.expr(f"sum(IF(is_judged, {amount_sql}, NULL))").cast(MONEY_TOTAL_TYPE)

    return (
        calendar.join(model.cities, [*CITY_KEYS], "left")
        .withColumns(impacts)
        .groupBy(*CITY_KEYS, F.year("date").alias("sales_year"))
        .agg(
            F.count("*").alias("day_count"),
            F.count_if("is_closed").alias("closed_days"),
            sum_money("daily_sales").alias("actual_sales"),
            F.count_if(~F.col("is_judged")).alias("unjudged_days"),
            sum_money(F.expr("IF(is_judged, NULL, daily_sales)")).alias(
                "unjudged_sales"
            ),
            *(
                sum_days_with_weather(f"greatest(-{name}, 0)").alias(loss)
                for name, loss in zip(impacts, loss_cols)
            ),
            sum_days_with_weather(gains_sql).alias("gained_in_fair_weather"),
        )
        .withColumn(
            "normal_weather_sales", F.expr(normal_sales_sql).cast(MONEY_TOTAL_TYPE)
        )
    )


def weather_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's yearly sales lost to rain, cold and storms, including closed days."""
    export = Export(spark, data_dir)
    return estimate_lost_sales(read_city_sales(export), city_weather(export.weather()))
