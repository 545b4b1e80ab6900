"""Forecast daily city sales from calendar and weather features.

Cities differ in size but respond similarly, so a single pooled regression models daily sales
relative to each city's mean. Cities with little history thereby benefit from the others' data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.city_days import read_known_city_metrics
from curbside.plans.weather import CITY_KEYS, CITY_DAY_KEYS
from curbside.session import materialize
from curbside.sources.export import Export

FORECAST_START_DATE = date(2022, 1, 1)
STORM_MPH = 50

# Model features, as SQL expressions over the city metrics.
WEATHER_FEATURES = {
    "rain": "log1p(IF(avg_precipitation_millimeters < 0, 0, avg_precipitation_millimeters))",
    "cold": "-avg_temperature_celsius",
    "storms": f"max_wind_speed_100m_mph >= {STORM_MPH}",
}
FEATURES = {
    **{f"weekday_{day}": f"weekday(date) = {day}" for day in range(7)},
    "trend": "unix_date(date) / 365.25",
    **WEATHER_FEATURES,
}
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class DemandModel:
    """A fitted demand model.

    Attributes:
        cities: Each city's mean sales (``baseline_sales``) and feature means.
        effects: Each feature's coefficient: the sales change per unit, as a fraction of baseline.
    """

    cities: DataFrame
    effects: Mapping[str, float]

    @classmethod
    def fit(cls, metrics: DataFrame) -> DemandModel:
        """Fit the model on daily city metrics. The input is read several times."""
        city_means = metrics.groupBy(*CITY_KEYS).agg(
            F.expr("double(sum(daily_sales)) / count(*) AS baseline_sales"),
            *(F.avg(feature_column(name)).alias(f"usual_{name}") for name in FEATURES),
        )
        train_df = (
            metrics.join(city_means.filter("baseline_sales > 0"), [*CITY_KEYS])
            .select(
                "baseline_sales",
                "daily_sales",
                *(_center_feature(name).alias(name) for name in FEATURES),
            )
            .withColumn("label", F.expr("daily_sales / baseline_sales - 1"))
        )
        train_df = materialize(train_df, "demand-examples")
        if train_df.filter("abs(label) > 1e-9").isEmpty():
            return cls(city_means, dict.fromkeys(FEATURES, 0.0))
        # Weight by baseline: larger cities sum more orders, so their relative sales are less noisy.
        regression = LinearRegression(
            weightCol="baseline_sales", regParam=_RIDGE_PENALTY, solver="normal"
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = regression.fit(assembler.transform(train_df))
        return cls(
            city_means, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def predict(self, metrics: DataFrame) -> DataFrame:
        """Add ``baseline_sales`` and ``predicted_sales``, dropping cities not seen in training."""
        factor = sum(
            (_center_feature(name) * effect for name, effect in self.effects.items()),
            F.lit(1.0),
        )
        predicted = F.greatest(F.col("baseline_sales") * factor, F.lit(0.0))
        return metrics.join(self.cities, [*CITY_KEYS]).select(
            *metrics.columns, "baseline_sales", predicted.alias("predicted_sales")
        )


def feature_column(name: str) -> Column:
    """Return a feature as a double column; null if the underlying weather data is missing."""
    return F.expr(f"double({FEATURES[name]})")


def _center_feature(name: str) -> Column:
    """Subtract the city's mean from a feature. Missing weather is imputed with the mean."""
    return F.zeroifnull(feature_column(name) - F.col(f"usual_{name}"))


def backtest(metrics: DataFrame, cutoff_date: date = FORECAST_START_DATE) -> DataFrame:
    """Train on the days before ``cutoff_date`` and predict the days on or after it."""
    df = materialize(metrics, "city-metrics")
    is_train = F.col("date") < cutoff_date
    predictions = DemandModel.fit(df.filter(is_train)).predict(df.filter(~is_train))
    return predictions.select(
        *CITY_DAY_KEYS, "daily_sales", "baseline_sales", "predicted_sales"
    )


def city_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted sales per city and day from 2022 onward."""
    return backtest(read_known_city_metrics(Export(spark, data_dir)))
