"""Per-city linear regression of daily sales on weather."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from curbside.plans.city_days import read_known_city_metrics
from curbside.plans.weather import CITY_KEYS
from curbside.plans.weather_effects import WEATHER_FACTORS
from curbside.sources.export import Export
from curbside.sources.schemas import BIGINT, TEXT, columns

MIN_DAYS = 10
# Below this relative singular value, standardised features are collinear up to floating-point noise.
_RANK_TOLERANCE = 1e-10
_RESULT_COLUMNS = (
    "intercept",
    *(f"{factor}_slope" for factor in WEATHER_FACTORS),
    "r_squared",
)


def fit_weather_slopes(metrics: DataFrame) -> DataFrame:
    """Fit least squares per city, returning nulls if there are too few days or no unique solution.

    Each city's group has one row per day, regardless of order volume.
    """
    feature_cols = list(WEATHER_FACTORS.values())

    def solve_ols(weather: np.ndarray, sales: np.ndarray) -> list[float] | None:
        if len(sales) < MIN_DAYS or not np.ptp(weather, axis=0).all():
            return None
        mean = weather.mean(axis=0)
        std = weather.std(axis=0)
        design = (weather - mean) / std
        centered_sales = sales - sales.mean()
        weights, _, rank, _ = np.linalg.lstsq(
            design, centered_sales, rcond=_RANK_TOLERANCE
        )
        if rank < len(feature_cols):
            return None
        slopes = weights / std
        residual = centered_sales - design @ weights
        r_squared = (
            1 - (residual @ residual) / (centered_sales @ centered_sales)
            if np.ptp(sales)
            else np.nan
        )
        return [sales.mean() - mean @ slopes, *slopes, r_squared]

    def fit_city(city_key: tuple[str, ...], pdf: pd.DataFrame) -> pd.DataFrame:
        solution = solve_ols(
            pdf[feature_cols].to_numpy("float64"),
            pdf["daily_sales"].to_numpy("float64"),
        )
        return pd.DataFrame(
            [[*city_key, len(pdf), *(solution or [np.nan] * len(_RESULT_COLUMNS))]]
        )

    schema = columns(
        **dict.fromkeys(CITY_KEYS, TEXT),
        day_count=BIGINT,
        **dict.fromkeys(_RESULT_COLUMNS, DoubleType()),
    )
    training_df = metrics.select(*CITY_KEYS, "daily_sales", *feature_cols).dropna(
        subset=feature_cols
    )
    return training_df.groupBy(*CITY_KEYS).applyInPandas(fit_city, schema)


def sales_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's change in daily sales per degree, inch of rain and mph of wind."""
    return fit_weather_slopes(read_known_city_metrics(Export(spark, data_dir)))
