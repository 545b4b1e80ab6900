"""Predict which loyalty customers will order again next year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.plans.orders import read_latest_headers
from curbside.session import materialize
from curbside.sources.export import Export

TARGET_YEAR = 2022
_RIDGE_PENALTY = 0.01
# Lifetime and prior-year frequency, recency, and orders missed at the customer's historical rate.
_FEATURES = (
    "log1p(past_orders)",
    "log1p(last_year_orders)",
    "log1p(days_silent)",
    "log1p(past_orders * days_silent / days_known)",
)


def predict_return_probabilities(
    orders: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Return each prior customer's probability of ordering in ``year``, with the actual outcome.

    Training features and labels are shifted back one year to avoid leakage from ``year`` onward.
    If the training data has fewer than two classes, the score decays with time since the last order.
    """
    yearly_orders = materialize(
        orders.dropna(subset=["customer_id", "order_ts"])
        .groupBy("customer_id", F.year("order_ts").alias("year"))
        .agg(
            F.count("*").alias("orders"),
            F.min("order_ts").cast("date").alias("first_date"),
            F.max("order_ts").cast("date").alias("last_date"),
        ),
        "customer-years",
    )
    score = _fit_score_expression(
        materialize(
            _build_customer_features(yearly_orders, year - 1), "return-examples"
        )
    )
    output_cols = ("customer_id", "past_orders", "last_order_date", "returned")
    return _build_customer_features(yearly_orders, year).select(
        *output_cols, score.alias("return_probability")
    )


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Fit a logistic regression for ``returned`` and return its probability as a column expression."""
    if training_df.select("returned").distinct().count() < 2:
        return F.expr("pow(0.5, days_silent / 365)")
    features = [F.expr(feature) for feature in _FEATURES]
    labelled_df = training_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(returned) AS label"),
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(labelled_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (x * weight for x, weight in zip(features, weights)), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_customer_features(yearly_orders: DataFrame, year: int) -> DataFrame:
    """Build customer features as of the start of ``year``, labelled by whether they ordered that year."""
    year_start_sql = f"make_date({year}, 1, 1)"
    return (
        yearly_orders.filter(f"year <= {year}")
        .groupBy("customer_id")
        .agg(
            F.expr(f"sum(orders) FILTER (WHERE year < {year}) AS past_orders"),
            F.expr(f"sum(IF(year = {year - 1}, orders, 0)) AS last_year_orders"),
            F.expr(f"max(last_date) FILTER (WHERE year < {year}) AS last_order_date"),
            F.expr(f"datediff({year_start_sql}, min(first_date)) AS days_known"),
            F.expr(f"any(year = {year}) AS returned"),
        )
        .filter("past_orders > 0")
        .withColumn(
            "days_silent", F.expr(f"datediff({year_start_sql}, last_order_date)")
        )
    )


def loyalty_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prior customer's probability of ordering in 2022, with the actual outcome."""
    return predict_return_probabilities(read_latest_headers(Export(spark, data_dir)))
