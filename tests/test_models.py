from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.models.demand import backtest, city_sales_forecast
from curbside.models.lost_sales import estimate_lost_sales, weather_lost_sales
from curbside.models.recommendations import menu_recommendations, recommend
from curbside.models.regression import fit_weather_slopes, sales_weather_regression
from curbside.models.returns import loyalty_return_model, predict_return_probabilities
from curbside.models.segments import SHARE_COLUMNS, location_segments, segment_locations
from curbside.plans.city_days import (
    CITY_SALES_SQL,
    KNOWN_CITY_METRICS_SQL,
    read_known_city_metrics,
)
from curbside.plans.orders import (
    LATEST_DETAILS_SQL,
    LATEST_HEADERS_SQL,
    read_latest_headers,
)
from curbside.plans.weather import city_weather
from curbside.plans.weather_effects import WEATHER_FACTORS
from curbside.sources.export import Export
from tests.builders import (
    make_df,
    make_order_header,
    make_weather_reading,
    table,
    weather,
)
from tests.compare import assert_same_rows, fetch, collect_sorted_rows


def test_regression_solves_the_normal_equations(spark, medium_dir):
    rows_by_city = defaultdict(list)
    select_list = ", ".join(
        ["city_name", "country_desc", "daily_sales", *WEATHER_FACTORS.values()]
    )
    for row in fetch(
        medium_dir, f"SELECT {select_list} FROM ({KNOWN_CITY_METRICS_SQL})"
    ):
        if None not in row:
            rows_by_city[row[:2]].append(row[2:])
    fits = collect_sorted_rows(sales_weather_regression(spark, medium_dir))
    assert [fit[:3] for fit in fits] == sorted(
        (*city, len(rows)) for city, rows in rows_by_city.items()
    )
    for fit in fits:
        values = np.array(rows_by_city[fit[:2]], dtype=float)
        sales = values[:, 0]
        design = np.c_[np.ones(len(values)), values[:, 1:]]
        weights = np.linalg.solve(design.T @ design, design.T @ sales)
        r_squared = 1 - np.var(sales - design @ weights) / np.var(sales)
        assert fit[3:] == pytest.approx([*weights, r_squared], rel=1e-8)


def test_regression_returns_nulls_for_degenerate_inputs(spark):
    cities = {
        "collinear": [(n, n / 10, n * n, n / 10 + n * n) for n in range(12)],
        "constant rain": [(n, n, 0.1, n * n) for n in range(12)],
        "constant sales": [(5, n, n * n, n % 3) for n in range(12)],
        "few days": [(n, n, n * n, n % 3) for n in range(9)] + [(1, None, 1, 1)],
    }
    numeric_fields = ", ".join(
        f"{name} double" for name in ["daily_sales", *WEATHER_FACTORS.values()]
    )
    rows = [(city, "Norland", *day) for city, days in cities.items() for day in days]
    metrics = make_df(
        spark, f"city_name string, country_desc string, {numeric_fields}", rows
    )
    assert collect_sorted_rows(fit_weather_slopes(metrics).drop("country_desc")) == [
        ("collinear", 12, *[None] * 5),
        ("constant rain", 12, *[None] * 5),
        ("constant sales", 12, 5, 0, 0, 0, None),
        ("few days", 9, *[None] * 5),
    ]


def test_forecast_outperforms_mean_baseline_on_holdout(spark, medium_dir):
    forecast = city_sales_forecast(spark, medium_dir).toPandas()
    actual = forecast.daily_sales.astype(float)
    assert len(forecast) >= 500 and forecast.date.min() >= date(2022, 1, 1)
    errors = [
        ((forecast[name] - actual) ** 2).sum()
        for name in ("predicted_sales", "baseline_sales")
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_forecast_avoids_target_leakage_and_handles_missing_weather(spark, awkward_dir):
    metrics = read_known_city_metrics(Export(spark, awkward_dir))
    perturbed = metrics.withColumn(
        "daily_sales", F.expr("IF(year(date) < 2022, daily_sales, 9999)")
    )
    predictions = collect_sorted_rows(backtest(metrics).drop("daily_sales"))
    assert predictions and all(0 <= row[-1] < math.inf for row in predictions)
    assert_same_rows(
        collect_sorted_rows(backtest(perturbed).drop("daily_sales")), predictions
    )


def test_lost_sales_recovers_synthetic_weather_effects(spark):
    rng, start_date = Random(7), date(2021, 1, 1)
    days = [
        (
            start_date + timedelta(days=n),
            rng.random() < 0.2,
            0 < n < 364 and rng.random() < 0.05,
        )
        for n in range(365)
    ]
    readings = [
        make_weather_reading(day, rng.randint(45, 55), int(wet and not storm))
        | {"max_wind_speed_100m_mph": 80 * storm}
        for day, wet, storm in days
    ]
    sales = [
        (day, "Alby", "Norland", 1000 - 400 * wet)
        for day, wet, storm in days
        if not storm
    ]
    schema = (
        "date date, city_name string, country_desc string, daily_sales decimal(38,2)"
    )
    result = estimate_lost_sales(
        make_df(spark, schema, sales), city_weather(weather(spark, *readings))
    )
    (row,) = result.collect()

    def count_excess_days(adverse_days: list[date]) -> float:
        adverse_counts = Counter(day.month for day in adverse_days)
        month_lengths = Counter(d[0].month for d in days)
        return sum(
            count * (1 - count / month_lengths[month])
            for month, count in adverse_counts.items()
        )

    wet_days = [day for day, wet, storm in days if wet and not storm]
    storm_days = [day for day, _, storm in days if storm]
    assert (row.day_count, row.closed_days) == (365, len(storm_days))
    assert float(row.lost_to_rain) == pytest.approx(
        400 * count_excess_days(wet_days), rel=0.1
    )
    assert float(row.lost_to_storms) == pytest.approx(
        1000 * count_excess_days(storm_days), rel=0.1
    )
    assert row.lost_to_cold < row.lost_to_rain / 50


def test_cold_loss_is_zero_when_cold_increases_sales(spark):
    days = [(date(2021, 5, day), 30 + day * 7 % 40) for day in range(1, 29)]
    sales = [
        (day, "Alby", "Norland", 2000 - 20 * temperature) for day, temperature in days
    ]
    schema = (
        "date date, city_name string, country_desc string, daily_sales decimal(38,2)"
    )
    readings = weather(spark, *(make_weather_reading(*day) for day in days))
    result = estimate_lost_sales(make_df(spark, schema, sales), city_weather(readings))
    assert collect_sorted_rows(result, "lost_to_cold", "gained_in_fair_weather") == [
        (0, 0)
    ]


def test_lost_sales_reconcile_with_actual_sales(spark, awkward_dir):
    rows = weather_lost_sales(spark, awkward_dir).collect()
    sales_sql = f"SELECT city_name, country_desc, year(date), sum(daily_sales) FROM ({CITY_SALES_SQL})"
    actual = [
        (*row[:3], row.actual_sales) for row in rows if row.day_count > row.closed_days
    ]
    assert_same_rows(actual, fetch(awkward_dir, f"{sales_sql} GROUP BY ALL"))
    assert 0 < sum(row.unjudged_days == row.day_count for row in rows) < len(rows)
    for row in rows:
        losses = (row.lost_to_rain, row.lost_to_cold, row.lost_to_storms)
        if row.unjudged_days == row.day_count:
            assert losses == (None,) * 3 and row.unjudged_sales == row.actual_sales
            continue
        assert min(*losses, row.gained_in_fair_weather) >= 0
        net_loss = sum(losses) - row.gained_in_fair_weather
        assert row.normal_weather_sales == row.actual_sales + net_loss


def test_segmentation_converges_to_compact_clusters(spark, medium_dir):
    counts = defaultdict(lambda: np.zeros(6))
    for location, bucket in fetch(
        medium_dir,
        f"""SELECT location_id, hour(order_ts) // 4 FROM ({LATEST_HEADERS_SQL})
            SEMI JOIN truck_location USING (location_id) WHERE order_ts IS NOT NULL""",
    ):
        counts[location][bucket] += 1
    result = location_segments(spark, medium_dir).toPandas()
    assert dict(zip(result.location_id, result.order_count)) == {
        k: v.sum() for k, v in counts.items()
    }
    profiles = np.array([counts[key] / counts[key].sum() for key in result.location_id])
    centroids = np.array(
        [profiles[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(result.distance) == pytest.approx(
        distances[result.index, result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (
        result.distance.sum() <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("different", [0, 1, 3, 4])
def test_distinct_profiles_get_separate_segments_up_to_cluster_count(spark, different):
    buckets = [*range(different), *[0] * 200] if different else []
    rows = [
        (n, 1, *(float(bucket == b) for b in range(6)))
        for n, bucket in enumerate(buckets)
    ]
    share_fields = ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    profiles = make_df(
        spark, f"location_id bigint, order_count bigint, {share_fields}", rows
    )
    actual = set(
        collect_sorted_rows(segment_locations(profiles), "segment", "distance")
    )
    assert actual == {(segment, 0) for segment in range(different)}


def test_returning_customers_score_higher(spark, medium_dir):
    result = loyalty_return_model(spark, medium_dir)
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (year(order_ts) < 2022) AS past_orders,
               max(order_ts::DATE) FILTER (year(order_ts) < 2022), bool_or(year(order_ts) = 2022)
        FROM ({LATEST_HEADERS_SQL}) WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING past_orders > 0"""
    assert_same_rows(
        collect_sorted_rows(result.drop("return_probability")),
        fetch(medium_dir, expected_sql),
    )
    scored = result.toPandas()
    scores = scored.return_probability.to_numpy()
    assert ((0 <= scores) & (scores <= 1)).all()
    assert (scores[scored.returned, None] > scores[~scored.returned]).mean() >= 0.8


def test_return_scores_ignore_orders_after_cutoff(spark, awkward_dir):
    orders = read_latest_headers(Export(spark, awkward_dir))
    assert_same_rows(
        collect_sorted_rows(predict_return_probabilities(orders).drop("returned")),
        collect_sorted_rows(
            predict_return_probabilities(orders.where("year(order_ts) < 2022")).drop(
                "returned"
            )
        ),
    )


def test_recent_customers_score_higher_without_training_data(spark):
    orders = [
        make_order_header(1, customer_id=1),
        make_order_header(2, customer_id=2, order_ts="2021-12-31 23:00"),
    ]
    earlier, later = collect_sorted_rows(
        predict_return_probabilities(table(spark, "order_header", orders))
    )
    assert 0 < earlier[-1] < later[-1] < 1


def test_recommendations_exclude_past_purchases_and_outperform_popularity(
    spark, medium_dir
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for customer, item, year in fetch(
        medium_dir,
        f"""SELECT customer_id, menu_item_id, year(order_ts)
            FROM ({LATEST_HEADERS_SQL}) JOIN ({LATEST_DETAILS_SQL}) USING (order_id)
            JOIN menu USING (menu_item_id)
            WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL""",
    ):
        (train_items if year < 2022 else holdout_items)[customer].add(item)
    recommendations = defaultdict(list)
    for customer, rank, item, score in collect_sorted_rows(
        menu_recommendations(spark, medium_dir)
    ):
        recommendations[customer].append((rank, item, score))
    assert set(recommendations) == set(train_items)

    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    hits = baseline_hits = 0
    for customer, rows in recommendations.items():
        ranks, items, scores = zip(*rows)
        assert ranks == (1, 2, 3, 4, 5) and len(set(items) - train_items[customer]) == 5
        assert list(scores) == sorted(scores, reverse=True)
        candidates = [
            item for item in popular_items if item not in train_items[customer]
        ]
        hits += len(holdout_items[customer].intersection(items))
        baseline_hits += len(holdout_items[customer].intersection(candidates[:5]))
    assert hits > baseline_hits


def test_recommendations_fall_back_to_remaining_menu_items(spark):
    rows = [(1, None, 1, 1), (2, 7, 2, 3), (2, 8, 3, 1), (3, 7, 2, 1)]
    schema = "customer_id bigint, truck_id bigint, menu_item_id bigint, times bigint"
    purchases = make_df(spark, schema, rows)
    menu = make_df(spark, "menu_item_id bigint", [(1,), (2,), (3,), (4,)])
    assert collect_sorted_rows(recommend(purchases, menu)) == [
        *[(1, 1, 2, 0), (1, 2, 3, 0), (1, 3, 4, 0)],
        *[(2, 1, 1, 0), (2, 2, 4, 0)],
        *[(3, 1, 3, 0.5), (3, 2, 1, 0), (3, 3, 4, 0)],
    ]
