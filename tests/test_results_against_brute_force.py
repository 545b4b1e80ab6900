"""Compare reports that have no reference SQL against brute-force Python implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from curbside.jobs.catalog import weather_preview
from curbside.plans.baskets import frequent_item_sets, find_frequent_basket_itemsets
from curbside.plans.estimates import (
    approx_distinct_customers,
    approx_order_value_quantiles,
    estimate_distinct_customers,
    build_customer_sketches,
    estimate_order_value_quantiles,
)
from curbside.plans.loyalty import loyalty_identity_groups
from curbside.plans.orders import LATEST_DETAILS_SQL, LATEST_HEADERS_SQL
from curbside.plans.raw_quality import CITY_COLUMN_BY_TABLE, city_name_suggestions
from tests.brute_force import edit_distance, find_connected_components
from tests.builders import make_df, masters
from tests.compare import assert_same_rows, fetch, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def test_preview_returns_up_to_100_source_rows(spark, data_dir):
    source_rows = Counter(fetch(data_dir, "FROM postal_codes"))
    preview_rows = Counter(collect_sorted_rows(weather_preview(spark, data_dir)))
    assert preview_rows <= source_rows and preview_rows.total() == min(
        100, source_rows.total()
    )


def test_city_suggestions(spark, data_dir):
    cities = {city for (city,) in fetch(data_dir, "SELECT city FROM country_city")}
    expected = []
    for source, column in CITY_COLUMN_BY_TABLE.items():
        for raw_name, count in fetch(
            data_dir, f"SELECT {column}, count(*) FROM {source} GROUP BY 1"
        ):
            if raw_name is not None and raw_name not in cities:
                normalized = raw_name.strip(" ").lower()
                distance, city = min(
                    (edit_distance(normalized, c.strip(" ").lower()), c) for c in cities
                )
                suggestion = (city, distance) if distance <= 3 else (None, None)
                expected.append((source, raw_name, count, *suggestion))
    assert_same_rows(
        collect_sorted_rows(city_name_suggestions(spark, data_dir)), expected
    )


def test_identity_groups(spark, data_dir):
    contacts = defaultdict(set)
    select_clause = (
        "SELECT customer_id, coalesce(e_mail, ''), coalesce(phone_number, '')"
    )
    for account, raw_email, raw_phone in fetch(
        data_dir, f"{select_clause} FROM customer_loyalty"
    ):
        email, phone = raw_email.strip(" ").encode().lower(), re.sub(
            "[^0-9]", "", raw_phone
        )
        contacts[account] |= {value for value in (email, phone) if value}
    edges = [(a, b) for a, b in combinations(contacts, 2) if contacts[a] & contacts[b]]
    groups = find_connected_components([*edges, *zip(contacts, contacts)])
    sizes = Counter(groups.values())
    expected = [(account, group, sizes[group]) for account, group in groups.items()]
    assert_same_rows(
        collect_sorted_rows(loyalty_identity_groups(spark, data_dir)), expected
    )


def test_frequent_item_sets(spark, data_dir):
    orders_by_item = defaultdict(set)
    lines = fetch(
        data_dir, f"SELECT order_id, menu_item_id FROM ({LATEST_DETAILS_SQL})"
    )
    for order, item in lines:
        if order is not None and item is not None:
            orders_by_item[item].add(order)
    all_orders = set().union(*orders_by_item.values())

    def extend_itemset(prefix, orders):
        for item in sorted(
            candidate
            for candidate in orders_by_item
            if not prefix or candidate > prefix[-1]
        ):
            matches = orders & orders_by_item[item]
            itemset = [*prefix, item]
            if len(matches) >= 5 and len(matches) * 500 >= len(all_orders):
                yield ",".join(map(str, itemset)), len(itemset), len(matches), len(
                    matches
                ) / len(all_orders)
                yield from extend_itemset(itemset, matches)

    assert_same_rows(
        collect_sorted_rows(frequent_item_sets(spark, data_dir)),
        list(extend_itemset([], all_orders)),
    )


@pytest.mark.parametrize(("others", "found"), [(3493, True), (3494, False)])
def test_support_threshold_is_inclusive(spark, others, found):
    orders = make_df(spark, "items array<bigint>", [([10, 9],)] * 7 + [([1],)] * others)
    assert (
        ("9,10",)
        in collect_sorted_rows(find_frequent_basket_itemsets(orders), "item_ids")
    ) is found


def test_no_frequent_itemsets_below_min_basket_count(spark):
    assert find_frequent_basket_itemsets(
        make_df(spark, "items array<bigint>", [([1],)] * 4)
    ).isEmpty()


def test_approx_distinct_customers_within_tolerance(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT primary_city, country, date_trunc('month', order_ts)::DATE AS month, count(*),
                   count(DISTINCT customer_id)
            FROM ({LATEST_HEADERS_SQL}) JOIN truck USING (truck_id)
            WHERE order_ts IS NOT NULL AND customer_id IS NOT NULL
            GROUP BY primary_city, country, ROLLUP (month)""",
    )
    estimates = {
        row[:4]: row[4] for row in approx_distinct_customers(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:4] for row in exact}
    assert all(
        estimates[row[:4]] == pytest.approx(row[4], rel=0.05, abs=2) for row in exact
    )


def test_sketches_have_bounded_size_and_deduplicate_across_months(spark):
    orders = spark.range(300_000).selectExpr(
        "1L AS truck_id",
        "id % 200000 AS customer_id",
        "make_timestamp_ntz(2021, 1 + int(id DIV 150000), 1, 0, 0, 0) AS order_ts",
    )
    sketches = build_customer_sketches(orders, masters(spark).truck)
    assert all(len(row.customers) < 17_000 for row in sketches.collect())
    estimates = [
        row[-1] for row in collect_sorted_rows(estimate_distinct_customers(sketches))
    ]
    assert estimates == pytest.approx([200_000, 150_000, 150_000], rel=0.05)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    groups = fetch(
        data_dir,
        f"""SELECT truck_id, year(order_ts), list(order_total) FROM ({LATEST_HEADERS_SQL})
            WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL AND order_total IS NOT NULL
            GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(approx_order_value_quantiles(spark, data_dir))
    for (truck, year, totals), row in zip(groups, estimates, strict=True):
        assert row[:3] == (truck, year, len(totals))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in totals
            assert (
                sum(total < value for total in totals) / len(totals) <= quantile + 0.005
            )
            assert (
                sum(total <= value for total in totals) / len(totals)
                >= quantile - 0.005
            )


def test_quantiles_remain_accurate_after_sketch_compression(spark):
    orders = spark.range(100_000).selectExpr(
        "1 AS truck_id",
        "TIMESTAMP_NTZ '2021-05-01' AS order_ts",
        "CAST(id * 7919 % 100000 AS decimal(18,2)) AS order_total",
    )
    estimates = [
        int(value) for value in estimate_order_value_quantiles(orders).first()[3:]
    ]
    assert estimates == pytest.approx([50_000, 90_000, 99_000], abs=500)
