"""Recommend menu items to loyalty customers based on what others at their primary truck buy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from curbside.functions.clock import timestamp_ntz_lit
from curbside.operators.joins import join_aggregate
from curbside.plans.orders import (
    join_on_order,
    read_latest_details,
    read_latest_headers,
)
from curbside.session import materialize
from curbside.sources.export import Export

NUM_RECOMMENDATIONS = 5
TRAINING_CUTOFF = datetime(2022, 1, 1)


def count_purchases(
    order_lines: DataFrame, orders: DataFrame, menu: DataFrame
) -> DataFrame:
    """Count purchases per customer, truck and menu item as ``times``."""
    loyalty_orders = orders.select("order_id", "customer_id", "truck_id").filter(
        "customer_id IS NOT NULL"
    )
    return (
        join_on_order(
            order_lines.join(menu, "menu_item_id", "left_semi"), loyalty_orders
        )
        .groupBy("customer_id", "truck_id", "menu_item_id")
        .agg(F.count("*").alias("times"))
    )


def recommend(
    purchases: DataFrame, menu: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the ``top_n`` highest-scoring items that each customer has not yet purchased.

    Customers of the same truck have access to the same nearby trucks, so an item's ``score`` is the
    share of customers at the customer's primary truck who bought it at any truck. The menu is
    ranked once per truck to avoid a cross join of customers and items.
    """
    purchases = materialize(purchases, "purchases")
    purchased_items = purchases.groupBy("customer_id").agg(
        F.collect_set("menu_item_id").alias("bought")
    )
    purchase_counts = purchases.groupBy("customer_id", "truck_id").agg(
        F.sum("times").alias("times")
    )
    visits = join_aggregate(purchase_counts, purchased_items, "customer_id")
    scores = materialize(_compute_buyer_shares(visits), "item-scores")

    primary_truck_sql = (
        "min_by(truck_id, struct(truck_id IS NULL, -times, truck_id)) AS truck_id"
    )
    customers = (
        purchase_counts.groupBy("customer_id")
        .agg(F.expr(primary_truck_sql))
        .join(purchased_items, "customer_id")
    )
    truck_rankings = _collect_ranked_items(scores.groupBy("truck_id"), "score")
    fallback = _rank_by_popularity(menu, purchases).scalar()
    ranked_items = F.array_union(F.coalesce("ranked", F.array()), fallback)
    return (
        join_aggregate(customers, truck_rankings, "truck_id", how="left")
        .withColumn("chosen", F.slice(F.array_except(ranked_items, "bought"), 1, top_n))
        .select("*", F.posexplode("chosen").alias("position", "menu_item_id"))
        .join(scores, ["truck_id", "menu_item_id"], "left")
        .selectExpr(
            "customer_id",
            "position + 1 AS item_rank",
            "menu_item_id",
            "zeroifnull(score) AS score",
        )
    )


def _compute_buyer_shares(visits: DataFrame) -> DataFrame:
    visitor_counts = visits.groupBy("truck_id").agg(F.count("*").alias("visitors"))
    return (
        visits.select("truck_id", F.explode("bought").alias("menu_item_id"))
        .groupBy("truck_id", "menu_item_id")
        .count()
        .join(visitor_counts, "truck_id")
        .selectExpr("truck_id", "menu_item_id", "count / visitors AS score")
    )


def _rank_by_popularity(menu: DataFrame, purchases: DataFrame) -> DataFrame:
    buyer_counts = purchases.groupBy("menu_item_id").agg(
        F.count_distinct("customer_id").alias("buyers")
    )
    return _collect_ranked_items(
        menu.join(buyer_counts, "menu_item_id", "left").groupBy(), "zeroifnull(buyers)"
    )


def _collect_ranked_items(grouped_items: GroupedData, score_sql: str) -> DataFrame:
    """Collect each group's item IDs as ``ranked``, by descending score. Menu size bounds the array."""
    return grouped_items.agg(
        F.expr(
            f"sort_array(collect_list(struct(-{score_sql}, menu_item_id))).menu_item_id AS ranked"
        )
    )


def menu_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new items to each loyalty customer based on purchases before 2022."""
    export = Export(spark, data_dir)
    training_orders = read_latest_headers(export).filter(
        F.col("order_ts") < timestamp_ntz_lit(TRAINING_CUTOFF)
    )
    menu = export.table("menu")
    return recommend(
        count_purchases(read_latest_details(export), training_orders, menu), menu
    )
