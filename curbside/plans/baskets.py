"""Market basket analysis. A basket is the set of distinct menu items in one order."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.exact import safe_divide
from curbside.operators.cooccurrence import count_cooccurrences
from curbside.operators.itemsets import find_frequent_itemsets
from curbside.plans.orders import LATEST_DETAILS_SQL, read_latest_details
from curbside.session import materialize
from curbside.sources.export import Export

MIN_SUPPORT = Decimal("0.002")
MIN_BASKETS = 5


def build_baskets(lines: DataFrame) -> DataFrame:
    """Collect the distinct menu items of each order into ``items``.

    The sets are partially aggregated before the shuffle, so basket size is bounded by the number
    of distinct items regardless of how many lines an order has.
    """
    valid_lines = lines.dropna(subset=["order_id", "menu_item_id"])
    baskets = valid_lines.groupBy("order_id").agg(
        F.collect_set("menu_item_id").alias("items")
    )
    return materialize(baskets.select("items"), "baskets")


def compute_item_affinities(baskets: DataFrame) -> DataFrame:
    """Compute confidence and lift for each pair of items that co-occur in a basket."""
    counts = materialize(count_cooccurrences(baskets, "items"), "item-pairs")

    def get_item_counts(side: str) -> DataFrame:
        return counts.filter("item_a = item_b").selectExpr(
            f"item_{side}", f"sets AS baskets_{side}"
        )

    confidence = safe_divide("baskets_both", "baskets_a")
    return (
        counts.filter("item_a < item_b")
        .join(get_item_counts("a"), "item_a")
        .join(get_item_counts("b"), "item_b")
        .selectExpr(
            "item_a", "item_b", "sets AS baskets_both", "baskets_a", "baskets_b"
        )
        .withColumn("confidence", confidence)
        .withColumn("lift", safe_divide(confidence * baskets.count(), "baskets_b"))
    )


def find_frequent_basket_itemsets(
    baskets: DataFrame,
    min_support: Decimal = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return all itemsets that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return find_frequent_itemsets(baskets, "items", min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("item_ids"),
        F.size("items").alias("set_size"),
        F.col("sets").alias("basket_count"),
        safe_divide("sets", F.lit(total_baskets)).alias("support"),
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of menu items that are bought together, with confidence and lift."""
    return compute_item_affinities(
        build_baskets(read_latest_details(Export(spark, data_dir)))
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent menu itemsets as candidates for combo meals."""
    return find_frequent_basket_itemsets(
        build_baskets(read_latest_details(Export(spark, data_dir)))
    )


_BASKET_ITEMS_SQL = f"""
SELECT DISTINCT order_id, menu_item_id AS item FROM ({LATEST_DETAILS_SQL})
WHERE order_id IS NOT NULL AND menu_item_id IS NOT NULL
"""

ITEM_AFFINITIES_SQL = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM ({_BASKET_ITEMS_SQL}))
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets_both, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
"""
