"""Level-wise frequent itemset mining using joins.

Each frequent itemset has a projected database: the items following its last item in each basket
that contains it (Agarwal, Aggarwal and Prasad, "A Tree Projection Algorithm", 2001). Projections
grow with the data, so they are kept as DataFrame rows. FP-growth would collect them per item in a
single task's memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import interim, materialize


def find_frequent_itemsets(
    baskets: DataFrame, items_col: str, min_count: int
) -> DataFrame:
    """Return the sorted ``items`` and support count of each itemset in at least ``min_count`` baskets.

    ``items_col`` must contain arrays of distinct values. Baskets and itemsets have no size limit.
    """
    empty_itemset = F.array().cast(baskets.schema[items_col].dataType).alias("items")
    projected = baskets.select(
        empty_itemset, F.sort_array(items_col).alias("rest"), F.lit(1).alias("sets")
    )
    with interim(baskets.sparkSession) as store:
        levels = [store(_find_frequent_extensions(projected, min_count))]
        while not levels[-1].isEmpty():
            extensions = (
                levels[-1]
                .groupBy("items")
                .agg(F.collect_list("added").alias("options"))
            )
            projected = store(_extend_itemsets(projected, store(extensions)))
            levels.append(store(_find_frequent_extensions(projected, min_count)))
        itemsets = reduce(DataFrame.union, levels)
        return materialize(
            itemsets.selectExpr("array_append(items, added) AS items", "sets")
        )


def _find_frequent_extensions(projected: DataFrame, min_count: int) -> DataFrame:
    """Find each itemset's single-item extensions (``added``) that meet the minimum support count."""
    return (
        projected.selectExpr("items", "explode(rest) AS added", "sets")
        .groupBy("items", "added")
        .agg(F.sum("sets").alias("sets"))
        .filter(F.col("sets") >= min_count)
    )


def _extend_itemsets(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Project the next level, pruning infrequent extensions since their supersets can't be frequent."""
    return (
        projected.join(extensions, "items")
        .selectExpr("items", "array_intersect(rest, options) AS rest", "sets")
        .selectExpr("*", "posexplode(rest) AS (place, added)")
        .filter("place + 1 < size(rest)")
        .groupBy(
            F.expr("array_append(items, added) AS items"),
            F.expr("slice(rest, place + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("sets").alias("sets"))
    )
