"""Pairwise item co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Baskets are split into blocks of this size, limiting each row to the item pairs of two blocks.
_ITEMS_PER_BLOCK = 256


def count_cooccurrences(baskets: DataFrame, items_col: str) -> DataFrame:
    """Count the baskets containing each observed pair ``item_a <= item_b`` as ``sets``.

    ``items_col`` must contain arrays of distinct values. A self-pair gives that item's frequency.
    Block pairs are aggregated first, which combines identical small baskets and distributes large
    ones across tasks.
    """
    blocks_sql = f"""
        transform(sequence(1, size(items), {_ITEMS_PER_BLOCK}),
                  start -> slice(items, start, {_ITEMS_PER_BLOCK})) AS blocks"""
    return (
        baskets.select(F.sort_array(items_col).alias("items"))
        .filter("size(items) > 0")
        .selectExpr(blocks_sql)
        .selectExpr("blocks", "posexplode(blocks) AS (place, block_a)")
        .selectExpr(
            "block_a", "explode(slice(blocks, place + 1, size(blocks))) AS block_b"
        )
        .groupBy("block_a", "block_b")
        .count()
        .selectExpr("explode(block_a) AS item_a", "block_b", "count")
        .selectExpr("item_a", "explode(block_b) AS item_b", "count")
        .filter("item_a <= item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("sets"))
    )
