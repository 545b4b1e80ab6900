"""Join helpers shared across plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    suffix: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join, keeping all columns and appending ``suffix`` to conflicting right column names.

    Each entry of ``on`` is a shared column name or a (left name, right name) pair.
    """
    left_names = {name.lower() for name in left.columns}
    right_aliases = {
        name: name + suffix if name.lower() in left_names else name
        for name in right.columns
    }
    if len(left_names | {name.lower() for name in right_aliases.values()}) < len(
        left_names
    ) + len(right_aliases):
        raise ValueError(f"the suffix {suffix!r} does not make the column names unique")
    key_pairs = [(key, key) if isinstance(key, str) else key for key in on]
    condition = [
        F.col(left_key) == F.col(right_aliases[right_key])
        for left_key, right_key in key_pairs
    ]
    return left.join(right.toDF(*right_aliases.values()), condition, how)


def join_nulls_equal(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, on, how)``, but with null-safe equality on the join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how.startswith(("right", "full", "outer")):
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, right_aliases[name]) for name in on}
        )
    return joined_df.drop(*right_aliases.values())


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``key`` is in ``lookup_df``, without duplicating rows."""
    lookup_keys = lookup_df.select(key).distinct().withColumn(flag_col, F.lit(True))
    return df.join(lookup_keys, key, "left").fillna(False, [flag_col])


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a large ``aggregate_df`` with one row per ``key``, allowing for key skew.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A side just grouped by the join key doesn't, so a single task would process all rows of
    a hot key. Wrapping the key in a no-op expression forces Spark to reshuffle the aggregated side.
    """
    rekeyed_df = aggregate_df.withColumns(
        {name: F.greatest(name, name) for name in key}
    )
    return df.join(rekeyed_df, [*key], how)


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before ``left_time``.

    Nulls never match, and unmatched left rows are kept. Both sides are unioned and sorted per key
    rather than joined pairwise, so aggregate them to a calendar grain first.
    """
    value_cols = [name for name in right.columns if name not in on]
    right_records = right.dropna(subset=[*on, right_time]).select(
        *on, F.col(right_time).alias(left_time), F.struct(*value_cols).alias("_offer")
    )
    is_left = F.col("_offer").isNull()
    running_window = (
        Window.partitionBy(*on)
        .orderBy(left_time, is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.unionByName(right_records, allowMissingColumns=True)
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(running_window))
        .filter(is_left)
        .select(*left.columns, "_match.*")
    )
