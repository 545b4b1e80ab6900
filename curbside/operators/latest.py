"""Deduplicate to the latest record per key.

Rows with the same key and timestamp must be exact duplicates. All variants reduce each key to one
row per task before the shuffle, so a hot key's versions are never all sent to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.columns import quoted
from curbside.operators.sieve import BitmapFilter


def latest(rows: DataFrame, key: str, by: str = "landed_at") -> DataFrame:
    """Return the row with the greatest ``by`` for each ``key``. Unused columns are pruned."""
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(by)} DESC)"
    )
    return (
        rows.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def get_latest_with_totals(
    rows: DataFrame, key: str, by: str, **totals: str
) -> DataFrame:
    """Like :func:`latest`, but add or replace columns with the per-key SQL aggregates in ``totals``.

    Each column is aggregated separately, so Spark avoids a sort as long as none is a string.
    """
    value_cols = [name for name in rows.columns if name != key and name not in totals]
    aggregates = {
        name: f"max_by({quoted(name)}, {quoted(by)})" for name in value_cols
    } | totals
    return rows.groupBy(key).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def get_latest_with_sums(
    rows: DataFrame,
    key: str,
    by: str,
    summed: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Return the latest record per key of ``prepare(rows)``, with per-key totals for ``summed``.

    Only rows with potentially duplicate keys are aggregated; for the rest, only the key is counted.
    ``prepare`` runs on each subset separately. It may add columns and filter rows, but must not
    duplicate rows.
    """
    duplicate_filter = BitmapFilter.of_repeats(rows, key)
    sum_exprs = {name: f"sum({quoted(name)})" for name in summed}
    deduplicated_df = get_latest_with_totals(
        prepare(duplicate_filter.candidates(rows)), key, by, **sum_exprs
    )
    return prepare(duplicate_filter.others(rows)).unionByName(deduplicated_df)
