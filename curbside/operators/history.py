"""Build SCD Type 2 validity periods from all records received for each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.columns import quoted
from curbside.operators.joins import join_aggregate
from curbside.session import materialize

# Keys with more rows than this are split up instead of being sorted in a single task.
HOT_KEY_ROWS = 100_000
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 100

_PERIOD_COLUMNS = ("key", "value", "version_number", "valid_from", "valid_to")


def build_scd2_history(
    df: DataFrame,
    key: str,
    time_col: str,
    time_slice: Column,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per ``key`` and period in which its other columns were unchanged.

    ``time_col`` is replaced by ``version_number``, ``valid_from`` and ``valid_to``, which is null
    for the current version. Rows with the same ``key`` and ``time_col`` must be exact duplicates.

    Keys with more than about ``hot_rows`` rows are processed in time slices and then merged.
    ``time_slice`` gives a row's slice index and must be non-decreasing over time. Slicing doesn't
    change a key's result, so a sample is enough to detect hot keys.
    """
    output_cols = [name for name in df.columns if name != time_col]
    values_sql = ", ".join(quoted(name) for name in output_cols if name != key)
    records = df.select(
        F.col(quoted(key)).alias("key"),
        F.expr(f"struct({values_sql}) AS value"),
        F.col(quoted(time_col)).alias("valid_from"),
        time_slice.alias("slice"),
    )
    hot_keys = _find_hot_keys(records, hot_rows)
    unsliced_periods = _build_validity_periods(
        records.join(hot_keys, "key", "left_anti"), "key"
    )
    sliced_periods = _build_validity_periods(
        records.join(hot_keys, "key", "left_semi").distinct(), "key, slice"
    )
    periods = unsliced_periods.select(*_PERIOD_COLUMNS).union(
        _merge_sliced_periods(materialize(sliced_periods, "history-slices"))
    )
    select_exprs = (
        f"key AS {quoted(key)}" if n == key else f"value.{quoted(n)}"
        for n in output_cols
    )
    return periods.selectExpr(*select_exprs, "version_number", "valid_from", "valid_to")


def _find_hot_keys(records: DataFrame, hot_rows: int) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS / hot_rows)
    counts = (
        records.select("key").dropna().sample(fraction, seed=0).groupBy("key").count()
    )
    return materialize(
        counts.filter(f"count > {hot_rows * fraction}").select("key"), "hot-keys"
    )


def _build_validity_periods(records: DataFrame, partition_by: str) -> DataFrame:
    over_clause = f"OVER (PARTITION BY {partition_by} ORDER BY valid_from)"
    return (
        records.selectExpr("*", f"value <=> lag(value) {over_clause} AS repeats")
        .filter("NOT repeats")
        .selectExpr(
            *records.columns,
            f"row_number() {over_clause} AS version_number",
            f"lead(valid_from) {over_clause} AS valid_to",
        )
    )


def _merge_sliced_periods(periods: DataFrame) -> DataFrame:
    """Merge per-slice periods into each key's full history, sorting only one row per slice."""
    slice_window = "PARTITION BY key ORDER BY slice"
    later_slices_window = (
        f"{slice_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    slice_summaries = (
        periods.groupBy("key", "slice")
        .agg(
            F.expr("count(*) AS periods"),
            F.expr("min_by(value, valid_from) AS opening"),
            F.expr("max_by(value, valid_from) AS closing"),
            F.expr("min(valid_from) AS first_start"),
            F.expr("min(valid_to) AS second_start"),
        )
        .selectExpr("*", f"opening <=> lag(closing) OVER ({slice_window}) AS continues")
        .selectExpr(
            "key",
            "slice",
            "continues",
            f"sum(periods - int(continues)) OVER ({slice_window}) - periods AS earlier_versions",
            f"min(IF(continues, second_start, first_start)) OVER ({later_slices_window}) AS next_start",
        )
    )
    return (
        join_aggregate(periods, slice_summaries, "key", "slice")
        .filter("version_number > 1 OR NOT continues")
        .withColumn("version_number", F.expr("int(earlier_versions + version_number)"))
        .withColumn("valid_to", F.coalesce("valid_to", "next_start"))
        .select(*_PERIOD_COLUMNS)
    )
