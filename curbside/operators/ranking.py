"""Per-group order statistics that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import join_nulls_equal

# Resolution of the median histogram: values within about 0.4% of each other share a bucket.
_BUCKETS_PER_LOG_UNIT = 256


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median of non-null ``value_col`` values as a double in ``output_col``.

    Spark's built-in ``median`` holds all values of a group in one task's memory. This uses a
    log-scale histogram to find the bucket containing the median and sorts only that bucket.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("_rows").over(group_window)
    bucket_offset = F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows")
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_middle", group_size / 2 - bucket_offset)
        .filter(F.col("_middle").between(0, F.col("_rows")))
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        join_nulls_equal(value_counts, median_buckets, [*keys, "_band"])
        .withColumn("_through", F.sum("_rows").over(bucket_window))
        .filter("_middle BETWEEN _through - _rows AND _through")
        .groupBy(*keys)
        .agg(F.avg(value_col).cast("double").alias(output_col))
    )
