"""Time series operators, applied per key.

Each key's rows are sorted in a single task, so use a calendar grain that bounds the rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def find_date_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``missing_days`` for each gap in a key's dates."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.select(*keys, date_col)
        .distinct()
        .select(
            *keys,
            F.date_add(date_col, 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            (F.datediff(next_date, date_col) - 1).alias("missing_days"),
        )
        .where("missing_days > 0")
    )


def date_range_window(
    keys: Sequence[str], date_col: str, start: int, end: int
) -> WindowSpec:
    """Return a per-key range window from ``start`` to ``end`` days relative to each row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def smooth_exponentially(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed``, the EWMA with factor ``alpha``, and ``forecast``, its previous value.

    Each result depends on the previous one, a recurrence that window functions cannot express.
    """

    def smooth_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date_col)
        level = pdf[value_col].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pdf.assign(forecast=level.shift(), smoothed=level)

    schema = (
        StructType([*df.schema]).add("forecast", "double").add("smoothed", "double")
    )
    return df.groupBy(*keys).applyInPandas(smooth_group, schema)
