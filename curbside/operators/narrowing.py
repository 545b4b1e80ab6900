"""Prune a large history table to the rows a batch can affect, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from curbside.operators.columns import quoted
from curbside.operators.joins import join_nulls_equal
from curbside.operators.sieve import MIN_KEYS, BitmapFilter
from curbside.session import Materializer, materialize

SEARCHABLE_TYPES = (IntegralType, DateType, TimestampNTZType)
# Maximum number of range predicates per scan. Ranges are split at the widest gaps in the batch's keys.
MAX_RANGES = 16
# Keys within about 0.1% of each other share a bucket, so there are fewer than 100,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024


@dataclass(frozen=True)
class KeyFilter:
    """A batch's distinct key values and the range predicates that cover them.

    The ranges let the Parquet scan skip row groups, and a late-arriving key gets its own range
    instead of widening another. The keys are materialized, so Spark picks the join strategy from
    their actual size. Large key sets also get a bitmap filter (``sieve``), which prunes non-matching
    rows within the ranges before the join's shuffle.
    """

    in_ranges: str
    keys: DataFrame
    has_null: bool
    sieve: BitmapFilter | None = None

    @classmethod
    def of(
        cls, batch: DataFrame, key: str, store: Materializer = materialize
    ) -> KeyFilter:
        """Build a filter for ``key``, whose type must be one of ``SEARCHABLE_TYPES``."""
        key_type, key = batch.schema[key].dataType, quoted(key)
        if not isinstance(key_type, SEARCHABLE_TYPES):
            raise TypeError(
                f"cannot search by {key}, which is a {key_type.simpleString()}"
            )
        keys = store(batch.select(key).distinct())
        numeric_key = f"double({key if isinstance(key_type, IntegralType) else f'timestamp({key})'})"
        bucket = F.expr(
            f"floor(signum({numeric_key}) * log1p(abs({numeric_key})) * {_BUCKETS_PER_LOG_UNIT})"
        )
        bucket_stats = (
            keys.groupBy(bucket).agg(F.min(key), F.max(key), F.count("*")).collect()
        )
        ranges = [row[1:3] for row in bucket_stats]
        is_large = sum(row[3] for row in bucket_stats) >= MIN_KEYS
        bitmap_filter = BitmapFilter.of(keys, *keys.columns) if is_large else None

        sql_type = key_type.simpleString()
        has_null = (None, None) in ranges
        predicates = [f"{key} IS NULL"] * has_null + [
            f"{key} >= '{low}'::{sql_type} AND {key} <= '{high}'::{sql_type}"
            for low, high in _compute_covering_ranges(
                sorted({*ranges} - {(None, None)})
            )
        ]
        return cls(" OR ".join(predicates) or "false", keys, has_null, bitmap_filter)

    def without(self, df: DataFrame, store: Materializer = materialize) -> KeyFilter:
        """Return a filter excluding null and any keys found in ``df``. The ranges are unchanged."""
        keys = store(self.keys.dropna().join(df, self.keys.columns, "left_anti"))
        return KeyFilter(
            self.in_ranges,
            keys,
            False,
            self.sieve and BitmapFilter.of(keys, *keys.columns),
        )

    def can_sift(self, history: DataFrame) -> bool:
        """Return whether a bitmap filter exists and key types match, so equal keys map to the same bits."""
        (key,) = self.keys.schema
        return (
            self.sieve is not None and history.schema[key.name].dataType == key.dataType
        )

    def roughly(self, history: DataFrame) -> DataFrame:
        """Return a superset of the rows from :meth:`narrow`, without a shuffle."""
        in_range_df = history.filter(self.in_ranges)
        return (
            self.sieve.candidates(in_range_df)
            if self.can_sift(history)
            else in_range_df
        )

    def narrow(self, history: DataFrame) -> DataFrame:
        """Return the rows of ``history`` whose key is in the batch, using null-safe matching."""
        join = join_nulls_equal if self.has_null else DataFrame.join
        # No bitmap filter means few keys, so force a broadcast. Spark's size estimate can be far too high.
        keys = self.keys if self.sieve else F.broadcast(self.keys)
        matched_df = join(self.roughly(history), keys, keys.columns, "left_semi")
        return matched_df.selectExpr(*map(quoted, history.columns))


def _compute_covering_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted (low, high) ``ranges`` into at most ``MAX_RANGES``, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    boundaries = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]


def build_date_predicate(column: str, dates: Sequence[date | None]) -> str:
    """Build a SQL predicate for ``dates`` that can be pushed down to the scan. ``None`` matches null."""
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in dates if day is not None
    )
    predicates = [f"{quoted(column)} IN ({date_literals})"] if date_literals else []
    if None in dates:
        predicates.append(f"{quoted(column)} IS NULL")
    return " OR ".join(predicates) or "false"
