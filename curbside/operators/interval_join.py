"""Joining rows that have the same key and lie close together in time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import time_bucket_index


@dataclass(frozen=True)
class IntervalJoin:
    """Rows match if their ``key`` is equal and their times are at most ``distance`` apart.

    An outer join can't be split where its right side is hot. So the pairs come from an inner join,
    and whether a row has any is decided against a few stretches of time per key.
    """

    key: str
    left_time: str
    right_time: str
    distance: timedelta

    def pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """All matching pairs. Only rows of neighbouring time slots are compared."""
        ours = F.col(self.left_time)
        theirs = F.col(self.right_time)
        width = 2 * self.distance
        earliest = time_bucket_index(theirs - self.distance, width)
        offers = right.withColumn("_slot", F.explode(F.array(earliest, earliest + 1)))
        return (
            left.withColumn("_slot", time_bucket_index(ours, width))
            .join(offers, [self.key, "_slot"])
            .filter(F.abs(ours - theirs) <= self.distance)
            .drop("_slot")
        )

    def matched(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """The left rows that have a match."""
        return left.join(self._stretches(right), self._is_within(), "left_semi")

    def unmatched(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """The left rows that have none."""
        return left.join(self._stretches(right), self._is_within(), "left_anti")

    def _stretches(self, right: DataFrame) -> DataFrame:
        """The times that each key's rows reach. Those of one slot leave no gap between them."""
        theirs = F.col(self.right_time)
        slot = time_bucket_index(theirs, 2 * self.distance)
        return right.groupBy(F.col(self.key).alias("_key"), slot).agg(
            (F.min(theirs) - self.distance).alias("_from"),
            (F.max(theirs) + self.distance).alias("_to"),
        )

    def _is_within(self) -> Column:
        return F.expr(
            f"`{self.key}` = _key AND `{self.left_time}` BETWEEN _from AND _to"
        )
