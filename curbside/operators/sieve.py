"""A bitmap filter for pre-filtering rows against a large key set without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from curbside.operators.columns import quoted
from curbside.session import Materializer

# Caps the bitmap at 32 MB regardless of key count. Prime, so IDs with any stride spread evenly.
SLOTS = (1 << 28) - 57
# Below this threshold Spark broadcasts the keys directly, so a bitmap filter has no benefit.
MIN_KEYS = 20_000
_WORDS_PER_PAGE = 8
_PAGE_BITS = 64 * _WORDS_PER_PAGE


@dataclass(frozen=True)
class BitmapFilter:
    """A bounded-size bitmap in which each key sets the bit at its ``slot``.

    Other keys, including null, may collide on a slot, so candidate rows still need an exact join
    or aggregation. False positives from a saturated filter cost time but never change a result.
    """

    slot: str
    pages: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BitmapFilter:
        """Build a filter from the values of ``key``. It is lazy and rereads ``df`` on each use."""
        is_integral = isinstance(df.schema[key].dataType, IntegralType)
        key_expr = (
            f"coalesce({quoted(key)}, 0L)"
            if is_integral
            else f"xxhash64({quoted(key)})"
        )
        slot = f"pmod({key_expr}, {SLOTS})"
        words_sql = ", ".join(
            f"bit_or(IF(_word = {word_index}, _bit, 0L))"
            for word_index in range(_WORDS_PER_PAGE)
        )
        bits_df = df.selectExpr(
            f"{slot} DIV {_PAGE_BITS} AS _page",
            f"{slot} % {_PAGE_BITS} DIV 64 AS _word",
            f"shiftleft(1L, int({slot} % 64)) AS _bit",
        )
        return cls(
            slot, bits_df.groupBy("_page").agg(F.expr(f"array({words_sql}) AS _words"))
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> BitmapFilter:
        """Build a filter that matches all duplicate ``key`` values, possibly with false positives.

        Integer keys are grouped into buckets of 32 consecutive values, one bit per key. Bitwise
        aggregates identify the keys that occur an even number of times. What remains of the sum of
        the bits represents additional duplicate pairs, and each carry shifts such a pair's bit
        left by at most one position.
        """
        if not isinstance(df.schema[key].dataType, IntegralType):
            return cls.of(
                df.groupBy(key).agg(F.count("*").alias("_n")).filter("_n > 1"), key
            )
        key_expr = f"coalesce({quoted(key)}, 0L)"
        buckets = (
            df.selectExpr(
                f"{key_expr} & -32 AS low",
                f"shiftleft(1L, int({key_expr} & 31)) AS bit",
            )
            .groupBy("low")
            .agg(
                F.expr("bit_or(bit) AS seen"),
                F.expr("bit_or(bit) ^ bit_xor(bit) AS even"),
                F.expr("try_sum(bit) AS total"),
                F.expr("count(*) - bit_count(bit_or(bit)) AS copies"),
            )
            .filter("copies > 0")
            .withColumn("pairs", F.expr("coalesce((total - seen - even) DIV 2, -1L)"))
            .withColumn(
                "carries", F.expr("(copies - bit_count(even)) DIV 2 - bit_count(pairs)")
            )
        )
        may_have_extra_pair = (
            "shiftleft(pairs >> place, int(greatest(63 - carries, 0))) != 0"
        )
        candidate_keys = buckets.selectExpr(
            "*", "explode(sequence(0, 31)) AS place"
        ).filter(f"getbit(IF({may_have_extra_pair}, seen, even), place) = 1")
        return cls.of(candidate_keys.selectExpr(f"low + place AS {quoted(key)}"), key)

    def stored(self, materializer: Materializer) -> BitmapFilter:
        """Return a materialized copy of the filter to keep downstream query plans small."""
        return BitmapFilter(self.slot, materializer(self.pages))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the key set, plus any false positives."""
        return self._with_bit(df, 1)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`candidates`."""
        return self._with_bit(df, 0)

    def _with_bit(self, df: DataFrame, bit: int) -> DataFrame:
        join_condition = F.expr(f"{self.slot} DIV {_PAGE_BITS} = _page")
        word = f"coalesce(_words[int({self.slot} % {_PAGE_BITS} DIV 64)], 0L)"
        joined = df.join(F.broadcast(self.pages), join_condition, "left")
        return joined.filter(f"getbit({word}, int({self.slot} % 64)) = {bit}").drop(
            "_page", "_words"
        )
