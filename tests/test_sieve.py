from __future__ import annotations

from random import Random

import pytest

from curbside.operators.latest import get_latest_with_sums
from curbside.operators.merge import MergeRule
from curbside.operators.sieve import SLOTS, BitmapFilter
from curbside.tables.keyed import AmbiguousMergeError
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.test_tables import collect_key_values, keyed, pairs


@pytest.fixture
def crowded(monkeypatch):
    """Enable bitmap filters for any key count and shrink the bitmap so most keys collide."""
    monkeypatch.setattr("curbside.operators.sieve.SLOTS", 3)
    for module in ("operators.narrowing", "tables.keyed"):
        monkeypatch.setattr(f"curbside.{module}.MIN_KEYS", 0)


@pytest.mark.parametrize(
    ("key_type", "keys", "sharing", "others"),
    [
        (
            "bigint",
            [None, -1, 63, 512, 2**63 - 1, -(2**63)],
            [0, SLOTS + 63],
            [1, 64, 511, 10**6],
        ),
        ("date", [None, "2021-05-01"], [], ["2021-05-02"]),
    ],
)
def test_bitmap_filter_matches_every_key_and_preserves_all_rows(
    spark, key_type, keys, sharing, others
):
    def make_keys_df(values):
        return make_df(spark, f"k {key_type}", zip(values))

    bitmap_filter = BitmapFilter.of(make_keys_df(keys), "k")
    df = make_keys_df(keys * 2 + sharing + others)
    assert collect_sorted_rows(bitmap_filter.candidates(df)) == collect_sorted_rows(
        make_keys_df(keys * 2 + sharing)
    )
    assert collect_sorted_rows(bitmap_filter.others(df)) == collect_sorted_rows(
        make_keys_df(others)
    )


def test_bitmap_filter_matches_every_duplicate_regardless_of_adjacent_key_counts(spark):
    rng = Random(1)
    key_counts = {
        key: rng.choice([0, *[1] * 40, 2, 2, 3, 3, 4, 5, 9])
        for key in range(-2_000, 2_000)
    }
    key_counts |= {None: 2, 2**63 - 1: 3, -(2**63): 2, 4_096: 129, 8_191: 257}
    df = make_df(
        spark, "k bigint", [(key,) for key, n in key_counts.items() for _ in range(n)]
    )
    unmatched_rows = collect_sorted_rows(BitmapFilter.of_repeats(df, "k").others(df))
    assert {key_counts[key] for (key,) in unmatched_rows} == {1} and len(
        unmatched_rows
    ) > 1_500


def test_bitmap_collisions_do_not_affect_sums(spark, crowded):
    versions = [
        (1, 1, 5),
        (1, 2, 6),
        (4, 1, 7),
        (2, 1, None),
        (None, 1, 1),
        (None, 2, 2),
    ]
    df = make_df(spark, "k bigint, at int, n bigint", versions)
    latest_df = get_latest_with_sums(df, "k", "at", ["n"])
    assert_same_rows(
        collect_sorted_rows(latest_df),
        [(1, 2, 11), (4, 1, 7), (2, 1, None), (None, 2, 3)],
    )


@pytest.mark.parametrize("nulls_match", [True, False])
def test_bitmap_collisions_do_not_affect_merges(spark, crowded, nulls_match):
    table = keyed(spark, (1, 1), (4, 4), (7, 7), (None, 1), nulls_match=nulls_match)
    source_df = pairs(spark, (1, 5), (7, 0), (10, 1), (2, 2), (None, 2))
    table.merge(source_df, MergeRule(delete_if="source.v = 0"))
    unmatched_rows = [] if nulls_match else [(None, 1)]
    assert_same_rows(
        collect_key_values(table),
        [(1, 5), (4, 4), (10, 1), (2, 2), (None, 2), *unmatched_rows],
    )
    with pytest.raises(AmbiguousMergeError):
        table.merge(pairs(spark, (1, 3), (1, 4)))
