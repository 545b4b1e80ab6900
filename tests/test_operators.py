from __future__ import annotations

import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, combinations_with_replacement, groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.operators.cooccurrence import count_cooccurrences
from curbside.operators.graphs import connected_components, find_root_paths
from curbside.operators.history import build_scd2_history
from curbside.operators.interval_join import IntervalJoin
from curbside.operators.itemsets import find_frequent_itemsets
from curbside.operators.joins import join_as_of, join_nulls_equal, join_suffixed
from curbside.operators.latest import latest, get_latest_with_totals
from curbside.operators.narrowing import MAX_RANGES, KeyFilter, build_date_predicate
from curbside.operators.ranking import exact_median
from tests.brute_force import find_connected_components
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


def test_latest_preserves_nulls_in_latest_record(spark):
    df = make_df(
        spark,
        "id int, v int, at int",
        [(1, 5, 1), (1, None, 2), (1, None, 2), (2, 7, 0)],
    )
    assert collect_sorted_rows(latest(df, "id", by="at")) == [(1, None, 2), (2, 7, 0)]
    with_totals = get_latest_with_totals(df, "id", by="at", deliveries="count(*)")
    assert collect_sorted_rows(with_totals) == [(1, None, 2, 3), (2, 7, 0, 1)]


def test_join_suffixed_renames_only_colliding_columns(spark):
    left = make_df(spark, "id int, NAME string", [(1, "a"), (None, "b")])
    right = make_df(
        spark, "code int, name string, size int", [(1, "x", 3), (None, "y", 4)]
    )
    joined = join_suffixed(left, right, [("id", "code")], "_r", "left")
    assert joined.columns == ["id", "NAME", "code", "name_r", "size"]
    assert collect_sorted_rows(joined) == [
        (None, "b", None, None, None),
        (1, "a", 1, "x", 3),
    ]


def test_join_suffixed_raises_when_suffixed_name_collides(spark):
    left = make_df(spark, "id int, id_r int", [])
    right = make_df(spark, "id int", [])
    with pytest.raises(ValueError, match="unique"):
        join_suffixed(left, right, ["id"], "_r")


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "k int, a int", [(None, 1), (1, 2)])
    right = make_df(spark, "k int, b int", [(None, 3), (2, 4)])
    joined = join_nulls_equal(left, right, ["k"], "full")
    assert collect_sorted_rows(joined) == [(None, 1, 3), (1, 2, None), (2, None, 4)]


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    left = make_df(
        spark, "k int, t int", [(1, 0), (1, 1), (1, 4), (1, None), (None, 9), (2, 9)]
    )
    right = make_df(
        spark, "k int, since int, v int", [(1, 1, 10), (1, 3, None), (None, 0, 5)]
    )
    assert collect_sorted_rows(join_as_of(left, right, ["k"], "t", "since")) == [
        (None, 9, None, None),
        (1, None, None, None),
        (1, 0, None, None),
        (1, 1, 1, 10),
        (1, 4, 3, None),
        (2, 9, None, None),
    ]


def test_scd2_history_collapses_only_consecutive_duplicates(spark):
    records = [(1, None, 1), (1, None, 1), (1, None, 2), (1, 5, 3), (1, None, 4)]
    df = make_df(spark, "id int, v int, at int", records)
    history = build_scd2_history(df, "id", "at", df["at"])
    assert collect_sorted_rows(
        history, "version_number", "v", "valid_from", "valid_to"
    ) == [
        (1, None, 1, 3),
        (2, 5, 3, 4),
        (3, None, 4, None),
    ]


@pytest.mark.parametrize("time_slice", ["at", "at DIV 3", "at DIV 50"])
def test_scd2_history_merges_time_slices_for_hot_keys(spark, time_slice):
    rng, records, expected = Random(7), [], []
    for key, count in enumerate([1, 4, 30, 200]):
        times = sorted(rng.sample(range(-100, 300), count))
        values = rng.choices([None, None, None, 1, 2], k=count)
        records += [
            (key, v, at) for v, at in zip(values, times) for _ in range(1 + at % 2)
        ]
        starts = [
            next(run) for _, run in groupby(zip(values, times), key=itemgetter(0))
        ]
        for version, ((v, start), (_, end)) in enumerate(
            pairwise([*starts, (None, None)]), 1
        ):
            expected.append((key, v, version, start, end))
    df = make_df(spark, "id int, v int, at int", records)
    history = build_scd2_history(df, "id", "at", F.expr(time_slice), hot_rows=10)
    assert_same_rows(collect_sorted_rows(history), expected)


def test_interval_join_matches_brute_force(spark):
    rng, hour = Random(8), timedelta(hours=1)

    def make_random_rows(count):
        start = datetime(1969, 12, 30)
        keys = rng.choices([None, 1, 2, 3], k=count)
        return [(key, start + rng.randrange(120) * hour) for key in keys] * 2

    left = make_random_rows(150)
    right = make_random_rows(30)
    dfs = [
        make_df(spark, f"k int, {t} timestamp_ntz", r)
        for t, r in [("a", left), ("b", right)]
    ]
    tolerance = 5 * hour
    pairs = [
        (k, a, b)
        for k, a in left
        for j, b in right
        if k and k == j and abs(a - b) <= tolerance
    ]
    matched = {pair[:2] for pair in pairs}
    join = IntervalJoin("k", "a", "b", tolerance)
    assert_same_rows(collect_sorted_rows(join.pairs(*dfs)), pairs)
    assert_same_rows(
        collect_sorted_rows(join.matched(*dfs)), [row for row in left if row in matched]
    )
    assert_same_rows(
        collect_sorted_rows(join.unmatched(*dfs)),
        [row for row in left if row not in matched],
    )


@pytest.mark.parametrize(
    ("key_type", "history"),
    [
        ("bigint", [-(2**63), -65, -64, 63, 2**63 - 1]),
        ("int", [1, 2, 3, 4, 5]),
        ("date", [f"2021-05-0{day}" for day in range(1, 6)]),
        ("timestamp_ntz", [f"2021-03-14 02:30:00.00000{micro}" for micro in range(5)]),
    ],
)
def test_key_filter_selects_only_batch_keys(spark, key_type, history):
    def make_keys(*values):
        return make_df(spark, f"k {key_type}", [(value,) for value in values])

    for batch in (
        make_keys(*history[1::2]),
        make_keys(*history[::2], None),
        make_keys(None),
        make_keys(),
    ):
        assert collect_sorted_rows(
            KeyFilter.of(batch, "k").narrow(make_keys(*history, None))
        ) == collect_sorted_rows(batch)


def test_key_filter_caps_range_count_without_dropping_keys(spark):
    key_filter = KeyFilter.of(spark.range(-500, 50_000, 100), "id")
    assert key_filter.in_ranges.count(">=") == MAX_RANGES
    assert collect_sorted_rows(
        key_filter.narrow(spark.range(-900, 60_000))
    ) == collect_sorted_rows(key_filter.keys)


def test_late_arriving_key_does_not_widen_other_ranges(spark):
    key_filter = KeyFilter.of(
        spark.range(90_000, 90_100).union(spark.range(7, 8)), "id"
    )
    assert spark.range(100_000).filter(key_filter.in_ranges).count() == 101


def test_date_predicate_matches_nulls_only_if_listed(spark):
    day = date(2021, 5, 1)
    df = make_df(spark, "day date", [(day,), ("2021-05-02",), (None,)])
    assert collect_sorted_rows(df.filter(build_date_predicate("day", [day]))) == [
        (day,)
    ]
    assert collect_sorted_rows(df.filter(build_date_predicate("day", [None, day]))) == [
        (None,),
        (day,),
    ]
    assert collect_sorted_rows(df.filter(build_date_predicate("day", []))) == []


def test_median_is_exact_within_and_across_buckets(spark):
    rng = Random(3)
    pool = [-1e6, -1.0, 0.0, 0.0, 1000.0, 1000.25, 1000.5, 1e9]
    groups = {key or None: rng.choices(pool, k=rng.randint(1, 9)) for key in range(200)}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        make_df(spark, "k int, v double", rows), ["k"], "v", "median"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("item_range", [8, 3000])
def test_cooccurrence_counts_match_brute_force(spark, item_range):
    rng = Random(4)
    items = range(-2, item_range)
    baskets = [rng.sample(items, rng.randint(0, 6)) for _ in range(400)] + [
        list(items[:600])
    ]
    expected = Counter(
        pair for s in baskets for pair in combinations_with_replacement(sorted(s), 2)
    )
    df = make_df(spark, "items array<bigint>", [(s,) for s in baskets]).coalesce(2)
    counts = count_cooccurrences(df, "items").toArrow().to_pydict()
    assert (
        dict(zip(zip(counts["item_a"], counts["item_b"]), counts["sets"])) == expected
    )


def test_large_basket_is_counted_without_truncation(spark):
    df = make_df(spark, "items array<bigint>", [(list(range(3_000)),), ([2_999, 5],)])
    totals = count_cooccurrences(df, "items").selectExpr("count(*)", "sum(sets)")
    assert collect_sorted_rows(totals) == [(3_000 * 3_001 // 2, 3_000 * 3_001 // 2 + 3)]
    assert collect_sorted_rows(find_frequent_itemsets(df, "items", 2)) == [
        ([5], 2),
        ([5, 2_999], 2),
        ([2_999], 2),
    ]


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(9)
    items = [-(2**63), *range(9), 2**63 - 1]
    baskets = [rng.sample(items, rng.randint(0, 5)) for _ in range(300)] + [
        items[::2]
    ] * 4
    subsets = (
        c
        for s in baskets
        for size in range(1, 7)
        for c in combinations(sorted(s), size)
    )
    expected = sorted(
        (list(subset), n) for subset, n in Counter(subsets).items() if n >= 4
    )
    df = make_df(spark, "items array<bigint>", [(s,) for s in baskets])
    assert collect_sorted_rows(find_frequent_itemsets(df, "items", 4)) == expected


@given(st.lists(st.tuples(st.integers(-5, 40), st.integers(-5, 40)), max_size=40))
@example(list(pairwise(Random(5).sample(range(300), 300))))
def test_connected_components_match_union_find(spark, edges):
    expected = {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    actual = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(actual) == sorted(expected.items())


def test_root_paths_resolve_deep_chains_and_exclude_cycles(spark):
    chain = [(node, node - 1 if node else None, 1) for node in range(70)]
    orphans = [(100, 999, 2), (101, 100, 3)]
    cycles = [(200, 200, 1), (201, 202, 1), (202, 203, 1), (203, 201, 1), (204, 203, 1)]
    paths = find_root_paths(
        make_df(spark, "id int, parent int, w int", chain + orphans + cycles)
    )
    assert collect_sorted_rows(paths, "node", "top", "depth", "weight", "beyond") == [
        *((node, 0, node, node + 1, None) for node in range(70)),
        (100, 100, 0, 2, 999),
        (101, 100, 1, 5, 999),
    ]
