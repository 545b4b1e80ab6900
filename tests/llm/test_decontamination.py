from __future__ import annotations

import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.decontamination import (
    BENCHMARK_OVERLAP_SQL,
    benchmark_overlap,
    find_overlaps,
    remove_overlaps,
)
from curbside.llm.suffix_automaton import SuffixAutomaton
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_documents,
    generate_text,
    rows,
    terms_of,
    add_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(0, 2), max_size=12)


def make_benchmark(spark, *items):
    return make_df(spark, "item_id long, text string", items)


def brute_force_window_matches(items, symbols, min_length, min_coverage=1.0):
    for item_id, item in enumerate(items):
        size = min(min_length, math.ceil(min_coverage * len(item)))
        windows = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if item
        }
        for start in range(len(symbols) - size + 1):
            if tuple(symbols[start : start + size]) in windows:
                yield start, start + size, item_id


@settings(max_examples=1_000)
@given(
    st.lists(SYMBOLS, max_size=5),
    SYMBOLS,
    st.integers(1, 6),
    st.sampled_from([0.4, 1.0]),
)
def test_suffix_automaton_finds_all_matching_windows(
    items, symbols, min_length, min_coverage
):
    matches = SuffixAutomaton(items, min_length, min_coverage).windows_in(symbols * 2)
    actual = sorted(
        (start, end, item_id)
        for start, end, item_ids in matches
        for item_id in item_ids
    )
    assert actual == sorted(
        brute_force_window_matches(items, symbols * 2, min_length, min_coverage)
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 400])
def test_find_overlaps_matches_brute_force(spark, automaton_bytes):
    rng = Random(1)
    items = [
        generate_text(rng, size) for size in (3, 9, 10, 11, 30, 30, 40, 40)
    ] + EDGE_CASE_TEXTS[:4]
    items += [items[4], EDGE_CASE_TEXTS[-1]]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000) + " " + items[5],
        items[2][:20],
        items[2][20:],
    ]
    for _ in range(60):
        excerpts = (
            item[rng.randrange(9) :].upper() for item in rng.sample(items[:8], 2)
        )
        texts.append(
            f"{generate_text(rng, 9)} {' -- '.join(excerpts).replace('É', 'é')}!{generate_text(rng, 3)}"
        )

    expected = []
    for doc_id, text in enumerate(texts):
        matches = list(
            brute_force_window_matches([*map(terms_of, items)], terms_of(text), 10)
        )
        matched_positions = {
            pos for start, end, _ in matches for pos in range(start, end)
        }
        item_ids = sorted({str(item_id) for *_, item_id in matches})
        expected.append((doc_id, len(terms_of(text)), len(matched_positions), item_ids))
    docs_df = add_conflicting_columns(
        make_documents(spark, texts), "n_hit", "hit_spans"
    )
    overlaps_df = find_overlaps(
        docs_df, make_benchmark(spark, *enumerate(items)), 10, 1.0, automaton_bytes
    )
    assert (
        collect_sorted_rows(overlaps_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_removes_matched_spans_without_creating_new_matches(spark):
    benchmark_df = make_benchmark(spark, (1, "a b c d"), (None, "x y z"))
    texts = [
        (1, "é😀 a b (X, y; z) c d."),
        (2, "a b c d e"),
        (None, None),
        (3, "a b"),
        (3, "a b"),
    ]
    cleaned_df = remove_overlaps(
        add_conflicting_columns(rows(spark, texts), "n_hit", "others"), benchmark_df
    )
    expected_df = rows(spark, [(1, "é😀 a b (…) c d."), *texts[2:]])
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        add_conflicting_columns(expected_df, "n_hit", "others")
    )
    assert find_overlaps(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()


def test_handles_empty_benchmark_or_corpus(spark):
    assert remove_overlaps(
        make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark)
    ).count() == len(EDGE_CASE_TEXTS)
    assert find_overlaps(
        make_documents(spark, []), make_benchmark(spark, (1, "a"))
    ).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    result_df = benchmark_overlap(spark, medium_dir)
    assert_matches_corpus_sql(result_df, BENCHMARK_OVERLAP_SQL, medium_dir)
    assert not result_df.filter("contaminated").isEmpty()
