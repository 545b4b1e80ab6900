from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import near_duplicates
from curbside.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from curbside.llm.set_sketch import JointLikelihood, SetSketch, merge_sketches
from curbside.llm.similarity import SimilarityConfig, to_star_edges
from tests.brute_force import find_connected_components
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    rows,
    stored,
    add_conflicting_columns,
    words_of,
)


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    def extract_shingles(words):
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = {
        doc_id: extract_shingles(words_of(text))
        for doc_id, text in sorted(texts.items())
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = find_connected_components(edges)
    return [
        (n, len(shingles), components.get(n, n), components.get(n, n) == n)
        for n, shingles in shingle_sets.items()
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = str(rng.random())
    return " ".join(words)


def generate_near_threshold_texts(rng: Random) -> list[str]:
    """Generate variants of one text, an edit chain with dissimilar ends, and pairs at and just below 80% Jaccard."""
    base_text = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = chain + [
        apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(80)
    ]
    for name, prefix_length in [("at", 41), ("below", 40)]:
        words = [f"{name}{i}" for i in range(51)]
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    return rng.sample(texts, len(texts))


def test_merged_sketches_equal_sketch_of_union():
    sketch = SetSketch(64)
    elements = np.random.default_rng(0).integers(1 << 63, size=900)
    partial_sketches = sketch.of(elements[:600]), sketch.of(elements[400:])
    assert (
        merge_sketches(*partial_sketches) == sketch.of(elements)
    ).all() and not sketch.of(elements[:0]).any()


@pytest.mark.parametrize(
    ("only_left", "both", "only_right"),
    [(1, 8, 1), (0, 800, 200), (9_000, 2_000, 3_000)],
)
def test_jaccard_estimate_is_accurate_across_set_sizes(only_left, both, only_right):
    sketch = SetSketch(512)
    rng = np.random.default_rng(1)
    unions = rng.integers(1 << 63, size=(40, only_left + both + only_right))
    sides = unions[:, : only_left + both], unions[:, only_left:]
    registers = [np.array([sketch.of(elements) for elements in side]) for side in sides]
    likelihood = JointLikelihood(
        *registers, *(np.full(40, side.shape[1]) for side in sides)
    )
    true_jaccard = both / unions.shape[1]
    assert (
        abs(likelihood.estimate().mean() - true_jaccard) < 0.01
        and likelihood.estimate().std() < 0.025
    )
    assert likelihood.evidence_against(true_jaccard).max() < 6


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(-5, 30)), max_size=40))
def test_star_edges_preserve_connected_components(edges):
    star_edges = to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*star_edges)) == {
        a: b for a, b in find_connected_components(edges).items() if a != b
    }


def test_groups_match_brute_force(spark):
    rng = Random(2)
    long_text = generate_text(rng, 60_000)
    texts = [
        *generate_near_threshold_texts(rng),
        *EDGE_CASE_TEXTS * 3,
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    result = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(
        dict(enumerate(texts)), 2
    )


def test_small_tiles_match_brute_force_without_central_pairs(spark, monkeypatch):
    central_pairs = near_duplicates._central_pairs
    monkeypatch.setattr(
        near_duplicates, "_central_pairs", lambda df: central_pairs(df).limit(0)
    )
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_PART", 30)
    texts = generate_near_threshold_texts(Random(3))
    result = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(2), tile_shingles=20_000
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(
        dict(enumerate(texts)), 2
    )


def test_deduplicates_large_group_and_preserves_columns(spark):
    rng = Random(4)
    original = generate_text(rng, 150)
    duplicates = [apply_random_edits(rng, original, 2) for _ in range(1_000)] + [
        original
    ] * 1_000
    retained_rows = [
        (0, duplicates[0]),
        (None, original),
        (-1, "a b"),
        (-1, "a b"),
        (-2, None),
        (-3, None),
    ]
    docs = add_conflicting_columns(
        rows(spark, [*retained_rows[1:], *enumerate(duplicates)]), "kept", "dropped_id"
    )
    expected = add_conflicting_columns(rows(spark, retained_rows), "kept", "dropped_id")
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_rows_with_same_id_merge_their_components(spark):
    docs = rows(spark, [(1, "a b"), (2, "a b"), (2, "c d"), (3, "c d"), (4, "e")])
    actual = collect_sorted_rows(find_near_duplicates(docs), "doc_id", "component_id")
    assert actual == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    assert collect_sorted_rows(
        near_duplicate_groups(spark, medium_dir)
    ) == brute_force_near_duplicates(stored(medium_dir), 2)
