from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm.block_max import Postings, QueryBlock, BM25Searcher, term_counts
from curbside.llm.search import SearchIndex, most_similar_documents
from curbside.llm.tasks import map_tasks
from curbside.session import clone_session
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    rows,
    stored,
    terms_of,
    add_conflicting_columns,
)
from tests.test_scale import get_total_shuffle_bytes


def brute_force_bm25(docs, queries, k=10, k1=1.2, b=0.75):
    doc_term_freqs = [Counter(terms_of(text)) for _, text in docs]
    avg_doc_length = sum(term_freqs.total() for term_freqs in doc_term_freqs) / len(
        docs
    )
    postings = defaultdict(list)
    for doc_index, term_freqs in enumerate(doc_term_freqs):
        length_norm = k1 * (1 - b + b * term_freqs.total() / avg_doc_length)
        for term, tf in term_freqs.items():
            postings[term].append((doc_index, tf * (k1 + 1) / (tf + length_norm)))
    for query_id, text in queries:
        scores = Counter()
        for term, query_tf in Counter(terms_of(text)).items():
            idf = math.log1p(
                (len(docs) - len(postings[term]) + 0.5) / (len(postings[term]) + 0.5)
            )
            for doc_index, impact in postings[term]:
                scores[doc_index] += query_tf * idf * impact
        top_k = sorted(
            (-round(score, 6), docs[doc_index][0])
            for doc_index, score in scores.items()
        )[:k]
        for rank, (score, doc_id) in enumerate(top_k, 1):
            yield query_id, rank, doc_id, -score


@pytest.mark.parametrize(
    ("k", "shard_postings", "block_terms"), [(1, 10**6, 10**6), (7, 1, 300)]
)
def test_results_match_brute_force_bm25(
    spark, tmp_path, k, shard_postings, block_terms
):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(400)]
    docs = list(
        enumerate(
            [*texts, *texts[:5] * 9, *EDGE_CASE_TEXTS, generate_text(rng, 100_000)]
        )
    )
    docs = rng.sample(docs + docs[:2], len(docs) + 2)
    queries = list(
        enumerate([*texts[:20], *EDGE_CASE_TEXTS, "unheard", generate_text(rng, 5_000)])
    )
    corpus = add_conflicting_columns(
        rows(spark, [*docs, (None, texts[0])]), "score", "term"
    )
    index = SearchIndex.build(corpus, str(tmp_path / "index"), shard_postings)
    hits = index.search(
        rows(spark, [*queries, (None, "one")]), k, block_terms=block_terms
    )
    assert_same_rows(
        collect_sorted_rows(hits), list(brute_force_bm25(docs, queries, k))
    )


def test_pruning_skips_full_scoring_for_most_documents():
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(3_000)]
    (shard,) = Postings.shards(
        [pa.record_batch({"doc_id": range(3_000), "text": texts})], 1 << 20
    )
    query_ids, terms, counts = term_counts(pa.array([generate_text(rng, 12)]))
    idf = np.log(3_001 / shard.frequencies[np.searchsorted(shard.terms, terms)])
    searcher = BM25Searcher(shard, shard.lengths.mean(), 1.2, 0.75)
    query = QueryBlock.of(
        pa.table({"query_id": query_ids, "term": terms, "n": counts, "rarity": idf})
    )
    ((ids, _),) = searcher.search(query, 5)
    assert searcher.scored_in_full < 1_000
    assert list(ids) == list(next(searcher.search(query, 3_000))[0][:5])


def test_score_threshold_prunes_without_dropping_qualifying_hits():
    rng = Random(3)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(1_500)] * 2
    (shard,) = Postings.shards(
        [pa.record_batch({"doc_id": range(3_000), "text": texts})], 1 << 20
    )
    query_ids, terms, counts = term_counts(pa.array(texts[:50]))
    idf = np.log(3_001 / shard.frequencies[np.searchsorted(shard.terms, terms)])
    queries = QueryBlock.of(
        pa.table({"query_id": query_ids, "term": terms, "n": counts, "rarity": idf})
    )
    baseline, thresholded = (
        BM25Searcher(shard, shard.lengths.mean(), 1.2, 0.75) for _ in range(2)
    )
    top_k = list(baseline.search(queries, 10))
    thresholds = {query_id: scores[2] for query_id, (_, scores) in enumerate(top_k)}
    for (ids, scores), (actual_ids, _) in zip(
        top_k, thresholded.search(queries, 10, thresholds), strict=True
    ):
        assert list(actual_ids) == list(ids[scores >= scores[2]])
    assert thresholded.scored_in_full < 0.8 * baseline.scored_in_full


def test_most_shards_return_few_hits(spark, tmp_path):
    rng = Random(4)
    docs = [(n, generate_text(rng, 6) + " common") for n in range(16 * 200)]
    # Force one read task per shard, as happens with large shards.
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "4m"})
    index = SearchIndex.build(
        rows(session, docs).repartition(16), str(tmp_path / "index")
    )
    queries = rows(session, docs[:200])
    shuffle_bytes_before = get_total_shuffle_bytes(spark)
    hits = index.search(queries, 100)
    assert (get_total_shuffle_bytes(spark) - shuffle_bytes_before) / (200 * 100) < 130
    assert_same_rows(
        collect_sorted_rows(hits), list(brute_force_bm25(docs, docs[:200], 100))
    )


def test_shard_query_join_has_bounded_row_size(spark, tmp_path, monkeypatch):
    docs = [(n, " ".join(f"w{n}x{m}" for m in range(1_000))) for n in range(100)]
    corpus = rows(spark, docs).coalesce(1)
    row_sizes = []

    def map_tasks_spy(df, *args):
        if "postings" in df.columns:
            row_sizes.extend(
                n for (n,) in df.selectExpr("len(postings) + len(queries)").collect()
            )
        return map_tasks(df, *args)

    monkeypatch.setattr("curbside.llm.search.map_tasks", map_tasks_spy)
    hits = SearchIndex.build(corpus, str(tmp_path / "index")).search(corpus)
    assert_same_rows(collect_sorted_rows(hits), list(brute_force_bm25(docs, docs)))
    assert max(row_sizes) < 100_000


def test_empty_corpus_or_queries_return_no_hits(spark, tmp_path):
    empty = make_documents(spark, [])
    blank = make_documents(spark, [None, ""])
    non_empty = make_documents(spark, "a")
    for i, (docs, queries) in enumerate(
        [(empty, non_empty), (blank, non_empty), (non_empty, empty)]
    ):
        assert SearchIndex.build(docs, str(tmp_path / str(i))).search(queries).isEmpty()


def test_sample_corpus_matches_brute_force_bm25(spark, medium_dir):
    docs = list(stored(medium_dir).items())
    expected = brute_force_bm25(docs, [row for row in docs if row[0] % 20 == 0])
    assert_same_rows(
        collect_sorted_rows(most_similar_documents(spark, medium_dir)), list(expected)
    )
