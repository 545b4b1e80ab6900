"""A single-shard inverted index with block-max WAND search (Ding and Suel, 2011).

A document is fully scored only if the upper bounds of its query terms sum to at least the
threshold, the current k-th best score, which rises during the search. Long posting lists hold most
postings and are not scanned: they contribute the maximum of the document's block and are probed
only for documents that pass the threshold. A short list has at most about one posting per block,
so each posting is its own block maximum. Instead of advancing cursors one document at a time, the
bounds of all documents are computed with vectorized operations, and pivots are evaluated in
descending order of bound.

Blocks are variable-sized (Mallia et al., 2017). A long document approaches the threshold by itself
and gets its own block, whereas many short documents can share a block and still stay below it.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from curbside.llm.tasks import runs
from curbside.llm.words import NOT_ALPHANUMERIC, EncodedWords, concat_ranges

# Mean block size. Long queries sum hundreds of block maxima, so blocks have to be small.
BLOCK_SIZE = 2
# Scores are rounded to this many decimals so that summation order cannot affect ties.
SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS
# Maximum size of the dense matrix that gives random access to the longest posting lists.
_PROBE_CELLS = 1 << 23
_PROBES_PER_BATCH = 1 << 17
_QUERIES_PER_BATCH = 128
# A matrix product sums about this many block maxima in the time it takes to scan one posting.
_MAXIMA_PER_POSTING = 256

Hits = tuple[np.ndarray, np.ndarray]
# A subset of one query's posting lists, and their weights.
WeightedTerms = tuple[np.ndarray, np.ndarray]

_NO_HITS = np.empty(0, np.int64), np.empty(0)


class _SerializableArrays:
    """Mixin that serializes a dataclass of arrays to and from chunks in a binary column."""

    def packed(self, num_chunks: int) -> list[bytes]:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return [
            *map(
                bytes,
                np.array_split(np.frombuffer(buffer.getbuffer(), np.uint8), num_chunks),
            )
        ]

    @classmethod
    def unpacked(cls, chunks: Iterable[bytes]) -> Self:
        with np.load(io.BytesIO(b"".join(chunks))) as arrays:
            return cls(**arrays)


@dataclass(frozen=True)
class QueryBlock(_SerializableArrays):
    """Term frequencies for a batch of queries, in compressed sparse row (CSR) format.

    Query ``ids[q]`` contains term ``terms[codes[p]]`` ``counts[p]`` times, for each p in
    ``starts[q]:starts[q + 1]``. ``rarities`` holds each term's inverse document frequency (IDF).
    """

    ids: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    terms: np.ndarray
    rarities: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> QueryBlock:
        """Build from the columns ``query_id``, ``term``, ``n`` (count) and ``rarity`` (IDF)."""
        terms, first_rows, codes = np.unique(
            table["term"], return_index=True, return_inverse=True
        )
        order = np.lexsort([codes := _downcast(codes), table["query_id"]])
        ids, sizes = np.unique(table["query_id"], return_counts=True)
        counts = _downcast(table["n"].to_numpy())
        idf = table["rarity"].take(first_rows).to_numpy()
        return cls(ids, np.cumsum([0, *sizes]), codes[order], counts[order], terms, idf)


@dataclass(frozen=True)
class Postings(_SerializableArrays):
    """The posting lists of one shard, in compressed sparse row (CSR) format.

    Term ``terms[t]`` occurs ``counts[p]`` times in document ``rows[p]``, for each p in
    ``starts[t]:starts[t + 1]``. Terms are sorted 64-bit word hashes. Documents are numbered by
    descending length, so a block holds similar documents and its maximum is a tight bound.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def shards(
        cls, batches: Iterable[pa.RecordBatch], max_postings: int
    ) -> Iterator[Postings]:
        """Index batches of ``doc_id`` and ``text``, flushing a shard at ``max_postings``."""
        pending, num_docs, shard_size = [], 0, 0
        for batch in batches:
            doc_indices, terms, counts = term_counts(batch["text"])
            lengths = np.bincount(doc_indices, counts, batch.num_rows).astype(np.int64)
            ids = np.array(batch["doc_id"])
            pending.append(
                (ids, lengths, terms, _downcast(doc_indices + num_docs), counts)
            )
            num_docs = num_docs + batch.num_rows
            shard_size = shard_size + len(terms) + batch.num_rows
            if shard_size >= max_postings:
                yield cls._inverted(pending)
                num_docs, shard_size = 0, 0
        if pending:
            yield cls._inverted(pending)

    @classmethod
    def _inverted(cls, chunks: list[tuple[np.ndarray, ...]]) -> Postings:
        """Build a shard from ``chunks``, clearing the list in place to free memory."""
        ids, lengths, terms, rows, counts = map(np.concatenate, zip(*chunks))
        chunks.clear()
        by_length = np.argsort(-lengths, kind="stable")
        by_term = np.argsort(terms)
        terms, sizes = np.unique(terms, return_counts=True)
        rows = _downcast(np.argsort(by_length))[rows[by_term]]
        counts = counts[by_term]
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return cls(ids[by_length], lengths[by_length], terms, starts, rows, counts)

    @property
    def frequencies(self) -> np.ndarray:
        """The document frequency of each term."""
        return np.diff(self.starts)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term hash and frequency of each distinct (document, term) pair."""
    words = EncodedWords.split(texts, NOT_ALPHANUMERIC)
    pairs, counts = np.unique(words.owners() << 32 | words.codes, return_counts=True)
    terms = words.hashes().view(np.int64)[pairs & 0xFFFFFFFF]
    return (pairs >> 32).astype(np.int32), terms, _downcast(counts)


class BM25Searcher:
    """BM25 search over one shard, using the corpus-wide mean document length."""

    def __init__(self, shard: Postings, mean_length: float, k1: float, b: float):
        self._shard = shard
        self._k1 = k1
        self.scored_in_full = 0
        # Clamp above zero so that an absent term has zero impact for any k1 and b.
        self._damping = np.maximum(
            k1 * (1 - b + b * shard.lengths / mean_length), 1e-300
        )
        doc_freqs = shard.frequencies
        num_docs = len(shard.ids)
        self._lists = _PaddedPostingLists(shard, self._impacts(slice(None)))

        long_lists = np.flatnonzero(doc_freqs >= BLOCK_SIZE)
        long_lists = long_lists[np.argsort(-doc_freqs[long_lists])][
            : _PROBE_CELLS // num_docs
        ]
        self._long_sizes = doc_freqs[long_lists]
        # All other posting lists map to a sentinel column one past the end.
        self._columns = np.full(len(shard.terms), len(long_lists), np.int32)
        self._columns[long_lists] = np.arange(len(long_lists))
        spans = [*map(slice, shard.starts[long_lists], shard.starts[long_lists + 1])]
        self._probes = np.zeros((num_docs, len(long_lists)), shard.counts.dtype)
        doc_weights = np.ones(num_docs)
        for column, span in enumerate(spans):
            self._probes[shard.rows[span], column] = shard.counts[span]
            np.add.at(doc_weights, shard.rows[span], self._impacts(span))

        buckets = np.cumsum(doc_weights) // (BLOCK_SIZE * doc_weights.mean())
        self._blocks = np.unique(buckets, return_inverse=True)[1]
        self._block_maxima = np.zeros(
            (len(long_lists), self._blocks[-1] + 1), np.float32
        )
        # float32 is enough for the bounds if they are inflated by the worst-case rounding error.
        margin = 1 + (len(long_lists) + 2) * np.finfo(np.float32).eps
        for maxima, span in zip(self._block_maxima, spans):
            upper_bounds = (self._impacts(span) * margin).astype(np.float32)
            np.maximum.at(maxima, self._blocks.take(shard.rows[span]), upper_bounds)

    def search(
        self, queries: QueryBlock, k: int, min_scores: Mapping[int, float] | None = None
    ) -> Iterator[Hits]:
        """Return, per query, the IDs and scores of the top ``k`` documents matching any term.

        ``min_scores`` maps a query ID to a score that ``k`` documents already reach elsewhere.
        Documents that cannot reach it are pruned.
        """
        left, right = (
            self._shard.terms.searchsorted(queries.terms, side)
            for side in ("left", "right")
        )
        list_ids = np.where(left < right, left, -1)
        thresholds = np.array(
            [(min_scores or {}).get(query, 0.0) for query in queries.ids.tolist()]
        )
        lengths = np.diff(queries.starts)
        order = self._alike_first(queries, list_ids)
        hits = {}
        for start in range(0, len(order), _QUERIES_PER_BATCH):
            batch = order[start : start + _QUERIES_PER_BATCH]
            entries = concat_ranges(queries.starts[batch], lengths[batch])
            codes = queries.codes[entries]
            weights = queries.counts[entries] * queries.rarities[codes] * (self._k1 + 1)
            batch_hits = self._search_some(
                lengths[batch], list_ids[codes], weights, thresholds[batch], k
            )
            hits.update(zip(batch.tolist(), batch_hits))
        return (hits[query] for query in range(len(order)))

    def _impacts(self, postings: slice) -> np.ndarray:
        counts = self._shard.counts[postings]
        denominators = self._damping[self._shard.rows[postings]]
        denominators += counts
        return np.divide(counts, denominators, out=denominators)

    def _alike_first(self, queries: QueryBlock, list_ids: np.ndarray) -> np.ndarray:
        """Order queries by longest posting list, then by length, so that a batch shares lists."""
        columns = np.append(self._columns, np.int32(len(self._long_sizes)))[list_ids]
        longest = np.minimum.reduceat(columns[queries.codes], queries.starts[:-1])
        return np.lexsort([np.diff(queries.starts), longest])

    def _search_some(
        self,
        sizes: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> Iterator[Hits]:
        """Search a batch of queries, given as flattened posting ``list_ids`` and ``weights``.

        ``sizes`` is the number of terms per query. A list ID of -1 marks a term not in the shard.
        """
        query_indices = np.repeat(np.arange(len(sizes)), sizes)[list_ids >= 0]
        list_ids, weights = list_ids[list_ids >= 0], weights[list_ids >= 0]
        columns = self._columns[list_ids]
        # A long list used by only a few queries in the batch is scanned like a short one.
        query_counts = np.bincount(columns, minlength=len(self._long_sizes) + 1)
        scan_costs = query_counts * np.append(self._long_sizes, 0)
        use_block_max = (
            scan_costs * _MAXIMA_PER_POSTING > len(sizes) * self._block_maxima.shape[1]
        )
        is_long = use_block_max[columns]
        long_weights = np.zeros((len(sizes), use_block_max.sum()), np.float32)
        cells = (
            query_indices[is_long] * long_weights.shape[1]
            + (np.cumsum(use_block_max) - 1)[columns[is_long]]
        )
        np.add.at(long_weights.ravel(), cells, weights[is_long].astype(np.float32))
        block_bounds = long_weights @ self._block_maxima[use_block_max[:-1]]

        query_range = range(len(sizes) + 1)
        long_offsets, short_offsets = (
            query_indices[mask].searchsorted(query_range)
            for mask in (is_long, ~is_long)
        )
        short_scores = self._lists.sums(
            list_ids[~is_long], weights[~is_long], short_offsets
        )
        columns, weights = columns[is_long], weights[is_long]
        long_lists = (
            (columns[start:end], weights[start:end])
            for start, end in pairwise(long_offsets.tolist())
        )
        return (
            self._top_k(*args, k)
            for args in zip(short_scores, long_lists, block_bounds, min_scores.tolist())
        )

    def _top_k(
        self,
        short_scores: np.ndarray,
        long_lists: WeightedTerms,
        block_bounds: np.ndarray,
        min_score: float,
        k: int,
    ) -> Hits:
        bounds = short_scores + block_bounds.take(self._blocks)
        rows = self._blocks[:0]
        scores = bounds[:0]
        threshold = max(min_score - _SCORE_TOLERANCE, 0.0)
        (candidates,) = (bounds > threshold).nonzero()
        if not len(candidates):
            return _NO_HITS
        # Score the highest bounds first to set a threshold that prunes most other candidates.
        batch_size = 4 * k
        while len(pivots := candidates):
            if len(candidates) > batch_size:
                pivots = candidates[
                    bounds[candidates].argpartition(-batch_size)[-batch_size:]
                ]
            full_scores = short_scores.take(pivots) + self._probe(pivots, *long_lists)
            rows = np.concatenate([rows, pivots])
            scores = np.concatenate([scores, full_scores])
            if len(scores) >= k:
                threshold = max(
                    np.partition(scores, -k)[-k] - _SCORE_TOLERANCE, threshold
                )
            bounds[pivots] = 0
            candidates = candidates[bounds[candidates] > threshold]
            batch_size = max(batch_size, _PROBES_PER_BATCH // (len(long_lists[0]) + 1))

        self.scored_in_full += len(rows)
        above_threshold = scores > threshold
        ids = self._shard.ids[rows[above_threshold]]
        scores = scores[above_threshold].round(SCORE_DECIMALS)
        order = np.lexsort([ids, -scores])[:k]
        return ids[order], scores[order]

    def _probe(
        self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        counts = self._probes.take(rows, axis=0).take(columns, axis=1).astype(float)
        counts /= counts + self._damping[rows, None]
        return counts.dot(weights)


class _PaddedPostingLists:
    """Posting lists padded with zero impacts into chunks of eight for faster copying."""

    _LINE = 8
    _LINES_PER_STEP = 1 << 15

    def __init__(self, shard: Postings, impacts: np.ndarray):
        sizes = shard.frequencies
        rows = shard.rows
        self._texts = len(shard.ids)
        self._lines = -(-sizes // self._LINE)
        self._first = np.cumsum(self._lines) - self._lines
        run_lengths = np.column_stack([sizes, self._lines * self._LINE - sizes]).ravel()
        is_posting = (
            np.tile([True, False], len(sizes))
            .repeat(run_lengths)
            .reshape(-1, self._LINE)
        )
        self._rows, self._impacts = (
            np.zeros_like(is_posting, x.dtype) for x in (rows, impacts)
        )
        self._rows[is_posting], self._impacts[is_posting] = rows, impacts

    def sums(
        self, list_ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield weighted impact sums per document for each ``offsets`` range of ``list_ids``."""
        sizes = self._lines[list_ids]
        chunk_offsets = np.concatenate([[0], np.cumsum(sizes)])[offsets]
        for first, last in runs(np.diff(chunk_offsets), self._LINES_PER_STEP):
            batch = slice(offsets[first], offsets[last])
            chunks = concat_ranges(self._first[list_ids[batch]], sizes[batch])
            chunk_weights = weights[batch].repeat(sizes[batch])[:, None]
            for start, end in pairwise(
                (chunk_offsets[first : last + 1] - chunk_offsets[first]).tolist()
            ):
                rows = self._rows.take(chunks[start:end], axis=0)
                impacts = self._impacts.take(chunks[start:end], axis=0)
                impacts *= chunk_weights[start:end]
                yield np.bincount(rows.ravel(), impacts.ravel(), self._texts)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
