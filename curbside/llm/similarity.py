"""Compare the documents within a tile by the Jaccard similarity of their word shingles.

A *tile* compares a bounded number of left-side documents with right-side documents. Sketches prune
most pairs, and full shingle sets are fetched only for documents in the remaining candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from curbside.llm.set_sketch import JointLikelihood
from curbside.llm.tasks import Columns
from curbside.llm.words import EncodedWords, mix64, concat_ranges, to_utf8_buffer


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking documents, and the LSH settings for finding candidates.

    With the default bands, a pair exactly at a ``threshold`` of 0.8 shares no bucket four times in
    a million, and ``max_evidence`` wrongly prunes one in a million. Both false-negative rates drop
    quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_registers: int = 8
    max_evidence: float = 12.0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct lowercase word shingles."""
        words = EncodedWords.split(texts)
        hashes = words.hashes()[words.codes]
        remaining_words = np.repeat(words.bounds[1:], words.lengths) - np.arange(
            len(hashes)
        )
        shingles = hashes
        for offset in range(1, self.shingle_words):
            extended = mix64(shingles) + np.roll(hashes, -offset)
            shingles = np.where(remaining_words > offset, extended, shingles)
        counts = np.maximum(
            words.lengths - self.shingle_words + 1, np.minimum(words.lengths, 1)
        )
        return [
            _distinct(shingles[pos : pos + count])
            for pos, count in zip(words.bounds, counts)
        ]

    def likely_pairs(self, tile: pa.Table) -> Columns:
        """Return ``tile``, ``doc_id`` and ``partners`` for each document in a candidate pair.

        Only documents with different ``kin`` values are paired. To emit each pair from one tile
        only, it must share no band before the tile's, and pairs of ``is_outsider`` documents,
        which appear on both sides, must be in ascending id order.
        """
        columns = "doc_id", "kin", "is_left", "is_outsider", "n_shingles"
        ids, group_ids, is_left, is_outsider, sizes = (
            tile[name].to_numpy() for name in columns
        )
        packed, _ = to_utf8_buffer(tile["registers"].combine_chunks())
        registers = np.frombuffer(packed, np.uint8).reshape(len(ids), -1)
        factors = mix64(np.arange(1, self.band_registers + 1, dtype=np.uint64))
        bands = registers.reshape(len(ids), self.bands, -1) @ factors
        band = tile["band"][0].as_py()

        partners: dict[int, np.ndarray] = {}
        is_candidate = np.zeros(len(ids), bool)
        for left in np.flatnonzero(is_left):
            right = np.flatnonzero(
                ~is_left
                & (group_ids != group_ids[left])
                & (~is_outsider | (ids > ids[left]))
                & self._reached(
                    np.minimum(sizes, sizes[left]), np.maximum(sizes, sizes[left])
                )
            )
            band_matches = bands[right] == bands[left]
            right = right[
                band_matches.any(axis=1) & ~band_matches[:, :band].any(axis=1)
            ]
            joint = JointLikelihood(
                registers[[left]], registers[right], sizes[left], sizes[right]
            )
            if len(
                right := right[
                    joint.evidence_against(self.threshold) <= self.max_evidence
                ]
            ):
                partners[left] = ids[right]
                is_candidate[right] = is_candidate[left] = True
        rows = np.flatnonzero(is_candidate)
        return [
            tile["tile"].take(rows),
            ids[rows],
            [partners.get(row, ids[:0]) for row in rows],
        ]

    def confirmed_links(self, tile: pa.Table) -> Columns:
        """Verify ``partners`` by exact Jaccard similarity and return the matches as star edges."""
        ids = tile["doc_id"].to_numpy()
        partners = tile["partners"].to_numpy()
        packed, offsets = to_utf8_buffer(tile["shingles"].combine_chunks())
        starts = offsets[:-1] // 8
        sizes = np.diff(offsets) // 8
        distinct, shingles = np.unique(
            np.frombuffer(packed, np.uint64), return_inverse=True
        )
        last_seen_in = np.full(len(distinct), -1, np.int32)
        pairs = [np.empty((2, 0), np.int64)]
        for left in np.flatnonzero([*map(len, partners)]):
            last_seen_in[shingles[starts[left] : starts[left] + sizes[left]]] = left
            right = np.flatnonzero(np.isin(ids, partners[left]) & (sizes > 0))
            is_shared = (
                last_seen_in[shingles[concat_ranges(starts[right], sizes[right])]]
                == left
            )
            overlap = np.add.reduceat(is_shared, np.cumsum(sizes[right]) - sizes[right])
            matched_ids = ids[
                right[self._reached(overlap, sizes[left] + sizes[right] - overlap)]
            ]
            pairs.append(np.stack([np.full_like(matched_ids, ids[left]), matched_ids]))
        return to_star_edges(*np.hstack(pairs))

    def _reached(self, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Check whether ``count / total`` meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return count * threshold.denominator >= total * threshold.numerator


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce each connected component to a star, linking every other node to the smallest."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while np.diff(roots := parent[edges], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes[parent] != nodes
    return [nodes[is_leaf], nodes[parent][is_leaf]]


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
