"""Word vectors learned by random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Each word has a fixed, sparse *index vector* with a few +1 and -1 entries, derived from its hash.
Its *context vector* is the sum of its neighbours' index vectors across the corpus. The sums are
independent of order and partitioning, so training takes one pass and stores no vocabulary.

Each word is represented by both its spelling and its shape (case, length and trailing punctuation).
Shape features let the model generalise to rare and out-of-vocabulary words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.llm.tasks import Batches, slices, sum_over_tasks
from curbside.llm.words import EncodedWords, mix64, to_utf8_buffer

_NON_ZEROS = 4
_SHAPE_ROWS = 1 << 12
_WORDS_PER_BATCH = 1 << 14
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors: one row per spelling hash bucket, then one per shape bucket."""

    rows: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        spelling_buckets: int = 1 << 16,
        dimensions: int = 32,
        window: int = 1,
    ) -> WordVectors:
        """Learn vectors from all words in ``text``, using ``window`` context words on each side."""
        num_rows = spelling_buckets + _SHAPE_ROWS

        def accumulate_contexts(sums: np.ndarray, batches: Batches) -> None:
            hashes = mix64(np.arange(1, 1 + _NON_ZEROS * num_rows, dtype=np.uint64))
            nonzero_dims = (
                (hashes % dimensions).astype(np.int16).reshape(_NON_ZEROS, num_rows)
            )
            for batch in slices(batches):
                words = EncodedWords.split(batch["text"], lower=False)
                for row_indices in _spelling_and_shape_indices(words, spelling_buckets):
                    for targets, neighbours in _neighbours(
                        row_indices, words.owners(), window
                    ):
                        for sign, dims in zip(cycle([1, -1]), nonzero_dims):
                            flat_indices = targets * dimensions + dims.take(neighbours)
                            np.add.at(sums.reshape(-1), flat_indices, sign)

        sums = sum_over_tasks(
            docs.select("text"), accumulate_contexts, (num_rows, dimensions)
        )
        return cls(
            np.vstack(
                [
                    _centre_and_normalize(view)
                    for view in np.split(sums, [spelling_buckets])
                ]
            )
        )

    @property
    def width(self) -> int:
        """The number of features returned by ``pooled``."""
        return 2 * (self.rows.shape[1] + 2) + 1

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled features for each text.

        Spelling and shape each contribute the mean vector, the mean similarity of adjacent words
        and the norm of the mean vector. The log word count comes last, since the norm of a mean
        depends on it. A text with no words yields all zeros.
        """
        words = EncodedWords.split(texts, lower=False)
        divisors = np.maximum(words.lengths, 1)[:, None]
        features = []
        for row_indices in _spelling_and_shape_indices(
            words, len(self.rows) - _SHAPE_ROWS
        ):
            sums = np.array(
                [
                    self._sums(indices)
                    for indices in np.split(row_indices, words.bounds[1:-1])
                ]
            )
            means = sums / divisors
            features += [means, np.linalg.norm(means[:, :-1], axis=1)]
        return np.column_stack([*features, np.log1p(words.lengths)])

    def _sums(self, row_indices: np.ndarray) -> np.ndarray:
        """Sum the selected vectors and append the sum of dot products between adjacent vectors."""
        sums = np.zeros(self.rows.shape[1] + 1)
        for start in range(0, len(row_indices), _WORDS_PER_BATCH):
            vectors = self.rows.take(
                row_indices[start : start + _WORDS_PER_BATCH + 1], axis=0
            )
            sums[:-1] += np.einsum("wd->d", vectors[:_WORDS_PER_BATCH])
            sums[-1] += np.einsum("wd,wd->", vectors[:-1], vectors[1:])
        return sums


def _spelling_and_shape_indices(
    words: EncodedWords, spelling_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape row indices for each word in the texts."""
    data, offsets = to_utf8_buffer(words.vocabulary)
    char_classes = np.frombuffer(data.translate(_SHAPE_TRANSLATION), np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.log2(np.diff(offsets)).astype(np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | char_classes[positions]
    spelling_indices = (words.hashes() % spelling_buckets).astype(np.int64)
    shape_indices = (mix64(shapes) % _SHAPE_ROWS).astype(np.int64) + spelling_buckets
    return spelling_indices[words.codes], shape_indices[words.codes]


def _neighbours(
    row_indices: np.ndarray, doc_indices: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-document (target, neighbour) row indices for each distance and direction."""
    for distance in range(1, window + 1):
        is_same_doc = doc_indices[distance:] == doc_indices[:-distance]
        left = row_indices[:-distance][is_same_doc]
        right = row_indices[distance:][is_same_doc]
        yield from [(left, right), (right, left)]


def _centre_and_normalize(sums: np.ndarray) -> np.ndarray:
    """Normalise context vectors, subtract the mean direction all words share, and renormalise."""

    def l2_normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9
        )

    is_nonzero = sums.any(axis=1, keepdims=True)
    return (
        l2_normalize(l2_normalize(sums) - l2_normalize(sums.sum(axis=0))) * is_nonzero
    ).astype(np.float32)
