"""Vectorized word splitting for batches of text, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text ``i`` maps to ``codes[bounds[i] : bounds[i + 1]]``.

    Each code is an index into ``vocabulary``, which holds the distinct words as UTF-8.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> EncodedWords:
        """Split on ASCII ``separators``. ``lower`` only affects A-Z; null texts have no words."""
        data, offsets = to_utf8_buffer(texts)
        in_word = ~byte_membership_mask(data, separators)
        is_start = in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        word_bytes = data.translate(_LOWER_CASE if lower else None, separators)
        return cls.from_marks(word_bytes, offsets, in_word, is_start)

    @classmethod
    def from_marks(
        cls,
        word_bytes: bytes,
        offsets: np.ndarray,
        in_word: np.ndarray,
        is_start: np.ndarray,
    ) -> EncodedWords:
        """Build from concatenated ``word_bytes`` and masks of the in-word and word-start bytes."""
        text_starts = offsets[offsets < len(in_word)]
        is_start[text_starts] = in_word[text_starts]
        splits = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        bounds = np.searchsorted(np.flatnonzero(is_start), offsets)
        return cls(words.dictionary, words.indices.to_numpy(), bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts``, and their start offsets plus the end offset."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit ``values`` with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    indices = np.repeat(shifts, lengths)
    indices += np.arange(len(indices))
    return indices
