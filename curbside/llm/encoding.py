"""Encode texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbside.llm.words import (
    WHITESPACE,
    EncodedWords,
    byte_membership_mask,
    to_utf8_buffer,
)

# Number of words whose token ids are cached, at about 25 bytes per entry.
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 2048
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = b"!#$%&*,.:;?"
_PROBE_TEXT = "It's  two\twords, THREE!!\nnaïve café... 3.14% a$b"


class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    Set ``by_words`` only if the tokenizer discards whitespace and never merges a letter with a
    following punctuation mark. Token ids are then cached per distinct word, which gives the same
    output about ten times faster. A tokenizer that fails a sanity check of this is rejected.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_words: bool = False):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 1 << 16 else "<u4"
        self._end = self._serialized([end_id])
        self._by_words = by_words
        self._memory = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        probe = pa.array([_PROBE_TEXT])
        if by_words and self._word_by_word(probe) != self._whole([_PROBE_TEXT]):
            raise ValueError(f"{tokenizer_file} does not encode words independently")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as a serialized ``id_type`` array; nulls count as empty."""
        if self._by_words:
            return [ids + self._end for ids in self._word_by_word(texts)]
        return [ids + self._end for ids in self._whole(texts.fill_null("").to_pylist())]

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._serialized(encoding.ids) for encoding in encodings]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = _split_words_and_punctuation(texts)
        data, offsets = to_utf8_buffer(self._ids_of(words.vocabulary).take(words.codes))
        text_offsets = offsets[words.bounds].tolist()
        return [data[start:end] for start, end in zip(text_offsets, text_offsets[1:])]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        word_indices = pc.index_in(self._memory["word"], words.cast(pa.binary()))
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        batches = np.split(misses, range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL))
        encoded = (
            self._whole(words.take(batch).cast(pa.string()).to_pylist())
            for batch in batches
        )
        new_ids = pa.concat_arrays([pa.array(ids, pa.binary()) for ids in encoded])

        ids = pa.concat_arrays(
            [*self._memory["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if len(misses) and len(self._memory) < _WORD_CACHE_SIZE:
            new_entries = pa.table(
                [words.take(misses), new_ids], schema=self._memory.schema
            )
            self._memory = pa.concat_tables([self._memory, new_entries])
        return ids.take(np.argsort(np.concatenate([hits, misses]))).cast(
            pa.large_binary()
        )

    def _serialized(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()


def _split_words_and_punctuation(texts: pa.Array) -> EncodedWords:
    data, offsets = to_utf8_buffer(texts)
    in_word = ~byte_membership_mask(data, WHITESPACE)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1] | (
        byte_membership_mask(data, _LETTERS)[:-1]
        & byte_membership_mask(data, _PUNCTUATION)[1:]
    )
    return EncodedWords.from_marks(
        data.translate(None, WHITESPACE), offsets, in_word, is_start
    )
